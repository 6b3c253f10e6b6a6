"""URL filter by rules and by the reputation of hosts.

Rules name a host and the start of a path; the longest that fits decides. For
all other pages the share of bad outcomes on their host does. Hosts with few
labelled pages lean on their registered domain, and domains on their suffix: each
level's share is the mean of a beta-binomial posterior whose prior is the level
above, as strong as the spread between its members suggests. A host without
labelled pages has the share of its domain, or else of its suffix. A page is
blocked only if even the lower bound of that share is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Second-level labels below which domains are registered, as in co.uk.
_SHARED_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]

# A host is blocked if at least this share of its pages is bad, by a bound that holds 19 times in 20.
BLOCKED_SHARE = 0.5
_BOUND = 1.645


def host_of(url: Column) -> Column:
    """Host of ``url`` with A-Z lower-cased; empty for null and where ``://`` is missing."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty for null and where ``://`` is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits a url, and its verdict; null if none does."""
    name, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + rest)
        name, verdict = name.when(fits, rule), verdict.when(fits, rules[rule])
    return name, verdict


def _levels(host: Column) -> list[Column]:
    """Suffix, registered domain and host."""
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & F.coalesce(F.try_element_at(labels, F.lit(-2)), F.lit("")).isin(_SHARED_LABELS) & (F.length(F.element_at(labels, -1)) == 2)
    return [F.when(shared, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
            F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), host]


def _strength(members: DataFrame) -> float:
    """How many pages a prior counts for, from 1 to 1000, by the method of moments.

    The less the members' shares vary around their priors beyond chance, the stronger the priors.
    """
    even = F.col("prior") * (1 - F.col("prior"))
    found = members.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("spread"), F.sum(even).alias("chance"), F.sum(F.col("n") * even).alias("most")).first()
    if not found.most or found.spread <= found.chance:
        return 1000.0
    return min(1000.0, max(1.0, (found.most - found.spread) / (found.spread - found.chance)))


def reputations(outcomes: DataFrame) -> DataFrame:
    """(``depth``, ``name``, ``bad_share``, ``lowest_share``) from labelled pages (``host``, ``bad`` 0 or 1).

    Names are suffixes at depth 1, registered domains at 2 and hosts at 3. Rows
    without host or outcome are left out. Without any outcomes there are no names.
    """
    suffix, domain, host = _levels(F.col("host"))
    counts = (outcomes.where((F.col("host") != "") & F.col("bad").isNotNull()).groupBy("host")
              .agg(F.sum("bad").cast("double").alias("bad"), F.count("*").cast("double").alias("n")))
    level = counts.select(F.lit("").alias("key0"), suffix.alias("key1"), domain.alias("key2"), host.alias("key3"), "bad", "n")
    above = level.groupBy("key0").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n")).select("*", F.lit(0.5).alias("all_share"), F.lit(2.0).alias("all_strength"))
    found = []
    for depth in (1, 2, 3):
        own = level.groupBy(f"key{depth - 1}", f"key{depth}").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).join(above, f"key{depth - 1}")
        # A member's prior comes from its siblings, so that no page counts twice.
        prior = (F.col("all_bad") - F.col("bad") + F.col("all_strength") * F.col("all_share")) / (F.col("all_n") - F.col("n") + F.col("all_strength"))
        own = own.select(f"key{depth}", "bad", "n", prior.alias("prior"))
        strength = _strength(own)
        share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        above = own.select(f"key{depth}", F.col("bad").alias("all_bad"), F.col("n").alias("all_n"), F.col("prior").alias("all_share"), F.lit(strength).alias("all_strength"),
                           share.alias("share"), (F.col("n") + strength).alias("weight"))
        error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
        found.append(above.select(F.lit(depth).alias("depth"), F.col(f"key{depth}").alias("name"), F.col("share").alias("bad_share"), (F.col("share") - _BOUND * error).alias("lowest_share")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(``host``, ``bad_share``, ``lowest_share``) of each of ``hosts`` by the nearest of its levels that has outcomes."""
    levels = F.array(*(F.struct(F.lit(depth).alias("depth"), name.alias("name")) for depth, name in enumerate(_levels(F.col("host")), 1)))
    named = hosts.where("host <> ''").distinct().select("host", F.inline(levels))
    nearest = named.join(reputations(outcomes), ["depth", "name"]).groupBy("host").agg(F.max(F.struct("depth", "bad_share", "lowest_share")).alias("nearest"))
    return nearest.select("host", "nearest.bad_share", "nearest.lowest_share")


def judged_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``host``, ``path``, the deciding ``rule`` if any, and ``verdict`` (allow or block) of each page's url.

    Returns a row for each row of ``pages``, with its id. Urls without
    host, and hosts whose suffix has no labelled pages, are allowed unless a rule
    blocks them.
    """
    split = pages.select(id_column, host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lowest_share") >= BLOCKED_SHARE, "block").otherwise("allow")
    return (split.join(host_reputation(split.select("host"), outcomes), "host", "left")
            .select(id_column, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share"))
