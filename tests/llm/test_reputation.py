"""URL parts, rules and host reputations on made-up urls."""

from __future__ import annotations

from voltstack.llm.reputation import judged_pages


def test_rules_and_reputations(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    expected = {
        "https://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "http://com": ("com", "", None, "allow"),
        "http://spam.org/1://2": ("spam.org", "/1://2", None, "block"), "http://once.org#f": ("once.org", "", None, "allow"),
        "http://new.spam.org?q/": ("new.spam.org", "", None, "block"), "http://new.h1.org": ("new.h1.org", "", None, "allow"),
        "http://unseen.org": ("unseen.org", "", None, "allow"), "http://unseen.xyz": ("unseen.xyz", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(expected)] * 2, "page_id int, url string, bad string")
    outcomes = spark.createDataFrame([("spam.org", 1)] * 60 + [("once.org", 1)] + [(f"h{i % 9}.org", 0) for i in range(90)] + [(None, 1), ("h1.org", None)], "host string, bad int")
    result = judged_pages(pages, outcomes, rules).collect()
    urls = list(expected)
    assert len(result) == 2 * len(urls)
    for r in result:
        assert (r.host, r.path, r.rule, r.verdict) == expected[urls[r.page_id]], urls[r.page_id]


def test_without_outcomes_only_rules_block(spark):
    pages = spark.createDataFrame([(1, "http://a.b/"), (2, "http://a.net/es/")], "page_id int, url string")
    result = judged_pages(pages, spark.createDataFrame([], "host string, bad int"), {"net/es/": "block"})
    assert {r.page_id: r.verdict for r in result.collect()} == {1: "allow", 2: "block"}
