"""DuckDB SQL stating what jobs return, over the staged tables registered as views by name.

Each statement lives beside its job; this module gathers them by job name.
"""

from __future__ import annotations
from voltstack.plans.indicator_jobs import SQL as INDICATOR_SQL
from voltstack.plans.merge_jobs import SQL as MERGE_SQL
from voltstack.plans.payload_jobs import SQL as PAYLOAD_SQL
from voltstack.plans.report_jobs import SQL as REPORT_SQL
from voltstack.plans.warehouse_jobs import SQL as WAREHOUSE_SQL

ORACLE_SQL: dict[str, str] = { **INDICATOR_SQL, **WAREHOUSE_SQL,
                              **MERGE_SQL, **PAYLOAD_SQL, **REPORT_SQL}
