"""All reference SQL statements by query name (DuckDB dialect)."""

from __future__ import annotations

from tickwise.plans.history_sql import REFERENCE_SQL as HISTORY_SQL
from tickwise.plans.performance_sql import REFERENCE_SQL as PERFORMANCE_SQL
from tickwise.plans.reports_sql import REFERENCE_SQL as REPORTS_SQL
from tickwise.plans.scan_sql import REFERENCE_SQL as SCAN_SQL
from tickwise.streaming.live_sql import REFERENCE_SQL as STREAM_SQL


def load_all() -> dict[str, str]:
    return {**SCAN_SQL, **HISTORY_SQL, **PERFORMANCE_SQL, **REPORTS_SQL, **STREAM_SQL}
