"""Registry of the reference SQL kept beside each job in ``epiflow.plans``.

Maps a query name to DuckDB SQL stating what the job of that name returns.
"""

from __future__ import annotations

from epiflow.plans.cases import (CITY_DRILLDOWN_SQL, DASHBOARD_NATIONAL_SUMMARY_SQL, IMPORTED_CASES_SQL,
                                 LATEST_PROVINCE_SNAPSHOT_SQL, NATIONAL_TOTALS_DEDUP_SQL,
                                 NATIONAL_TOTALS_SQL, NATIONAL_TREND_SQL, OUTBREAK_WAVES_SQL, PROVINCE_RANK_BY_CURRENT_SQL,
                                 PROVINCE_SNAPSHOT_SQL, REPORTING_TRIANGLE_SQL)
from epiflow.plans.words import TOKENIZE_LINES_SQL, WORD_COUNT_BATCH_SQL

ORACLES: dict[str, str] = {
    "national_totals": NATIONAL_TOTALS_SQL,
    "province_snapshot": PROVINCE_SNAPSHOT_SQL,
    "city_drilldown": CITY_DRILLDOWN_SQL,
    "national_totals_dedup": NATIONAL_TOTALS_DEDUP_SQL,
    "latest_province_snapshot": LATEST_PROVINCE_SNAPSHOT_SQL,
    "province_rank_by_current": PROVINCE_RANK_BY_CURRENT_SQL,
    "dashboard_national_summary": DASHBOARD_NATIONAL_SUMMARY_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "imported_cases": IMPORTED_CASES_SQL,
    "national_trend": NATIONAL_TREND_SQL,
    "word_count_batch": WORD_COUNT_BATCH_SQL,
    "outbreak_waves": OUTBREAK_WAVES_SQL,
    "reporting_triangle": REPORTING_TRIANGLE_SQL,
}
