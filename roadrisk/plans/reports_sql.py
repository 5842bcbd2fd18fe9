"""DuckDB reference SQL for the dashboard and report queries."""

from roadrisk.plans.shared_sql import MEASURE_SUMS

_PAST_YEAR = "(SELECT * FROM area_months WHERE month_start >= DATE '2024-06-01')"
_TWELVE_MONTHS_BACK = (
    "(SELECT * FROM area_months WHERE month_start >= DATE '2024-05-01')"
)
_PAST_YEAR_WITH_AGE = f"(SELECT *, date_diff('month', month_start, max(month_start) OVER ()) AS age FROM {_PAST_YEAR})"
_DASHBOARD = f"(SELECT * FROM {_PAST_YEAR_WITH_AGE} WHERE age < 12)"
_SUMS_OR_ZERO = "coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities"


def _top_ten(totals_sql: str, tiebreaker: str) -> str:
    order_by = f"events DESC NULLS LAST, {tiebreaker} NULLS LAST"
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS ranking, * FROM ({totals_sql}) QUALIFY ranking <= 10"


def _month_grid(relation: str, key: str, measure: str) -> str:
    return f"""
    SELECT g.{key}, g.month, coalesce(sum({measure}), 0)::BIGINT AS {measure}
    FROM (
        SELECT {key}, unnest((SELECT list(DISTINCT month_start) FROM {relation})) AS month
        FROM (SELECT DISTINCT {key} FROM {relation})
    ) g
    LEFT JOIN {relation} r ON r.{key} IS NOT DISTINCT FROM g.{key} AND r.month_start = g.month
    GROUP BY ALL"""


MONTHLY_TOTALS = f"SELECT month_start, {MEASURE_SUMS} FROM area_months GROUP BY ALL"

LAST_TWELVE_MONTHS = (
    f"SELECT month_start, {MEASURE_SUMS} FROM {_TWELVE_MONTHS_BACK} GROUP BY ALL"
)

DASHBOARD_ROWS = (
    f"SELECT row_id, month_start, admin1, admin2, events, fatalities FROM {_DASHBOARD}"
)

HEADLINE_TOTALS = f"SELECT {_SUMS_OR_ZERO} FROM {_DASHBOARD}"

TOTALS_FOR_ALL_FILTERS = f"""
SELECT months, c.admin1, {_SUMS_OR_ZERO}
FROM (SELECT unnest(range(3, 13))::INT AS months, admin1 FROM (SELECT admin1 FROM {_PAST_YEAR} UNION SELECT NULL)) c
LEFT JOIN {_PAST_YEAR_WITH_AGE} r ON age < months AND (c.admin1 IS NULL OR c.admin1 = r.admin1)
GROUP BY ALL"""

REGION_LIST = f"""
SELECT admin1, row_number() OVER (ORDER BY admin1)::INT AS line_no
FROM (SELECT DISTINCT admin1 FROM {_PAST_YEAR} WHERE admin1 IS NOT NULL)"""

METRIC_SERIES = f"""
SELECT month_start, unnest(['events', 'fatalities']) AS metric, unnest([events, fatalities]) AS count
FROM (SELECT month_start, {_SUMS_OR_ZERO} FROM {_DASHBOARD} GROUP BY ALL)"""

AREA_MONTH_GRID = _month_grid(
    f"(SELECT * FROM {_DASHBOARD} WHERE admin2 IS NOT NULL)", "admin2", "events"
)

TOP_AREAS = _top_ten(
    f"SELECT admin2, coalesce(sum(events), 0)::BIGINT AS events FROM {_DASHBOARD} WHERE admin2 NOT NULL GROUP BY ALL",
    "admin2",
)

TOP_REGIONS = _top_ten(
    f"SELECT admin1, {MEASURE_SUMS} FROM {_PAST_YEAR} GROUP BY ALL", "admin1"
)

TOP_MONTHS = _top_ten(
    f"SELECT month_start, {MEASURE_SUMS} FROM {_PAST_YEAR} GROUP BY ALL", "month_start"
)

_MONTH_LABELS = "list(strftime(month, '%Y-%m') ORDER BY month) AS months"

REGION_EVENT_MATRIX = f"""
SELECT admin1, {_MONTH_LABELS}, list(events ORDER BY month) AS events
FROM ({_month_grid(_PAST_YEAR, "admin1", "events")}) GROUP BY admin1"""

REGION_FATALITY_MATRIX = f"""
SELECT row_number() OVER (ORDER BY total DESC, admin1 NULLS LAST)::INT AS ranking, *
FROM (
    SELECT admin1, sum(fatalities)::BIGINT AS total, {_MONTH_LABELS}, list(fatalities ORDER BY month) AS fatalities
    FROM ({_month_grid(_TWELVE_MONTHS_BACK, "admin1", "fatalities")}) GROUP BY admin1
)"""
