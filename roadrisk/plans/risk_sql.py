"""DuckDB reference SQL for the rate model queries."""

from roadrisk.plans.layers_sql import MONTHLY_ROWS_WITH_AREAS

_VALID_COUNTS = "(SELECT * FROM area_months WHERE admin2 IS NOT NULL AND events IS NOT NULL AND month_start IS NOT NULL)"

AREA_RATES = f"""
SELECT admin2_name AS admin2, count(events) AS months, coalesce(sum(events), 0)::BIGINT AS total_events,
    (1 + total_events) / (1 + months) AS pred_rate
FROM ({MONTHLY_ROWS_WITH_AREAS}) WHERE admin2_name IS NOT NULL GROUP BY admin2_name"""

RECENT_RATE_ERROR = f"""
SELECT count(events) AS scored, sqrt(avg(pow(events - pred_rate, 2))) AS rmse
FROM ({MONTHLY_ROWS_WITH_AREAS}) JOIN ({AREA_RATES}) ON admin2_name = admin2
WHERE month_start >= DATE '2025-04-01'"""

PRIOR_ERRORS = f"""
WITH priors AS (
    SELECT alpha, unnest([0.25, 0.5, 1, 2, 4])::DOUBLE AS beta
    FROM (SELECT unnest([0.25, 0.5, 1, 2, 4])::DOUBLE AS alpha)
), held_out AS (
    SELECT events, coalesce(total, 0) AS total, coalesce(n, 0) AS n
    FROM {_VALID_COUNTS}
    LEFT JOIN (
        SELECT admin2, sum(events) AS total, count(*) AS n
        FROM {_VALID_COUNTS} WHERE month_start < DATE '2025-04-01' GROUP BY ALL
    ) USING (admin2)
    WHERE month_start >= DATE '2025-04-01'
)
SELECT *, row_number() OVER (ORDER BY rmse, alpha, beta) = 1 AS is_best
FROM (
    SELECT alpha, beta, count(events) AS scored, sqrt(avg(pow(events - (alpha + total) / (beta + n), 2))) AS rmse
    FROM priors LEFT JOIN held_out ON true GROUP BY ALL
)"""

BACKTEST_ERRORS = f"""
SELECT month_start, count(*) AS scored, sqrt(avg(pow(events - rate, 2))) AS rmse, avg(abs(events - rate)) AS mae,
    avg(rate) AS mean_prediction
FROM (
    SELECT r.row_id, r.month_start, r.events, (1 + coalesce(sum(h.events), 0)) / (1 + count(h.events)) AS rate
    FROM {_VALID_COUNTS} r LEFT JOIN {_VALID_COUNTS} h ON h.admin2 = r.admin2 AND h.month_start < r.month_start
    GROUP BY ALL
)
GROUP BY month_start"""
