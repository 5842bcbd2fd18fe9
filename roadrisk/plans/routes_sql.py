"""DuckDB reference SQL for the cost matrix and the greedy route planner."""

from roadrisk.plans.shared_sql import haversine_km

_VALID_STOPS = "(SELECT * REPLACE (coalesce(risk, 0) AS risk) FROM route_stops WHERE lon IS NOT NULL AND lat IS NOT NULL)"

COST_MATRIX = f"""
SELECT route_id, a.stop_id AS src, b.stop_id AS dst, {haversine_km("a.lon", "a.lat", "b.lon", "b.lat")} AS distance_km,
    distance_km * (1 + (a.risk + b.risk) / 2) AS cost
FROM {_VALID_STOPS} a JOIN {_VALID_STOPS} b USING (route_id)"""

GREEDY_ROUTES = f"""
WITH RECURSIVE legs AS MATERIALIZED ({COST_MATRIX}),
walk (route_id, stop_id, leg_cost, visited) AS (
    SELECT route_id, min(stop_id), 0::DOUBLE, [min(stop_id)] FROM {_VALID_STOPS} GROUP BY route_id
    UNION ALL
    SELECT walk.route_id, dst, cost, list_append(visited, dst)
    FROM walk JOIN legs ON src = stop_id
    WHERE NOT list_contains(visited, dst)
    QUALIFY row_number() OVER (PARTITION BY walk.route_id ORDER BY cost, dst) = 1
)
SELECT route_id, (len(visited) - 1)::INT AS stop_order, stop_id, leg_cost FROM walk"""
