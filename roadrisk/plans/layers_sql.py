"""DuckDB reference SQL for the road count and point-in-polygon queries."""

from roadrisk.plans.shared_sql import (
    CURRENT_EVENTS,
    HAS_VALID_COORDINATES,
    ISO,
    LATEST_VERSIONS,
    FATALITY_COUNT,
    points_in_areas,
    stripped,
)

_EVENT_AREAS_JOIN = (
    f"LEFT JOIN ({points_in_areas('events_raw')}) USING (longitude, latitude)"
)

ROAD_COUNTS = "SELECT highway, count(*) AS cnt FROM road_segments GROUP BY ALL"

MONTHLY_ROWS_WITH_AREAS = f"""
SELECT row_id, area_id, month_start, events, fatalities,
    CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
        THEN struct_pack(x := longitude, y := latitude) END AS geom,
    admin2_name, admin1_name
FROM area_months LEFT JOIN ({points_in_areas("area_months")}) USING (longitude, latitude)"""

EVENTS_WITH_AREAS = f"""
SELECT event_id, area_id, longitude, latitude, admin2_name, admin1_name FROM ({LATEST_VERSIONS}) {_EVENT_AREAS_JOIN}"""

AREA_MONTHLY_EVENTS = f"""
SELECT area_id, month_start, admin2_name, admin1_name, count(*) AS events, sum({FATALITY_COUNT})::BIGINT AS fatalities
FROM ({CURRENT_EVENTS}) {_EVENT_AREAS_JOIN} GROUP BY ALL"""

LABEL_AGREEMENT = f"""
SELECT iso,
    CASE WHEN NOT located THEN 'no_point' WHEN areas = 0 THEN 'outside' WHEN admin2 IS NULL THEN 'unlabelled'
        WHEN agrees THEN 'agrees' ELSE 'differs' END AS verdict,
    count(*) AS events
FROM (
    SELECT event_id, {ISO} AS iso, admin2, coalesce({HAS_VALID_COORDINATES}, false) AS located, count(area_id) AS areas,
        bool_or(lower({stripped("admin2")}) = lower({stripped("admin2_name")})) AS agrees
    FROM ({LATEST_VERSIONS}) {_EVENT_AREAS_JOIN} GROUP BY ALL
)
GROUP BY ALL"""
