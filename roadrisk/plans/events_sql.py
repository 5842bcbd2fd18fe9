"""DuckDB SQL reference implementations of the batch and streaming event queries."""

from roadrisk.operators.places import REGION_CODES
from roadrisk.plans.shared_sql import (
    CURRENT_EVENTS,
    HAS_VALID_COORDINATES,
    ISO,
    LATEST_VERSIONS,
    PARSED_EVENT_DATE,
    FATALITY_COUNT,
    haversine_km,
    number,
    stripped,
)

_REGION_VALUES = ", ".join(
    f"('{alias}', '{code}')" for alias, code in REGION_CODES.items()
)

COUNTRY_LIST = "SELECT country, iso, iso3, row_number() OVER (ORDER BY country)::INT AS line_no FROM country_codes"

RESOLVED_PLACES = f"""
SELECT pull_id, place_no, place,
    CASE WHEN iso IS NOT NULL THEN 'country' WHEN region IS NOT NULL THEN 'region' ELSE 'missing' END AS kind,
    coalesce(iso, region) AS code
FROM (SELECT pull_id, unnest(range(len(places)))::INT AS place_no, unnest(places) AS place FROM feed_pulls)
LEFT JOIN country_codes ON place = country
LEFT JOIN (VALUES {_REGION_VALUES}) AS regions (region_name, region) ON place = region_name"""

_FEED_ELEMENTS = f"""
    SELECT pull_id, pulled_at, element_no,
        CASE WHEN regexp_full_match(trim(e ->> 'event_id'), '[+-]?[0-9]+')
            THEN TRY_CAST(e ->> 'event_id' AS BIGINT) END AS event_id,
        e ->> 'event_date' AS event_date, e ->> 'iso' AS iso, e ->> 'country' AS country,
        e ->> 'event_type' AS event_type, e ->> 'fatalities' AS fatalities,
        {number("e ->> 'longitude'")} AS longitude, {number("e ->> 'latitude'")} AS latitude, e ->> 'notes' AS notes
    FROM (
        SELECT pull_id, pulled_at, unnest(range(len(elements)))::INT AS element_no, unnest(elements) AS e
        FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS elements FROM feed_pulls)
    )"""

ACCEPTED_FEED_EVENTS = f"""
SELECT * EXCLUDE (pulled_at) FROM ({_FEED_ELEMENTS})
WHERE pull_id IN (SELECT pull_id FROM ({RESOLVED_PLACES}) GROUP BY pull_id HAVING bool_and(kind <> 'missing'))"""

LATEST_FEED_EVENTS = f"""
SELECT event_id, pull_id, pulled_at, event_date, iso, fatalities, longitude, latitude
FROM ({_FEED_ELEMENTS})
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY pulled_at DESC, pull_id DESC, element_no DESC) = 1"""

RECENT_EVENTS = f"""
SELECT event_id, day AS event_date, iso, country, region_code, event_type, fatalities, longitude, latitude, pulled_at
FROM (SELECT *, {PARSED_EVENT_DATE} AS day, {ISO} AS code FROM events_raw)
WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-05-15'
    AND (region_code = 3 OR code IN (SELECT iso3 FROM country_codes WHERE country = 'Ostrevane'))"""

CLEAN_EVENTS = f"""
SELECT event_id, pulled_at, code AS iso, coalesce({stripped("country")}, code) AS country, day AS event_date,
    year(day)::INT AS year, month(day)::INT AS month, {FATALITY_COUNT} AS fatalities
FROM (SELECT *, {PARSED_EVENT_DATE} AS day, {ISO} AS code FROM events_raw)
WHERE day IS NOT NULL AND code IS NOT NULL"""

MONTHLY_EVENTS = f"""
SELECT iso, country, year, month, count(*) AS events, sum(fatalities)::BIGINT AS fatalities
FROM ({CLEAN_EVENTS}) GROUP BY ALL"""

EVENT_REVISIONS = f"""
SELECT event_id, event_date, iso, event_type, fatalities, longitude, latitude, pulled_at, first_pulled_at, pulls
FROM ({LATEST_VERSIONS})
JOIN (
    SELECT event_id, min(pulled_at) AS first_pulled_at, count(DISTINCT pulled_at) AS pulls FROM events_raw GROUP BY ALL
) USING (event_id)"""

REPORTING_DELAYS = f"""
SELECT iso, count(*) AS events, count(*) FILTER (delay > 14) AS late_events, max(delay)::INT AS longest_delay_days
FROM (
    SELECT {ISO} AS iso, floor(epoch(first_pulled_at) / 86400) - epoch(day) / 86400 AS delay
    FROM ({CURRENT_EVENTS}) JOIN (SELECT event_id, first_pulled_at FROM ({EVENT_REVISIONS})) USING (event_id)
)
GROUP BY iso"""

FORTNIGHT_COUNTS = f"""
SELECT iso, event_date + days::INT AS window_end, count(DISTINCT event_id) AS events
FROM (SELECT *, unnest(range(15)) AS days FROM ({CLEAN_EVENTS})) GROUP BY ALL"""

MAP_FRAMES = f"""
SELECT month_start, event_type, floor(longitude / 0.125)::INT AS cell_x, floor(latitude / 0.125)::INT AS cell_y,
    count(*) AS events, avg(longitude) AS lon, avg(latitude) AS lat
FROM ({CURRENT_EVENTS}) WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""

MOST_REPORTED_PLACES = f"""
SELECT *, (sum(reports) OVER (PARTITION BY iso))::BIGINT AS country_rows
FROM (
    SELECT {ISO} AS iso, place_name, count(*) AS reports
    FROM events_raw WHERE iso IS NOT NULL AND place_name IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY iso ORDER BY reports DESC, place_name) <= 10"""

HOTSPOTS = f"""
WITH RECURSIVE places AS (
    SELECT min(event_id) AS id, longitude, latitude, count(*) AS n
    FROM ({CURRENT_EVENTS})
    WHERE day >= DATE '2024-06-01' AND {HAS_VALID_COORDINATES} AND NOT (longitude = 0 AND latitude = 0)
    GROUP BY ALL
), neighbours AS (
    SELECT a.id, b.id AS other, b.n
    FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
    WHERE {haversine_km("a.longitude", "a.latitude", "b.longitude", "b.latitude")} <= 5
), dense AS (
    SELECT id FROM neighbours GROUP BY id HAVING sum(n) >= 25
), reached (id, origin) AS (
    SELECT id, id FROM dense
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (id) JOIN dense ON dense.id = other
)
SELECT hotspot_id, sum(n)::BIGINT AS events, count(*) AS points,
    sum(longitude * n) / sum(n) AS lon, sum(latitude * n) / sum(n) AS lat
FROM places JOIN (SELECT id, min(origin) AS hotspot_id FROM reached GROUP BY id) USING (id)
GROUP BY hotspot_id"""
