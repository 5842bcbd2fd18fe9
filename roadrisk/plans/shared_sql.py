"""Shared DuckDB SQL fragments, written for readability rather than performance."""

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]+"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({stripped(text)}, '{_DECIMAL_PATTERN}') THEN TRY_CAST({stripped(text)} AS DOUBLE) END"


def month_number(text: str) -> str:
    return f"list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), lower({text}[1:3]))"


def haversine_km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""


def points_in_areas(points_table: str) -> str:
    """Build a ray-casting query joining each distinct point in ``points_table`` to all areas strictly containing it."""
    return f"""
    SELECT longitude, latitude, area_id, admin2_name, admin1_name
    FROM (
        SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
        FROM (SELECT DISTINCT longitude, latitude FROM {points_table})
        JOIN (
            SELECT area_id, admin2_name, admin1_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
            FROM (SELECT *, unnest(flatten(geom)) AS ring FROM admin_areas)
        ) ON latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    )
    GROUP BY ALL
    HAVING count_if((a.y > latitude) <> (b.y > latitude) AND (side > 0) = (b.y > a.y)) % 2 = 1
        AND NOT bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))"""


ISO = f"upper({stripped('iso')})"
FATALITY_COUNT = f"coalesce(TRY_CAST(trunc({number('fatalities')}) AS BIGINT), 0)"
PARSED_EVENT_DATE = f"CASE WHEN regexp_full_match(event_date, '{_ISO_DATE_PATTERN}') THEN TRY_CAST(event_date AS DATE) END"
HAS_VALID_COORDINATES = (
    "(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)"
)
MEASURE_SUMS = "sum(events)::BIGINT AS events, sum(fatalities)::BIGINT AS fatalities"

LATEST_VERSIONS = """
    SELECT * FROM events_raw QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY pulled_at DESC) = 1"""

CURRENT_EVENTS = f"""
    SELECT *, date_trunc('month', day)::DATE AS month_start
    FROM (SELECT *, {PARSED_EVENT_DATE} AS day FROM ({LATEST_VERSIONS}))
    WHERE day IS NOT NULL"""
