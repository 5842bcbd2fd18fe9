"""DuckDB reference SQL for the batch and streaming queries over catalogs and monthly sheets."""

from roadrisk.plans.events_sql import MONTHLY_EVENTS
from roadrisk.plans.shared_sql import MEASURE_SUMS, month_number, stripped

_CATALOGS = """
    SELECT dataset, CASE WHEN json_valid(body) THEN json_extract(body, '$.result') END AS result
    FROM dataset_catalogs"""

_RESOURCES = f"""
    SELECT dataset, resource_no, r ->> 'id' AS resource_id, r ->> 'name' AS resource_name, r ->> 'url' AS url,
        r ->> 'format' AS format, coalesce(nullif(r ->> 'last_modified', ''), r ->> 'revision_timestamp') AS version
    FROM (
        SELECT dataset, unnest(range(len(listed)))::INT AS resource_no, unnest(listed) AS r
        FROM (SELECT dataset, json_extract(result, '$.resources[*]') AS listed FROM ({_CATALOGS}))
    )"""

_SELECTED_RESOURCES = f"""
    SELECT *, CASE
        WHEN ends_with(lower(url), '.csv') AND contains(lower(resource_name), '_pv - data.csv') THEN 'name'
        WHEN lower(format) = 'csv' THEN 'format' END AS matched_by
    FROM ({_RESOURCES})
    WHERE matched_by IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY matched_by DESC, resource_no) = 1"""

MATCHING_RESOURCES = f"""
SELECT dataset, resource_no, resource_id, resource_name, url
FROM ({_RESOURCES}) WHERE contains(lower(resource_name), 'political_violence')"""

PREFERRED_RESOURCES = f"SELECT dataset, resource_no, resource_id, url, matched_by FROM ({_SELECTED_RESOURCES})"

PENDING_DOWNLOADS = f"""
SELECT c.dataset, c.resource_id, version AS last_modified, url AS download_url,
    CASE WHEN m.dataset IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM ({_SELECTED_RESOURCES}) c LEFT JOIN load_manifest m ON c.dataset = m.dataset
WHERE m.dataset IS NULL OR m.last_modified IS DISTINCT FROM version"""

REFRESHED_MANIFEST = f"""
WITH due AS ({PENDING_DOWNLOADS})
SELECT dataset, 'refreshed' AS status, resource_id, last_modified, download_url FROM due
UNION ALL
SELECT dataset,
    CASE WHEN dataset IN (SELECT dataset FROM ({_SELECTED_RESOURCES})) THEN 'current'
        WHEN json_type(result) = 'OBJECT' THEN 'no_csv' ELSE 'unreachable' END,
    resource_id, last_modified, download_url
FROM ({_CATALOGS}) FULL JOIN load_manifest USING (dataset)
WHERE dataset NOT IN (SELECT dataset FROM due)"""


def _build_parse_query(month: str, year: str, events: str, fatalities: str) -> str:
    return f"""
    SELECT *, {month_number(month)}::INT AS m,
        CASE WHEN regexp_full_match({year}, '[0-9]{{4}}') THEN {year}::INT END AS y,
        TRY_CAST({events} AS BIGINT) AS e, TRY_CAST({fatalities} AS BIGINT) AS f,
        coalesce(regexp_full_match({events}, '[0-9]+'), true)
            AND coalesce(regexp_full_match({fatalities}, '[0-9]+'), true) AS counts_ok
    FROM monthly_sheets"""


_RAW_COLUMNS = ("event_month", "event_year", "events", "fatalities")
_STRIPPED_ROWS = _build_parse_query(*map(stripped, _RAW_COLUMNS))
_STRIPPED_ADMIN_COLUMNS = ", ".join(
    f"{stripped(name)} AS {name}"
    for name in ("admin1", "admin1_pcode", "admin2", "admin2_pcode")
)

_VALID_LOADS = f"""
    SELECT dataset, loaded_at, load_id, {stripped("country")} AS country, upper({stripped("iso3")}) AS iso3, {_STRIPPED_ADMIN_COLUMNS},
        m AS month, y AS year, coalesce(e, 0) AS events, coalesce(f, 0) AS fatalities
    FROM ({_STRIPPED_ROWS})
    QUALIFY bool_and(m IS NOT NULL AND y IS NOT NULL AND counts_ok) OVER (PARTITION BY load_id)"""

INVALID_MONTH_ROWS = f"""
SELECT load_id, event_month, event_year, min(load_dataset) AS dataset, count(*) AS bad_rows
FROM (SELECT *, min(dataset) OVER (PARTITION BY load_id) AS load_dataset FROM ({_STRIPPED_ROWS}))
WHERE m IS NULL OR y IS NULL GROUP BY ALL"""

CURRENT_AREA_MONTHLY = f"""
SELECT * EXCLUDE (dataset, loaded_at) FROM ({_VALID_LOADS})
WHERE load_id IN (
    SELECT load_id FROM ({_VALID_LOADS}) GROUP BY load_id
    QUALIFY row_number() OVER (PARTITION BY min(dataset) ORDER BY max(loaded_at) DESC, load_id DESC) = 1
)"""

COUNTRY_MONTHLY = f"SELECT iso3 AS iso, year, month, {MEASURE_SUMS} FROM ({CURRENT_AREA_MONTHLY}) GROUP BY ALL"

COUNTRY_SERIES = f"SELECT * EXCLUDE (iso) FROM ({COUNTRY_MONTHLY}) WHERE iso = 'XAA'"

RECONCILED_COUNTRY_MONTHS = f"""
SELECT iso, year, month, f.events AS feed_events, f.fatalities AS feed_fatalities,
    s.events AS sheet_events, s.fatalities AS sheet_fatalities,
    CASE WHEN s.events IS NULL THEN 'feed_only' WHEN f.events IS NULL THEN 'sheet_only'
        WHEN f.events = s.events AND f.fatalities = s.fatalities THEN 'equal' ELSE 'different' END AS status
FROM (SELECT iso, year, month, {MEASURE_SUMS} FROM ({MONTHLY_EVENTS}) GROUP BY ALL) f
FULL JOIN (SELECT * FROM ({COUNTRY_MONTHLY}) WHERE iso IS NOT NULL) s USING (iso, year, month)"""

MONTHLY_REVISIONS = f"""
SELECT load_id, admin2_pcode, year, month, dataset,
    lag(events) OVER loads AS old_events, events, lag(fatalities) OVER loads AS old_fatalities, fatalities
FROM (
    SELECT load_id, admin2_pcode, year, month, dataset,
        max(loaded_at) AS loaded_at, max(events) AS events, max(fatalities) AS fatalities
    FROM ({_VALID_LOADS}) WHERE admin2_pcode IS NOT NULL GROUP BY ALL
)
WINDOW loads AS (PARTITION BY dataset, admin2_pcode, year, month ORDER BY loaded_at, load_id)
QUALIFY old_events <> events OR old_fatalities <> fatalities"""

_ROW_HASH = "md5(concat_ws(chr(8214), event_month, event_year, admin2, coalesce(fatalities, 0))) AS row_hash"
_VALUE_COLUMNS = "event_month, event_year, admin1, admin2, events, fatalities, month_start, loaded_at"
_DEDUP_ORDER = "loaded_at DESC, events DESC NULLS LAST, fatalities DESC NULLS LAST, admin1 NULLS LAST"

_VALID_STAGING_ROWS = f"""
    SELECT load_id, {_ROW_HASH}, {_VALUE_COLUMNS}
    FROM (
        SELECT * REPLACE (y AS event_year, e AS events, f AS fatalities), make_date(y, m, 1) AS month_start
        FROM ({_build_parse_query(*_RAW_COLUMNS)})
        QUALIFY bool_and((event_month IS NULL OR m IS NOT NULL) AND y IS NOT NULL AND counts_ok)
            OVER (PARTITION BY load_id)
    )"""

RETAINED_STAGING_ROWS = f"SELECT * FROM ({_VALID_STAGING_ROWS}) WHERE loaded_at >= TIMESTAMPTZ '2025-05-31 00:00:00+00'"

CLEAN_FROM_LOADS = f"""
SELECT row_hash, {_VALUE_COLUMNS} FROM ({_VALID_STAGING_ROWS})
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY {_DEDUP_ORDER}) = 1"""

CLEAN_WITH_EXISTING_ROWS = f"""
SELECT * FROM (
    SELECT row_hash, {_VALUE_COLUMNS} FROM ({_VALID_STAGING_ROWS})
    UNION ALL
    SELECT {_ROW_HASH}, {_VALUE_COLUMNS} FROM area_months
)
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY {_DEDUP_ORDER}) = 1"""

COMPACTED_MONTHLY = f"""
SELECT row_hash, row_id, events, loaded_at,
    count(*) OVER (PARTITION BY row_hash) AS copies, count(DISTINCT admin1) OVER (PARTITION BY row_hash) AS regions
FROM (SELECT *, {_ROW_HASH} FROM area_months)
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY {_DEDUP_ORDER}, row_id) = 1"""
