"""DuckDB SQL fragments shared by the plans' reference queries."""

from civiclake.schema import COLUMNS, COORDINATE_FIELDS, FIELDS, TIME_FIELDS

NOW = "TIMESTAMP '2026-01-01 02:00:00'"
VALID_BOROUGHS = "('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')"
IS_ACTIVE = "status IN ('Open', 'In Progress')"
IN_CITY = "latitude BETWEEN 40 AND 41 AND longitude BETWEEN -75 AND -73"
IN_FILTER = f"borough IN {VALID_BOROUGHS} AND {IS_ACTIVE} AND created_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
FILTERED_REQUESTS = f"(SELECT * FROM requests WHERE {IN_FILTER})"
ALL_COLUMNS = ", ".join(COLUMNS)
CONTENT_COLUMNS = ", ".join(name for name in COLUMNS if name != "location")
DEDUP_KEY = (
    f"unique_key, CASE WHEN unique_key IS NULL THEN json_array({CONTENT_COLUMNS}) END"
)


def is_json_type(text: str, expected_type: str) -> str:
    """Build a predicate checking that `text` is valid JSON of `expected_type` (OBJECT or ARRAY). It is never null."""
    return f"coalesce(json_type(try_cast({text} AS JSON)) = '{expected_type}', false)"


def as_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def as_number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_payload_sql(source: str) -> str:
    """Build a subquery that keeps the `source` rows with a JSON object payload and adds the table's 26 columns."""
    casts = dict.fromkeys(TIME_FIELDS, as_time) | dict.fromkeys(
        COORDINATE_FIELDS, as_number
    )
    raw_exprs = {name: f"(try_cast(payload AS JSON) ->> '{name}')" for name in FIELDS}
    select_list = ", ".join(
        f"{casts.get(name, str)(expr)} AS {name}" for name, expr in raw_exprs.items()
    )
    return f"""(
        SELECT *, strftime(created_date, '%Y') AS year, strftime(created_date, '%m') AS month
        FROM (SELECT *, {select_list} FROM {source} WHERE {is_json_type("payload", "OBJECT")}))"""


def explode_json_array_sql(source: str) -> str:
    """Build a subquery that explodes each JSON array body into one row per element, with `item_no` and `payload`."""
    return f"""(
        SELECT * EXCLUDE (body, items), unnest(range(len(items))) AS item_no, CAST(unnest(items) AS VARCHAR) AS payload
        FROM (SELECT *, try_cast(body AS JSON) -> '$[*]' AS items FROM {source} WHERE {is_json_type("body", "ARRAY")}))"""


def next_run_date(timestamp: str) -> str:
    return f"(CAST({timestamp} AS DATE) + CAST(CAST({timestamp} AS TIME) > TIME '02:00:00' AS INTEGER))"


def load_batch_sql(run_time: str, start_condition: str) -> str:
    """Build a subquery for the records loaded at `run_time` whose `created_date` satisfies `start_condition`."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM {PARSED_FEED} WHERE published_at <= {run_time}
            QUALIFY unique_key IS NULL
                 OR row_number() OVER (PARTITION BY unique_key ORDER BY published_at DESC, record_id DESC) = 1)
        WHERE {IS_ACTIVE} AND created_date {start_condition} AND created_date <= {run_time})"""


def deduplicate_sql(source: str) -> str:
    """Build a query that selects the table's columns from `source`, deduplicated on all of them except `location`."""
    return f"""
        SELECT {ALL_COLUMNS} FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {CONTENT_COLUMNS} ORDER BY location NULLS FIRST) = 1"""


PARSED_FEED = parse_payload_sql("feed_records")
PARSED_ARCHIVE = parse_payload_sql(explode_json_array_sql("archive_files"))

# Requires nodes(node) and links(a, b), with each edge listed in both directions.
# Defines components(node, root), where root is the smallest node in the connected component.
CONNECTED_COMPONENTS_CTE = """
reached(node, root) AS (
    SELECT node, node FROM nodes ANTI JOIN links ON a = node AND b < node
    UNION SELECT b, root FROM reached JOIN links ON a = node AND b > root),
components AS (SELECT node, min(root) AS root FROM reached GROUP BY 1)
"""
