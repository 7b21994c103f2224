"""DuckDB reference SQL for the named queries, which the tests use to validate the Spark jobs.

Each statement lives in the ``sql`` folder of its query's package. It is written for clarity, not for scale,
and may use the source tables and the common table expressions below.
"""

from importlib import resources

from milepost.schemas import ACCIDENT_HEADERS, MEASURES, REQUIRED_COLUMNS


def _parse_number_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({column} AS DOUBLE) END"


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} > '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def _extract_json_member_sql(path: str, sql_type: str) -> str:
    value = f"(record ->> '$.{path}')"
    json_type = f"json_type(record, '$.{path}')"
    type_check = (
        f"{json_type} = 'VARCHAR'"
        if sql_type == "VARCHAR"
        else f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    if sql_type == "BIGINT":
        type_check += f" AND try_cast({value} AS DOUBLE) % 1 = 0"
    return f"CASE WHEN {type_check} THEN try_cast({value} AS {sql_type}) END"


_PARSED_COLUMNS = rf"""
    CASE WHEN regexp_matches(start_time, '^\d{{4}}-\d\d-\d\d') AND start_time > '0001'
         THEN try_cast(left(start_time, 10) AS DATE) END AS start_date,
    {_parse_timestamp_sql("start_time")} AS started,
    {_parse_timestamp_sql("end_time")} AS ended,
    {_parse_timestamp_sql("weather_timestamp")} AS reading_time,
    {", ".join(f"{_parse_number_sql(name)} AS {name}_number" for name in (*MEASURES, "severity"))},
    CASE WHEN abs({_parse_number_sql("start_lat")}) <= 90 THEN {_parse_number_sql("start_lat")} END AS lat,
    CASE WHEN abs({_parse_number_sql("start_lng")}) <= 180 THEN {_parse_number_sql("start_lng")} END AS lng,
    coalesce(severity IN ('1', '2', '3', '4'), false) AS graded,
    coalesce(severity IN ('3', '4'), false) AS severe,
    (weather_condition || wind_direction || airport_code) IS NOT NULL AS has_weather,
    CASE WHEN (wind_direction || airport_code) IS NOT NULL THEN weather_condition END AS condition
"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_REQUIRED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{ACCIDENT_HEADERS[name]}')], '') AS {name}"
    for name in REQUIRED_COLUMNS
)
_CITY_JOIN_SQL = "r.*, c.* EXCLUDE (state) FROM {rows} r JOIN cities c ON r.city = c.city_name AND r.state = c.state_code"
_WEATHER_DIMENSION_SQL = """
    row_number() OVER (ORDER BY condition NULLS FIRST, wind_direction NULLS FIRST, airport_code NULLS FIRST)
        AS weather_condition_id, *
    FROM (SELECT DISTINCT weather_condition AS condition, wind_direction, airport_code FROM {rows})
"""

COMMON_TABLES_SQL = f"""
accident_rows AS (SELECT *, {_PARSED_COLUMNS} FROM raw_accidents),
accidents AS (SELECT DISTINCT * FROM accident_rows),
landed_text AS (SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in ACCIDENT_HEADERS)} FROM raw_accidents),
landed_rows AS (SELECT *, {_PARSED_COLUMNS} FROM landed_text),
deliveries AS (SELECT DISTINCT *, {_PARSED_COLUMNS} FROM accident_updates),
latest AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1
),
next_rows AS (
    SELECT * FROM accident_rows WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME SELECT * EXCLUDE (update_id, received_at) FROM latest
),
census AS (SELECT recordid, record_timestamp, fields.* FROM raw_demographics),
releases AS (SELECT recordid, record_timestamp, fields.* FROM census_releases),
cities AS (
    SELECT row_number() OVER (ORDER BY city NULLS FIRST, state_code NULLS FIRST) AS city_id, city AS city_name,
           state, state_code, total_population, average_household_size, median_age, number_of_veterans
    FROM (SELECT * FROM census QUALIFY row_number() OVER (PARTITION BY city, state_code ORDER BY recordid) = 1)
),
weather AS (SELECT {_WEATHER_DIMENSION_SQL.format(rows="raw_accidents")}),
landed_weather AS (SELECT {_WEATHER_DIMENSION_SQL.format(rows="landed_text")}),
fact AS (SELECT {_CITY_JOIN_SQL.format(rows="accident_rows")}),
listed AS (SELECT {_CITY_JOIN_SQL.format(rows="accidents")}),
landed_fact AS (SELECT {_CITY_JOIN_SQL.format(rows="landed_rows")}),
next_fact AS (SELECT {_CITY_JOIN_SQL.format(rows="next_rows")}),
header_names AS (
    SELECT {list(ACCIDENT_HEADERS.values())} AS standard,
           {[ACCIDENT_HEADERS[name] for name in REQUIRED_COLUMNS]} AS required
),
csv_split AS (
    SELECT *, CASE WHEN regexp_full_match(record_text, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record_text || ',', '({_CSV_FIELD}),', 1)
    ] END AS fields
    FROM accident_csv WHERE regexp_full_match(file_name, 'accidents/[^/]*[.]csv')
),
csv_headers AS (
    SELECT file_name, fields AS names,
           list_sort([name FOR name IN fields IF list_contains(required, name)]) = list_sort(required) AS usable
    FROM csv_split, header_names WHERE record_no = 0 AND fields IS NOT NULL
),
csv_judged AS (
    SELECT *, CASE WHEN usable IS NOT TRUE THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quoting'
                   WHEN len(fields) < len(names) THEN 'too_few_fields'
                   WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
    FROM csv_split LEFT JOIN csv_headers USING (file_name) WHERE record_no <> 0
),
csv_accidents AS (SELECT file_name, {_REQUIRED_FIELDS} FROM csv_judged WHERE reason IS NULL),
json_items AS (
    SELECT CASE json_type(line) WHEN 'OBJECT' THEN [line] WHEN 'ARRAY' THEN json_extract(line, '$[*]') END AS items
    FROM (
        SELECT try_cast(line_text AS JSON) AS line FROM demographics_json
        WHERE regexp_full_match(file_name, 'demographics/[^/]*[.]json')
    )
),
json_census AS (
    SELECT {_extract_json_member_sql("recordid", "VARCHAR")} AS recordid,
           {_extract_json_member_sql("fields.city", "VARCHAR")} AS city,
           {_extract_json_member_sql("fields.state", "VARCHAR")} AS state,
           {_extract_json_member_sql("fields.state_code", "VARCHAR")} AS state_code,
           {_extract_json_member_sql("fields.total_population", "BIGINT")} AS total_population,
           {_extract_json_member_sql("fields.number_of_veterans", "BIGINT")} AS number_of_veterans,
           {_extract_json_member_sql("fields.average_household_size", "DOUBLE")} AS average_household_size,
           {_extract_json_member_sql("fields.median_age", "DOUBLE")} AS median_age,
           {_extract_json_member_sql("fields.race", "VARCHAR")} AS race,
           {_extract_json_member_sql("fields.count", "BIGINT")} AS group_count
    FROM (
        SELECT unnest(items) AS record FROM json_items
        WHERE len(items) = len([item FOR item IN items IF json_type(item) = 'OBJECT'])
    )
)
"""


def with_common_tables(statement: str) -> str:
    """Prepend the common table expressions so that the statement can run on its own."""
    return f"WITH {COMMON_TABLES_SQL}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definition(package: str, query_name: str) -> str:
    """Load the runnable SQL for a package's named query, such as ``("analytics", "wind_rose")``."""
    return with_common_tables(
        (
            resources.files(f"milepost.{package}") / "sql" / f"{query_name}.sql"
        ).read_text("utf-8")
    )
