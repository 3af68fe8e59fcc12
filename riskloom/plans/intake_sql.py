"""DuckDB reference queries that define the expected output of the intake jobs in tests."""

from riskloom.plans.evaluation_sql import RISK_LABEL, mean_scores_sql
from riskloom.plans.features_sql import (
    STRING_COLUMNS,
    count_where_sql,
    with_all_features_sql,
)
from riskloom.schema import APPLICATION_SCHEMA, get_numeric_features

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL')"
_SQL_TYPES = {"bigint": "BIGINT", "int": "INT", "double": "DOUBLE", "string": "VARCHAR"}
_TYPES = {
    field.name: _SQL_TYPES[field.dataType.simpleString()]
    for field in APPLICATION_SCHEMA
}
_COMPACT_COLUMNS = f"""sk_id_curr, {", ".join(STRING_COLUMNS)},
    [{", ".join(get_numeric_features(APPLICATION_SCHEMA))}]::DOUBLE[] AS numeric_values"""


def _fields(line_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({line_expr}, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({line_expr} || ',', '({_FIELD}),', 1)
    ] END"""


def _is_number_sql(column: str, sql_type: str) -> str:
    pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if sql_type == "DOUBLE"
        else "[0-9]+"
    )
    return f"""(regexp_full_match({column}, '[+-]?{pattern}')
        AND coalesce(isfinite(TRY_CAST({column} AS {sql_type})), false))"""


_FILES = rf"""
    SELECT file_id, received_at, lines, coalesce({_fields("nullif(lower(lines[1]), '')")}, []) AS header
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM application_files)
"""

_RECORDS = f"""
    SELECT * REPLACE (CASE WHEN len(fields) = len(header) THEN fields END AS fields) FROM (
        SELECT *, {_fields("line")} AS fields FROM (
            SELECT file_id, received_at, header, unnest(lines) AS line,
                generate_subscripts(lines, 1)::INT AS line_no
            FROM ({_FILES})
        ) WHERE line_no > 1 AND line <> ''
    )
"""

_BAD_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND NOT {_is_number_sql(name, sql_type)})"
    for name, sql_type in _TYPES.items()
    if sql_type != "VARCHAR"
)

_VALIDATED_RECORDS = f"""
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN sk_id_curr IS NULL THEN 'missing_id'
        WHEN {_BAD_NUMBER} THEN 'bad_number' ELSE 'accepted' END AS outcome
    FROM (
        SELECT file_id, received_at, line_no, fields IS NULL AS malformed,
            {", ".join(f"texts[list_position(header, '{name}')] AS {name}" for name in _TYPES)}
        FROM (SELECT *, [if(text IN {_NULL_TOKENS}, NULL, text) FOR text IN fields] AS texts FROM ({_RECORDS}))
    )
"""

ACCEPTED_RECORDS_SQL = f"""
    SELECT file_id, received_at, line_no,
        {", ".join(f"TRY_CAST({name} AS {sql_type}) AS {name}" for name, sql_type in _TYPES.items())}
    FROM ({_VALIDATED_RECORDS}) WHERE outcome = 'accepted'
"""

LATEST_RECORDS_SQL = f"""
    FROM ({ACCEPTED_RECORDS_SQL}) QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
"""

INGESTED_APPLICATIONS_SQL = (
    f"SELECT file_id, line_no, {_COMPACT_COLUMNS} FROM ({ACCEPTED_RECORDS_SQL})"
)

_OUTCOME_COUNTS = ", ".join(
    count_where_sql(f"outcome = '{outcome}'") + f" AS {outcome}"
    for outcome in ("malformed", "missing_id", "bad_number", "accepted")
)

DELIVERY_AUDIT_SQL = f"""
    SELECT file_id, ({len(_TYPES)} - known)::INT AS absent_columns, (named - known)::INT AS unknown_columns,
        count(outcome) AS records, {_OUTCOME_COUNTS}
    FROM (
        SELECT file_id, len(header) AS named, len(list_intersect(header, {list(_TYPES)})) AS known
        FROM ({_FILES})
    ) LEFT JOIN ({_VALIDATED_RECORDS}) USING (file_id) GROUP BY file_id, named, known
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
    SELECT column_name, files,
        {count_where_sql("kind = 'missing'")} AS missing_fields,
        {count_where_sql("kind = 'integer'")} AS integer_fields,
        {count_where_sql("kind = 'decimal'")} AS decimal_fields,
        {count_where_sql("kind = 'text'")} AS text_fields,
        CASE WHEN text_fields > 0 THEN 'string'
            WHEN integer_fields = count(*) THEN 'bigint' ELSE 'double' END AS inferred_type
    FROM (
        SELECT column_name, count(*) AS files
        FROM (SELECT unnest(header) AS column_name FROM ({_FILES})) GROUP BY column_name
    ) LEFT JOIN (
        SELECT column_name, CASE WHEN text IN {_NULL_TOKENS} THEN 'missing'
            WHEN {_is_number_sql("text", "BIGINT")} THEN 'integer'
            WHEN {_is_number_sql("text", "DOUBLE")} THEN 'decimal' ELSE 'text' END AS kind
        FROM (
            SELECT unnest(header) AS column_name, unnest(fields) AS text
            FROM ({_RECORDS}) WHERE fields IS NOT NULL
        )
    ) USING (column_name) GROUP BY column_name, files
"""

PENDING_APPLICATIONS_SQL = f"""
    WITH winners AS MATERIALIZED ({LATEST_RECORDS_SQL})
    SELECT {_COMPACT_COLUMNS}, 'kept' AS change_kind, NULL::BIGINT AS file_id
    FROM application_test ANTI JOIN winners USING (sk_id_curr)
    UNION ALL
    SELECT {_COMPACT_COLUMNS},
        if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'replaced', 'inserted'), file_id
    FROM winners
"""

NEW_APPLICATION_SCORES_SQL = f"""
    SELECT *, {RISK_LABEL} AS risk_label
    FROM ({mean_scores_sql(with_all_features_sql(ACCEPTED_RECORDS_SQL), "full", "file_id, line_no, sk_id_curr")})
"""
