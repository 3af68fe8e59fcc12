"""Parse application CSV files from branches, given as ``file_id``, ``received_at`` and ``body``.

Columns are matched by name against each file's header, ignoring order and case. Missing columns are
null and unknown columns are ignored. All transformations are stateless, so they support both batch
and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    posexplode,
    replace,
    size,
    substring_index,
    transform,
    when,
)

from riskloom.functions.columns import double_array, literal_array
from riskloom.functions.csv_text import is_missing, split_fields, split_lines
from riskloom.schema import (
    APPLICATION_SCHEMA,
    CLIENT_ID,
    get_numeric_features,
    get_string_columns,
)

# Rejection reasons in order of precedence; only the first match is reported.
MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"
REJECTION_REASONS = (MALFORMED, MISSING_ID, BAD_NUMBER)

# Ordering columns for deduplication: an applicant's latest record sorts last.
ARRIVAL_ORDER = ("received_at", "file_id", "line_no")


def parse_header() -> Column:
    """Parse a file's first line into an array of lowercase column names."""
    header_line = replace(substring_index("body", "\n", 1), lit("\r"))
    column_names = when(header_line != "", split_fields(lower(header_line)))
    return coalesce(column_names, array().cast("array<string>"))


def split_records(files_df: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Return one row per non-empty data line, with its ``raw`` text and parsed ``fields``.

    ``fields`` is null if a record has invalid quoting or its field count differs from the header's.
    ``per_file_columns`` are computed once from each file's ``header`` and added to its records.
    Lines are repartitioned before field parsing so that a large file is not parsed by a single
    task.
    """
    with_header_df = files_df.withColumn("header", parse_header()).withColumns(
        {"header_size": size("header"), **per_file_columns}
    )
    lines_df = with_header_df.select(
        "file_id",
        "received_at",
        "header_size",
        *per_file_columns,
        posexplode(split_lines(col("body"))).alias("position", "raw"),
    )
    records_df = lines_df.filter((col("position") > 0) & (col("raw") != ""))
    return (
        records_df.repartition("file_id", "position")
        .withColumn("fields", split_fields(col("raw")))
        .select(
            "file_id",
            "received_at",
            (col("position") + 1).alias("line_no"),
            "raw",
            when(size("fields") == col("header_size"), col("fields")).alias("fields"),
            *per_file_columns,
        )
    )


def parse_applications(files_df: DataFrame) -> DataFrame:
    """Parse files into records with arrival metadata, ``raw`` text, typed columns and ``rejection``.

    ``rejection`` is null for valid records. Materialise the result before filtering on it, or Spark
    will re-parse each record for every filter.
    """
    expected_header = literal_array(APPLICATION_SCHEMA.names)
    field_indices = transform(
        expected_header, lambda name: (array_position("header", name) - 1).cast("int")
    )
    # Skip the index lookup in the common case where the header matches the schema exactly.
    records_df = split_records(
        files_df, places=when(col("header") != expected_header, field_indices)
    )
    ordered_fields = when(
        col("places").isNull() | col("fields").isNull(), col("fields")
    ).otherwise(transform("places", lambda index: get("fields", index)))
    cleaned_fields = transform(
        ordered_fields, lambda value: when(~is_missing(value), value)
    )
    records_df = records_df.select(*ARRIVAL_ORDER, "raw", cleaned_fields.alias("texts"))
    typed_df = records_df.selectExpr(
        "*",
        *(
            f"try_cast(texts[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
            for index, field in enumerate(APPLICATION_SCHEMA)
        ),
    )
    rejection_reason = (
        when(col("texts").isNull(), MALFORMED)
        .when(
            col("texts")[APPLICATION_SCHEMA.names.index(CLIENT_ID)].isNull(), MISSING_ID
        )
        .when(_has_bad_number(), BAD_NUMBER)
    )
    return typed_df.withColumn("rejection", rejection_reason).drop("texts")


def _has_bad_number() -> Column:
    """Check whether any numeric field contains text that is not a finite number of its type.

    Casting alone is too lenient: it accepts surrounding whitespace, "Infinity", "1f" and
    hexadecimal. A single regex check for invalid characters across the concatenated numeric fields
    rejects these. Failed casts are mapped to infinity, so the overflow check also catches them.
    """
    raw_exprs = {
        name: f"texts[{APPLICATION_SCHEMA.names.index(name)}]"
        for name in (CLIENT_ID, *get_numeric_features(APPLICATION_SCHEMA))
    }
    has_invalid_chars = expr(f"concat_ws('', {', '.join(raw_exprs.values())})").rlike(
        r"[^0-9+\-.eE]"
    )
    magnitude_exprs = (
        f"coalesce(abs(double({name})), if({raw_expr} IS NULL, 0D, double('inf')))"
        for name, raw_expr in raw_exprs.items()
    )
    return has_invalid_chars | expr(
        f"greatest({', '.join(magnitude_exprs)}) = double('inf')"
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return valid ``parse_applications`` records with arrival metadata and application columns."""
    return records_df.filter(col("rejection").isNull()).drop("raw", "rejection")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return rejected ``parse_applications`` records with file ID, line number, raw text and reason."""
    rejected_df = records_df.filter(col("rejection").isNotNull())
    return rejected_df.select(
        "file_id", "line_no", "raw", col("rejection").alias("reason")
    )


def get_compact_columns() -> list[Column | str]:
    """Return a compact projection: the client ID, string columns and a ``numeric_values`` array."""
    numeric_values = double_array(get_numeric_features(APPLICATION_SCHEMA)).alias(
        "numeric_values"
    )
    return [CLIENT_ID, *get_string_columns(APPLICATION_SCHEMA), numeric_values]
