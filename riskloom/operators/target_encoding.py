"""Out-of-fold target encoding (Micci-Barreca, 2001): encode categories as smoothed means of a binary label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    get,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.operators.relational import (
    join_rollups,
    join_rollup_salted,
    is_small,
    melt,
)
from riskloom.operators.sampling import FOLDS

SMOOTHING = 20.0


def _build_fold_count_exprs(label: str) -> list[Column]:
    """Build ``rows`` and ``positives`` count arrays. Index 0 covers all folds; index ``k`` excludes fold ``k``."""
    fold_filters = [col("fold") != fold for fold in range(FOLDS + 1)]
    return [
        array(*map(count_if, fold_filters)).alias("rows"),
        array(
            *(count_if(fold_filter & (col(label) == 1)) for fold_filter in fold_filters)
        ).alias("positives"),
    ]


def fit_target_rates(
    train: DataFrame, columns: Sequence[str], label: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute smoothed target rates as ``(column_name, category, rates, overall_rates)``.

    Null is a separate category. In both arrays, index 0 uses all rows and index ``k`` excludes fold ``k``.
    Each rate is shrunk towards the overall rate, with ``smoothing`` as the pseudo-count.
    """
    totals = train.agg(*_build_fold_count_exprs(label)).first()
    overall_rates = [
        positives / rows if rows else None for rows, positives in zip(*totals)
    ]
    positives = col("positives")
    rows = col("rows")
    priors = col("overall_rates")
    rates = (
        try_divide(positives[k] + smoothing * priors[k], rows[k] + smoothing)
        for k in range(FOLDS + 1)
    )
    return (
        melt(train, columns, ["fold", label], value="category", value_type="string")
        .groupBy("column_name", "category")
        .agg(*_build_fold_count_exprs(label))
        .withColumn("overall_rates", lit(overall_rates).cast("array<double>"))
        .select(
            "column_name", "category", array(*rates).alias("rates"), "overall_rates"
        )
    )


def encode_by_target(
    rows: DataFrame, rates_df: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return each row's ``key``, which must include ``fold``, and ``columns`` encoded as out-of-fold rates.

    Rows with a null fold use the rates fitted on all rows; unseen categories fall back to the overall rate.
    ``rates_df`` should be a materialized table. If it is too large to broadcast, frequent categories are salted.
    """
    join_key = struct("column_name", "category").alias("entry")
    melted_df = melt(rows, columns, key, value="category", value_type="string").select(
        *key, "column_name", join_key
    )
    lookup_df = rates_df.select(join_key, "rates")
    if is_small(lookup_df):
        melted_df = join_rollups(melted_df, "entry", broadcast(lookup_df))
    else:
        melted_df = join_rollup_salted(melted_df, "entry", lookup_df, key)
    fold_index = coalesce("fold", lit(0))
    overall_rates = lit(rates_df.agg(first("overall_rates")).first()[0]).cast(
        "array<double>"
    )
    rate = coalesce(get("rates", fold_index), get(overall_rates, fold_index))
    return melted_df.groupBy(*key).agg(
        *(F.max(when(col("column_name") == name, rate)).alias(name) for name in columns)
    )
