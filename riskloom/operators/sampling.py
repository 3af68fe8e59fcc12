"""Deterministic, id-based fold assignment and sampling, independent of input order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, pmod, xxhash64

from riskloom.operators.ranking import rank_rows, rank_summary
from riskloom.operators.relational import top_k
from riskloom.schema import CLIENT_ID, LABEL

FOLDS = 5
SEED = 42
BACKGROUND_ROWS = 100


def fold_by_id(num_folds: int = FOLDS) -> Column:
    """Derive the fold from the client id alone. This matches the holdout split of the saved fold models."""
    return (pmod(CLIENT_ID, lit(num_folds)) + 1).cast("int")


def assign_stratified_folds(
    frame: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return ``(id, label, fold)`` with each class balanced across folds to within one row.

    Rows are sorted by class and a seeded hash of the id, then assigned round-robin. The ranking is
    distributed, because a window partitioned by class would process the whole table in two tasks.
    """
    hashed_df = frame.select(
        CLIENT_ID, LABEL, xxhash64(lit(seed), CLIENT_ID).alias("draw")
    )
    ranked_df = rank_rows(hashed_df, [LABEL, "draw", CLIENT_ID])
    fold = (col("rank_no") - 1) % num_folds + 1
    return ranked_df.select(CLIENT_ID, LABEL, fold.cast("int").alias("fold"))


def draw_sample(
    frame: DataFrame, sample_size: int = BACKGROUND_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows, or all rows if there are fewer, numbered by ``draw_no``.

    Selects the rows with the smallest MD5 digests of ``<seed>:<id>``, so the sample is reproducible
    in other tools.
    """
    digest = md5(concat(lit(f"{seed}:"), col(CLIENT_ID).cast("string")))
    sample_df = top_k(
        frame.withColumn("_digest", digest), sample_size, "_digest", CLIENT_ID
    )
    ranked_df = rank_summary(sample_df, ["_digest", CLIENT_ID])
    return ranked_df.withColumnRenamed("rank_no", "draw_no").drop("_digest")
