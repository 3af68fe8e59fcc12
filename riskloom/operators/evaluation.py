"""Model evaluation: AUC by fold and boosting round, confusion matrices, deciles and example clients."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    rint,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.trees import Model
from riskloom.operators.auc import (
    POOLED_FOLD,
    auc_from_tallies,
    roc_auc,
    with_pooled_group,
)
from riskloom.operators.ranking import rank_rows, slice_by_magnitude, summary_window
from riskloom.operators.relational import scalar_aggregate
from riskloom.operators.scoring import predicted_class, compute_staged_histograms
from riskloom.schema import CLIENT_ID, LABEL
from riskloom.sources.storage import checkpoint


def model_auc(
    scores_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``roc_auc`` of a tree model's scores or margins against the label."""
    return roc_auc(scores_df, score_col, LABEL, by, totals, slicing=slice_by_magnitude)


def auc_by_fold(scores_df: DataFrame) -> DataFrame:
    """Compute the exact AUC of out-of-fold scores per fold, with the pooled AUC as fold 0."""
    return model_auc(
        with_pooled_group(scores_df.select("fold", "score", LABEL)), ["fold"]
    )


def summarise_folds(fold_aucs_df: DataFrame) -> DataFrame:
    """Summarise ``auc_by_fold`` in one row: mean, standard deviation, best fold and pooled AUC.

    Uses the population standard deviation. Ties go to the lowest fold number, and folds with a null
    AUC are ignored.
    """
    auc = when(col("fold") != POOLED_FOLD, col("auc"))
    sort_key = when(auc.isNotNull(), struct(auc, -col("fold")))
    return fold_aucs_df.agg(
        count(auc).cast("int").alias("folds"),
        avg(auc).alias("mean_auc"),
        stddev_pop(auc).alias("std_auc"),
        max_by("fold", sort_key).alias("best_fold"),
        F.max(auc).alias("best_auc"),
        F.max(when(col("fold") == POOLED_FOLD, col("auc"))).alias("oof_auc"),
    )


def compute_fold_curves(frame: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Return ``(fold, round_no, auc)``: each fold's exact AUC after each boosting round of its model."""
    aucs_df = auc_from_tallies(compute_staged_histograms(frame, models, LABEL))
    return aucs_df.select(col("group").cast("int").alias("fold"), "round_no", "auc")


def auc_by_round(frame: DataFrame, model: Model) -> DataFrame:
    """Compute the learning curve: ``train_auc`` and ``valid_auc`` after each boosting round.

    The boolean column ``held_out`` is true for validation rows and false for training rows. The
    margins of all boosting rounds are computed in a single pass over the trees.
    """
    aucs_df = compute_fold_curves(
        frame.withColumn("fold", col("held_out").cast("int")), {0: model, 1: model}
    )
    return aucs_df.groupBy("round_no").agg(
        F.max(when(col("fold") == 0, col("auc"))).alias("train_auc"),
        F.max(when(col("fold") == 1, col("auc"))).alias("valid_auc"),
    )


def find_early_stopping_rounds(curves_df: DataFrame, patience: int) -> DataFrame:
    """Find each fold's early stopping round from its validation curve ``(fold, round_no, auc)``.

    The best boosting round changes only on a strictly higher AUC. Boosting stops after
    ``patience`` rounds without improvement, and any later improvement is ignored.
    """
    running_window = summary_window("fold").orderBy("round_no")
    running_best = F.max(struct("auc", (-col("round_no")).alias("earliness"))).over(
        running_window
    )
    progress_df = curves_df.filter(col("auc").isNotNull()).select(
        "fold",
        (-running_best["earliness"]).alias("best_round"),
        running_best["auc"].alias("best_auc"),
        col("round_no").alias("last_round"),
    )
    should_stop = col("last_round") - col("best_round") >= patience
    state = struct(
        "best_round", "best_auc", "last_round", should_stop.alias("stopped_early")
    )
    final_state = coalesce(
        min_by(state, when(should_stop, col("last_round"))), max_by(state, "last_round")
    )
    return (
        progress_df.groupBy("fold")
        .agg(final_state.alias("outcome"))
        .select("fold", "outcome.*")
    )


def confusion_by_cutoff(scores_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix at each whole-percent cut-off. Scores at or above it are predicted positive.

    Each row is counted once, at the highest cut-off it meets. Cumulative sums over the 101 cut-offs
    then give the full counts.
    """
    nearest_cutoff = rint(col("score") * 100)
    max_cutoff = when(col("score") >= nearest_cutoff / 100, nearest_cutoff).otherwise(
        nearest_cutoff - 1
    )
    binned_df = scores_df.select(max_cutoff.cast("int").alias("cutoff_percent"), LABEL)
    cutoffs_df = scores_df.sparkSession.range(0, 101, 1, 1).selectExpr(
        "int(id) AS cutoff_percent"
    )
    counts_df = (
        binned_df.unionByName(cutoffs_df, allowMissingColumns=True)
        .groupBy("cutoff_percent")
        .agg(
            count_if(col(LABEL) == 1).alias("bad"),
            count_if(col(LABEL) == 0).alias("good"),
        )
    )
    global_window = summary_window()
    running_window = global_window.orderBy(desc("cutoff_percent"))
    positives = F.sum("bad").over(global_window)
    negatives = F.sum("good").over(global_window)
    true_positives = F.sum("bad").over(running_window)
    false_positives = F.sum("good").over(running_window)
    return counts_df.select(
        "cutoff_percent",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (positives - true_positives).alias("false_negatives"),
        (negatives - false_positives).alias("true_negatives"),
        try_divide(true_positives, positives).alias("true_positive_rate"),
        try_divide(false_positives, negatives).alias("false_positive_rate"),
        try_divide(
            true_positives + negatives - false_positives, positives + negatives
        ).alias("accuracy"),
        try_divide(negatives, positives + negatives).alias("always_repaid_accuracy"),
    )


def decile_table(scores_df: DataFrame) -> DataFrame:
    """Compare predicted and observed risk by score decile, with decile 1 the riskiest."""
    # Ranking reads its input twice, first to sample range boundaries. Checkpoint to avoid scoring twice.
    scores_df = checkpoint(scores_df.select(CLIENT_ID, LABEL, "margin", "score"))
    ranked_df = rank_rows(scores_df, [desc("margin"), CLIENT_ID])
    binned_df = ranked_df.withColumn(
        "rows", scalar_aggregate(scores_df, count("*"))
    ).withColumn("decile", expr("int(1 + (10 * (rank_no - 1)) div rows)"))
    deciles_df = binned_df.groupBy("decile").agg(
        count("*").alias("clients"),
        F.sum(LABEL).alias("defaults"),
        avg(LABEL).alias("default_rate"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    global_window = summary_window()
    cumulative_defaults = F.sum("defaults").over(global_window.orderBy("decile"))
    return deciles_df.withColumn(
        "captured_share",
        try_divide(cumulative_defaults, F.sum("defaults").over(global_window)),
    )


def pick_exemplars(scores_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Select up to three example clients, as ``(client_role, id, label, oof_score)``.

    These are the most confident correct and incorrect predictions and the first unlabelled client.
    Ties go to the lowest id, and roles without a candidate are omitted.
    """
    role = when(predicted_class() == col(LABEL), "correct").otherwise("wrong")
    candidate = struct(
        (-F.abs("margin")).alias("doubt"),
        CLIENT_ID,
        LABEL,
        col("score").alias("oof_score"),
    )
    most_confident_df = (
        scores_df.groupBy(role.alias("client_role"))
        .agg(F.min(candidate).alias("surest"))
        .select("client_role", "surest.*")
        .drop("doubt")
    )
    test_client_df = unlabelled_df.agg(
        lit("test").alias("client_role"), F.min(CLIENT_ID).alias(CLIENT_ID)
    )
    return most_confident_df.unionByName(
        test_client_df.filter(col(CLIENT_ID).isNotNull()), allowMissingColumns=True
    )
