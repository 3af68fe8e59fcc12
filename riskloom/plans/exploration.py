"""Exploratory data analysis: class balance, missing values, distributions and correlations with default."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.features import history
from riskloom.features.application import EXTERNAL_SCORES, with_application_features
from riskloom.functions.columns import (
    Bands,
    clip,
    assign_band,
    days_to_years,
    is_sentinel,
    percent,
    sentinel_to_null,
)
from riskloom.operators.correlation import correlate_pairs, correlate_with_label
from riskloom.operators.encoding import count_categories, melt_categories
from riskloom.operators.histogram import (
    BIN_COLUMNS,
    column_histograms,
    histogram,
    with_density,
)
from riskloom.operators.profiling import (
    default_rate_measures,
    default_rate_by,
    rank_categories,
    rank_missing,
    get_table_shapes,
)
from riskloom.operators.ranking import rank_key, rank_summary, summary_window
from riskloom.operators.relational import (
    join_rollups,
    melt,
    scalar_aggregate,
    top_k,
    union_by_name,
    union_tagged,
)
from riskloom.operators.rollup import count, rollup, size, total
from riskloom.schema import CLIENT_ID, LABEL, SOURCE_TABLES, get_string_columns
from riskloom.sources.tables import Tables, read_table

# The main categorical and numeric columns covered by the reports.
KEY_CATEGORICAL_COLUMNS = (
    "code_gender",
    "name_contract_type",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "occupation_type",
)
KEY_NUMERIC_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    *EXTERNAL_SCORES,
    "region_rating_client",
    "cnt_children",
)
KEY_DERIVED_COLUMNS = (
    "credit_income_ratio",
    "annuity_income_ratio",
    "credit_annuity_ratio",
    "age_years",
    "employment_years",
    "income_per_person",
    "ext_source_mean",
)
AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
DENSITY_COLUMNS_BY_BINS = {
    50: (*AMOUNT_COLUMNS, "days_birth", "days_employed", *EXTERNAL_SCORES),
    40: EXTERNAL_SCORES,
}
REPAYMENT_METRICS = ("pos_dpd_mean", "cc_dpd_mean", "late_ratio")
STATUS_COLUMNS = {
    "bureau": ["credit_active"],
    "bureau_balance": ["status"],
    "previous_application": ["name_contract_status", "name_contract_type"],
    "pos_cash_balance": ["name_contract_status"],
}

# The bands by which default rates are reported.
AGE_BANDS = Bands(
    (18, 25, 35, 45, 55, 65, 100), ("18-25", "25-35", "35-45", "45-55", "55-65", "65+")
)
BUREAU_COUNT_BANDS = Bands((-1, 0, 2, 5, 10, 100), ("0", "1-2", "3-5", "6-10", "10+"))
REFUSAL_BANDS = Bands(
    (-1, 0, 0.25, 0.5, 0.75, 1), ("0%", "1-25%", "25-50%", "50-75%", "75-100%")
)

PREVIEW_ROWS = 3
TOP_POS_STATUSES = 5
TOP_MISSING_COLUMNS = 20
RECENT_DAYS = 365


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _load_labels_with_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return history.with_behaviour_metrics(
        tables["application_train"].select(CLIENT_ID, LABEL), tables, *metrics
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the eight source tables."""
    return get_table_shapes(
        {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the training applications with the lowest client IDs."""
    return top_k(_read_train(spark, data_dir), PREVIEW_ROWS, CLIENT_ID)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each class, with the repaid-to-defaulted imbalance ratio."""
    class_counts = (
        _read_train(spark, data_dir).groupBy(LABEL).agg(F.count("*").alias("clients"))
    )
    global_window = summary_window()
    total_count = F.sum("clients").over(global_window)
    default_count = F.sum(col("clients") * col(LABEL)).over(global_window)
    return class_counts.withColumns(
        {
            "class_percent": percent("clients", total_count),
            "imbalance_ratio": try_divide(total_count - default_count, default_count),
        }
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the application columns that have missing values by missing count, descending."""
    return rank_missing(_read_train(spark, data_dir))


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application columns with over 50% missing values, and the number of such columns."""
    high_missing_df = missing_summary(spark, data_dir).filter("high_missing")
    column_count = F.count("*").over(summary_window())
    return high_missing_df.select(
        "column_name", "missing_percent", column_count.alias("high_missing_columns")
    )


def emptiest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 application columns with the most missing values."""
    missing_df = missing_summary(spark, data_dir).select(
        "column_name", "missing_count", "missing_percent"
    )
    return top_k(missing_df, TOP_MISSING_COLUMNS, desc("missing_count"), "column_name")


def sentinel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of applications with the "not employed" sentinel in ``days_employed``."""
    counts = _read_train(spark, data_dir).agg(
        F.count("*").alias("row_count"),
        count_if(is_sentinel("days_employed")).alias("sentinel_count"),
    )
    return counts.withColumn("sentinel_percent", percent("sentinel_count", "row_count"))


def employment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of job tenure in years for employed applicants."""
    years = days_to_years(sentinel_to_null("days_employed")).alias("years")
    return column_histograms(
        _read_train(spark, data_dir).select(years), ["years"], 50
    ).select(*BIN_COLUMNS)


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of income, credit, annuity and goods price over all training applications."""
    return column_histograms(_read_train(spark, data_dir), AMOUNT_COLUMNS, 50).select(
        "column_name", *BIN_COLUMNS
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the main numeric columns by class (repaid or defaulted)."""
    train_df = _read_train(spark, data_dir)
    group_columns = ["column_name", "bins", LABEL]
    unpivoted_df = union_by_name(
        melt(train_df, columns, [LABEL]).withColumn("bins", lit(bins))
        for bins, columns in DENSITY_COLUMNS_BY_BINS.items()
    )
    return with_density(
        histogram(unpivoted_df, "bins", group_columns), group_columns
    ).select(*group_columns, *BIN_COLUMNS, "density")


def history_measures() -> dict[str, dict[str, tuple[Column, int]]]:
    """Return each measure's clipped expression and bin count, by table. The bureau measure is per client."""
    return {
        "bureau": {"bureau_loans": (clip("bureau_count", upper=20), 20)},
        "pos_cash_balance": {"pos_dpd": (clip("sk_dpd", upper=50), 30)},
        "credit_card_balance": {
            "card_dpd": (clip("sk_dpd", upper=30), 30),
            "card_balance_limit_ratio": (clip(history.balance_limit_ratio(), 0, 2), 50),
        },
        "installments_payments": {
            "payment_diff": (clip("payment_diff", -10_000, 10_000), 50),
            "days_past_due": (clip("days_past_due", upper=30), 30),
        },
    }


def unpivot_measures(
    df: DataFrame, measures: Iterable[tuple[str, tuple[Column, int]]]
) -> DataFrame:
    """Unpivot to one ``(measure, bins, value)`` row per input row and measure."""
    structs = (
        struct(
            lit(name).alias("measure"),
            lit(bins).alias("bins"),
            value.cast("double").alias("value"),
        )
        for name, (value, bins) in measures
    )
    return df.select(inline(array(*structs)))


def build_history_histograms(
    tables: Tables, bureau_counts: DataFrame, bounds_df: DataFrame | None = None
) -> DataFrame:
    """Build ``history_histograms`` using a precomputed ``bureau_count`` per client."""
    payments_df = history.with_payment_features(tables["installments_payments"])
    sources = tables.replace(bureau=bureau_counts, installments_payments=payments_df)
    unpivoted_df = union_by_name(
        unpivot_measures(sources[name], specs.items())
        for name, specs in history_measures().items()
    )
    return histogram(unpivoted_df, "bins", ["measure"], bounds_df).select(
        "measure", *BIN_COLUMNS
    )


def history_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six histograms from the history tables, clipping values so long tails don't dominate."""
    tables = Tables(spark, data_dir)
    return build_history_histograms(
        tables, rollup(tables["bureau"], CLIENT_ID, {"bureau_count": size()})
    )


def application_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for each string column of the training applications."""
    train_df = _read_train(spark, data_dir)
    counts = count_categories(train_df, get_string_columns(train_df.schema))
    return rank_categories(counts, "row_count", ["column_name"])


def rank_statuses(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``status_value_counts`` by ranking each table's ``count_categories`` output."""
    ranked_df = rank_categories(
        union_tagged("table_name", counts), "row_count", ["table_name", "column_name"]
    )
    return ranked_df.filter(
        (col("table_name") != "pos_cash_balance") | (col("rank_no") <= TOP_POS_STATUSES)
    )


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses and contract types in the history tables, keeping the top five for POS/cash balances."""
    tables = Tables(spark, data_dir)
    return rank_statuses(
        {
            name: count_categories(tables[name], columns)
            for name, columns in STATUS_COLUMNS.items()
        }
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of six key categorical columns by default rate, descending."""
    train_df = _read_train(spark, data_dir)
    rates_df = (
        melt_categories(train_df, KEY_CATEGORICAL_COLUMNS, [LABEL])
        .groupBy("column_name", "category")
        .agg(*default_rate_measures(LABEL))
    )
    ranked_df = rank_categories(rates_df, "default_rate", ["column_name"])
    return ranked_df.withColumn("overall_rate", scalar_aggregate(train_df, avg(LABEL)))


def default_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by age band."""
    band = assign_band(days_to_years("days_birth"), AGE_BANDS)
    return default_rate_by(_read_train(spark, data_dir), band, AGE_BANDS.labels, LABEL)


def default_rate_by_metric(
    clients_df: DataFrame, metric: str, bands: Bands
) -> DataFrame:
    return default_rate_by(
        clients_df, assign_band(coalesce(metric, lit(0)), bands), bands.labels, LABEL
    )


def default_rate_by_bureau_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by number of credits at other lenders. Missing history counts as 0."""
    return default_rate_by_metric(
        _load_labels_with_metrics(spark, data_dir, "bureau_count"),
        "bureau_count",
        BUREAU_COUNT_BANDS,
    )


def default_rate_by_refusal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by share of previous applications refused. Missing history counts as 0."""
    return default_rate_by_metric(
        _load_labels_with_metrics(spark, data_dir, "refused_ratio"),
        "refused_ratio",
        REFUSAL_BANDS,
    )


def default_rate_by_lateness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by trend in late-payment rate, comparing the last year with earlier history."""
    tables = Tables(spark, data_dir)
    due_day = col("days_instalment")
    measures = {}
    for period, in_period in {
        "recent": due_day >= -RECENT_DAYS,
        "older": due_day < -RECENT_DAYS,
    }.items():
        late_flag = when(in_period, history.late_payment_flag())
        measures |= {
            f"{period}_rows": count(late_flag),
            f"{period}_late": total(late_flag),
        }
    clients_df = join_rollups(
        tables["application_train"],
        CLIENT_ID,
        rollup(tables["installments_payments"], CLIENT_ID, measures),
    )
    # Cross-multiply to compare the two rates exactly, without floating-point division.
    recent_scaled = col("recent_late").cast("decimal(19)") * col("older_rows")
    older_scaled = col("older_late").cast("decimal(19)") * col("recent_rows")
    change = (
        when(recent_scaled > older_scaled, "worse")
        .when(recent_scaled < older_scaled, "better")
        .otherwise("same")
    )
    trend = when(least("recent_rows", "older_rows") > 0, change).otherwise("unknown")
    return default_rate_by(
        clients_df, trend, ("worse", "same", "better", "unknown"), LABEL, "trend"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label and ten key numeric columns."""
    return correlate_pairs(_read_train(spark, data_dir), [LABEL, *KEY_NUMERIC_COLUMNS])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank key raw and derived features separately by correlation with the label, most negative first."""
    train_df = _read_train(spark, data_dir)
    correlations_by_kind = {
        "raw": correlate_with_label(train_df, KEY_NUMERIC_COLUMNS, LABEL),
        "derived": correlate_with_label(
            with_application_features(train_df), KEY_DERIVED_COLUMNS, LABEL
        ),
    }
    correlations_df = union_tagged("feature_kind", correlations_by_kind).select(
        "feature", "feature_kind", "pair_count", "correlation"
    )
    sort_keys = [rank_key("correlation").asc_nulls_last(), "feature"]
    return rank_summary(correlations_df, sort_keys, by=["feature_kind"])


def derived_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the 18 derived application features with the label."""
    train_df = _read_train(spark, data_dir)
    features_df = with_application_features(train_df)
    return correlate_with_label(
        features_df, features_df.columns[len(train_df.columns) :], LABEL
    )


def client_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training application's label to five metrics of the client's past credit behaviour."""
    return _load_labels_with_metrics(spark, data_dir)


def behaviour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate days past due and late-payment rate with the label, for clients who have that history."""
    clients_df = _load_labels_with_metrics(spark, data_dir, *REPAYMENT_METRICS)
    correlations_df = correlate_with_label(clients_df, REPAYMENT_METRICS, LABEL)
    return correlations_df.withColumnRenamed("feature", "metric")


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct clients per table as a percentage of train's. This compares counts, so it can exceed 100."""
    counts = {
        name: read_table(spark, data_dir, name).agg(
            F.count("*").alias("row_count"), count_distinct(CLIENT_ID).alias("clients")
        )
        for name in ("application_train", "bureau", "previous_application")
    }
    train_client_count = F.max(
        when(col("table_name") == "application_train", col("clients"))
    )
    return union_tagged("table_name", counts).withColumn(
        "percent_of_train",
        percent("clients", train_client_count.over(summary_window())),
    )


def loans_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum number of bureau credits among clients with at least one."""
    return rollup(
        read_table(spark, data_dir, "bureau"), CLIENT_ID, {"loans": size()}
    ).agg(
        F.count("*").alias("clients"),
        avg("loans").alias("mean_loans"),
        F.max("loans").alias("max_loans"),
    )


def mean_dpd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of overdue months per bureau credit, averaged across credits."""
    return history.aggregate_bureau_balance(
        read_table(spark, data_dir, "bureau_balance")
    ).agg(
        F.count("*").alias("credits"), avg("bb_status_dpd_mean").alias("mean_dpd_rate")
    )


def payment_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of late and on-time payments."""
    late_flag = history.late_payment_flag()
    return read_table(spark, data_dir, "installments_payments").agg(
        F.count("*").alias("payments"),
        count_if(late_flag == 1).alias("late_payments"),
        avg(late_flag).alias("late_share"),
        (1 - avg(late_flag)).alias("on_time_share"),
    )
