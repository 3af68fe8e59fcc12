"""Build the full exploration report in one job, sharing history table scans across sections.

Each history table is scanned once into a materialized summary, and once more if it has a histogram.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from riskloom.features import history
from riskloom.functions.columns import Bands
from riskloom.operators.correlation import correlate_with_label
from riskloom.operators.encoding import melt_categories
from riskloom.operators.relational import (
    join_rollups,
    melt,
    scalar_aggregate,
    union_by_name,
)
from riskloom.operators.rollup import (
    build_agg_exprs,
    finalize_rollup,
    maximum,
    mean,
    merge_rollups,
    to_partial_measures,
    minimum,
    size,
)
from riskloom.plans import exploration
from riskloom.plans.exploration import (
    BUREAU_COUNT_BANDS,
    REFUSAL_BANDS,
    REPAYMENT_METRICS,
    STATUS_COLUMNS,
)
from riskloom.schema import (
    APPLICATION_TABLES,
    CLIENT_ID,
    CREDIT_ID,
    DAY_SENTINEL,
    HISTORY_TABLES,
    LABEL,
)
from riskloom.session import background_jobs, run_concurrently
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.storage import materialize
from riskloom.sources.tables import Tables

APPLICATION_SECTIONS = {
    "missing_summary": exploration.missing_summary,
    "density_by_class": exploration.density_by_class,
    "preview": exploration.preview_rows,
    "class_balance": exploration.class_balance,
    "employment_histogram": exploration.employment_histogram,
    "default_rate_by_category": exploration.default_rate_by_category,
    "default_rate_by_age": exploration.default_rate_by_age,
    "correlation_matrix": exploration.correlation_matrix,
    "target_correlation": exploration.target_correlation,
}


class HistorySummaries:
    """History tables pre-aggregated to one row per client (or credit) and status."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.metrics = history.behaviour_measures() | {
            "dpd_rate": ("bureau_balance", mean(history.overdue_month_flag()))
        }
        self.shown = {
            name: specs
            for name, specs in exploration.history_measures().items()
            if name != "bureau"
        }
        summary_dfs = run_concurrently(
            tables.spark, *(partial(self._summarise, name) for name in HISTORY_TABLES)
        )
        self.stored = dict(zip(HISTORY_TABLES, summary_dfs))

    def _summarise(self, name: str) -> DataFrame:
        df = self.tables[name]
        df = (
            history.with_payment_features(df) if name == "installments_payments" else df
        )
        measures = to_partial_measures(
            {
                metric: measure
                for metric, (table, measure) in self.metrics.items()
                if table == name
            }
        )
        for measure_name, (value, _) in self.shown.get(name, {}).items():
            measures |= {
                f"{measure_name}_min": minimum(value),
                f"{measure_name}_max": maximum(value),
            }
        grouped = df.groupBy(
            CLIENT_ID if CLIENT_ID in df.columns else CREDIT_ID,
            *STATUS_COLUMNS.get(name, ()),
        )
        return materialize(
            grouped.agg(*build_agg_exprs(measures | {"rows": size()})),
            "history-summary",
        )

    def metric(self, name: str) -> DataFrame:
        table, measure = self.metrics[name]
        key = self.stored[table].columns[0]
        merged_df = merge_rollups(
            self.stored[table].filter(col(key).isNotNull()), key, {name: measure}
        )
        return finalize_rollup(merged_df, key, {name: measure})

    def labels_with(self, *metrics: str) -> DataFrame:
        return join_rollups(
            self.tables["application_train"].select(CLIENT_ID, LABEL),
            CLIENT_ID,
            *map(self.metric, metrics),
        )

    def default_rate_by(self, metric: str, bands: Bands) -> DataFrame:
        return exploration.default_rate_by_metric(
            self.labels_with(metric), metric, bands
        )

    def status_counts(self) -> DataFrame:
        counts = {
            name: melt_categories(self.stored[name], columns, ["rows"])
            .groupBy("column_name", "category")
            .agg(F.sum("rows").alias("row_count"))
            for name, columns in STATUS_COLUMNS.items()
        }
        return exploration.rank_statuses(counts)

    def histograms(self) -> DataFrame:
        bureau_counts = self.metric("bureau_count")
        bounds_dfs = [
            exploration.unpivot_measures(
                bureau_counts, exploration.history_measures()["bureau"].items()
            )
        ]
        for table, specs in self.shown.items():
            bound_specs = (
                (name, (col(f"{name}_{bound}"), specs[name][1]))
                for name in specs
                for bound in ("min", "max")
            )
            bounds_dfs.append(
                exploration.unpivot_measures(self.stored[table], bound_specs)
            )
        return exploration.build_history_histograms(
            self.tables, bureau_counts, union_by_name(bounds_dfs)
        )


def _aggregate_metrics(df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Evaluate named SQL aggregates and return them as ``(metric, metric_value)`` rows."""
    metrics_df = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    )
    return melt(metrics_df, list(agg_exprs), name="metric", value="metric_value")


def _compute_headline_metrics(
    summaries: HistorySummaries, missing: DataFrame
) -> DataFrame:
    """Compute the report's 28 headline metrics."""
    tables = summaries.tables
    train_df = summaries.tables["application_train"]
    extra_exprs = {
        "application_train": {
            "default_percent": f"100 * avg({LABEL})",
            "sentinel_percent": f"100 * avg(int(days_employed <=> {DAY_SENTINEL}))",
        },
        "installments_payments": {"late_share": "sum(late_ratio_sum) / sum(rows)"},
    }

    def compute_table_metrics(name: str, df: DataFrame, count_expr: str) -> DataFrame:
        shape_exprs = {
            f"rows_{name}": count_expr,
            f"columns_{name}": str(len(tables[name].columns)),
        }
        return _aggregate_metrics(df, **shape_exprs, **extra_exprs.get(name, {}))

    bureau_stats_df = summaries.metric("bureau_count").selectExpr(
        "count(*) AS clients",
        "avg(bureau_count) AS mean_loans",
        "max(bureau_count) AS max_loans",
    )
    correlations_df = correlate_with_label(
        summaries.labels_with(*REPAYMENT_METRICS), REPAYMENT_METRICS, LABEL
    )
    return union_by_name(
        [
            *(
                compute_table_metrics(name, tables[name], "count(*)")
                for name in APPLICATION_TABLES
            ),
            *(
                compute_table_metrics(name, df, "coalesce(sum(rows), 0)")
                for name, df in summaries.stored.items()
            ),
            _aggregate_metrics(
                missing,
                columns_with_missing="count(*)",
                columns_high_missing="count_if(high_missing)",
            ),
            _aggregate_metrics(
                bureau_stats_df.withColumn(
                    "applicants", scalar_aggregate(train_df, count_distinct(CLIENT_ID))
                ),
                bureau_percent_of_train="try_divide(100 * clients, applicants)",
                mean_loans="mean_loans",
                max_loans="max_loans",
            ),
            _aggregate_metrics(
                summaries.metric("dpd_rate"), mean_dpd_rate="avg(dpd_rate)"
            ),
            correlations_df.selectExpr(
                "'corr_' || feature AS metric", "correlation AS metric_value"
            ),
        ]
    )


def exploration_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write each report section as a table and return the headline metrics."""
    report_folder = RunFolder(spark, report_dir)

    def write_section(
        name: str, build_section: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        return report_folder.save(name, build_section(*args))

    with background_jobs(spark) as submit:
        futures = {
            name: submit(write_section, name, job, spark, data_dir)
            for name, job in APPLICATION_SECTIONS.items()
        }
        summaries = HistorySummaries(Tables(spark, data_dir))
        submit(write_section, "history_histograms", summaries.histograms)
        submit(write_section, "status_value_counts", summaries.status_counts)
        submit(
            write_section,
            "default_rate_by_bureau_count",
            summaries.default_rate_by,
            "bureau_count",
            BUREAU_COUNT_BANDS,
        )
        submit(
            write_section,
            "default_rate_by_refusal_ratio",
            summaries.default_rate_by,
            "refused_ratio",
            REFUSAL_BANDS,
        )
        return write_section(
            "headline_figures",
            _compute_headline_metrics,
            summaries,
            futures["missing_summary"].result(),
        )
