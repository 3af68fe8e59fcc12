"""Trend features: the change in a client's delinquency from older to recent months.

All features derive from integer sums, which are partially aggregated before the shuffle and can be
merged from credit level to client level. Rows are weighted equally and are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from riskloom.features.history import overdue_month_flag
from riskloom.operators.relational import join_rollups
from riskloom.operators.rollup import Measure, count, merge_rollups, rollup, size, total
from riskloom.schema import CLIENT_ID, CREDIT_ID
from riskloom.sources.tables import Tables

RECENT_FROM_MONTH = -12


def _trend_sum_measures(recent_from_month: int) -> dict[str, Measure]:
    month, value = col("month"), col("value")
    recent_value = when(month >= recent_from_month, value)
    return {
        "rows": size(),
        "values": total(value),
        "months": total(month),
        "squares": total(month * month),
        "products": total(month * value),
        "recent_rows": count(recent_value),
        "recent_values": total(recent_value),
    }


def _compute_trend_features(sums: DataFrame, prefix: str) -> DataFrame:
    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(19)") * col(right).cast("decimal(19)")

    recent_mean = try_divide("recent_values", "recent_rows")
    older_mean = try_divide(
        col("values") - col("recent_values"), col("rows") - col("recent_rows")
    )
    covariance = multiply_as_decimal("rows", "products") - multiply_as_decimal(
        "months", "values"
    )
    variance = multiply_as_decimal("rows", "squares") - multiply_as_decimal(
        "months", "months"
    )
    slope = try_divide(covariance.cast("double"), variance.cast("double"))
    features = {
        "recent": recent_mean,
        "older": older_mean,
        "change": recent_mean - older_mean,
        "slope": slope,
    }
    return sums.select(
        CLIENT_ID,
        *(value.alias(f"{prefix}_dpd_{name}") for name, value in features.items()),
    )


def with_delinquency_trends(
    applications: DataFrame, tables: Tables, recent_from_month: int = RECENT_FROM_MONTH
) -> DataFrame:
    """Append the recent mean, older mean, change and monthly slope of three delinquency metrics.

    ``bb`` is the monthly bureau overdue flag; ``pos`` and ``cc`` are days past due on loans and credit
    cards. A mean is null if its period has no rows; a slope is null with fewer than two distinct months.
    """
    measures = _trend_sum_measures(recent_from_month)

    def aggregate_sums(table_name: str, key: str, value: Column) -> DataFrame:
        month = col("months_balance").cast("long").alias("month")
        return rollup(
            tables[table_name].select(key, month, value.alias("value")).dropna(),
            key,
            measures,
        )

    credit_sums = aggregate_sums(
        "bureau_balance", CREDIT_ID, overdue_month_flag()
    ).join(tables["bureau"], CREDIT_ID)
    joined_df = join_rollups(
        applications,
        CLIENT_ID,
        _compute_trend_features(merge_rollups(credit_sums, CLIENT_ID, measures), "bb"),
        _compute_trend_features(
            aggregate_sums("pos_cash_balance", CLIENT_ID, col("sk_dpd")), "pos"
        ),
        _compute_trend_features(
            aggregate_sums("credit_card_balance", CLIENT_ID, col("sk_dpd")), "cc"
        ),
    )
    return joined_df.select(
        *applications.columns, *joined_df.columns[len(applications.columns) :]
    )
