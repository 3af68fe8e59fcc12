"""Credit history features: six history tables aggregated to one row per client.

Rows are not deduplicated and string comparisons are exact. Aggregates ignore nulls; with no
non-null values, a sum is 0 and a mean, minimum or maximum is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.functions.columns import clip, flag, sentinel_to_null, smoothed_ratio
from riskloom.operators.relational import join_rollups, is_small
from riskloom.operators.rollup import (
    Measure,
    count,
    count_equal,
    mean,
    rollup,
    fraction_equal,
    size,
    total,
)
from riskloom.schema import CLIENT_ID, CREDIT_ID, HISTORY_TABLES, LOAN_ID, SCHEMAS
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import Tables

# Monthly bureau status codes for overdue credits, in order of increasing severity.
OVERDUE_STATUSES = ("1", "2", "3", "4", "5")


def _build_stat_measures(
    prefix: str, value: Column | str, *statistics: str
) -> dict[str, Measure]:
    """Build one measure of ``value`` per statistic, each named ``<prefix>_<statistic>``."""
    return {
        f"{prefix}_{statistic}": Measure(statistic, value) for statistic in statistics
    }


def overdue_month_flag() -> Column:
    """Return 1 if the monthly bureau status is overdue, else 0."""
    return flag(col("status").isin(*OVERDUE_STATUSES))


def late_payment_flag() -> Column:
    """Return 1 if paid after the due date, else 0. Missed payments have a null date and are not flagged."""
    return flag(col("days_entry_payment") > col("days_instalment"))


def balance_limit_ratio() -> Column:
    """Return credit card utilization as the smoothed ratio of balance to credit limit."""
    return smoothed_ratio("amt_balance", "amt_credit_limit_actual")


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Append each payment's shortfall, days past due, late flag and payment ratio."""
    delay_days = col("days_entry_payment") - col("days_instalment")
    return payments.withColumns(
        {
            "payment_diff": col("amt_instalment") - col("amt_payment"),
            "days_past_due": clip(delay_days, lower=0.0),
            "late_payment": late_payment_flag(),
            "payment_ratio": smoothed_ratio("amt_payment", "amt_instalment"),
        }
    )


def aggregate_bureau_balance(bureau_balance: DataFrame) -> DataFrame:
    """Aggregate reporting history length and overdue frequency per bureau credit."""
    measures = {
        **_build_stat_measures(
            "bb_months_balance", "months_balance", "mean", "min", "count"
        ),
        **_build_stat_measures("bb_status_dpd", overdue_month_flag(), "sum", "mean"),
    }
    return rollup(bureau_balance, CREDIT_ID, measures)


def join_bureau_balance(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Join each bureau credit to its monthly balance aggregates."""
    return join_rollups(bureau, CREDIT_ID, aggregate_bureau_balance(bureau_balance))


def aggregate_bureau(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Aggregate the amount, age, status and delinquency of credits with other lenders per client."""
    measures = {
        "bureau_loan_count": count(CREDIT_ID),
        **_build_stat_measures(
            "bureau_amt_credit", "amt_credit_sum", "sum", "mean", "max"
        ),
        **_build_stat_measures(
            "bureau_amt_credit_debt", "amt_credit_sum_debt", "sum", "mean"
        ),
        **_build_stat_measures(
            "bureau_days_credit", "days_credit", "mean", "min", "max"
        ),
        "bureau_days_credit_update_mean": mean("days_credit_update"),
        "bureau_cnt_credit_prolong_sum": total("cnt_credit_prolong"),
        "bureau_amt_annuity_mean": mean("amt_annuity"),
        "bureau_active_count": count_equal("credit_active", "Active"),
        "bureau_closed_count": count_equal("credit_active", "Closed"),
        # Mean of means: credits are weighted equally, regardless of the number of months reported.
        "bureau_bb_dpd_mean": mean("bb_status_dpd_mean"),
        "bureau_bb_dpd_sum": total("bb_status_dpd_sum"),
    }
    return rollup(
        join_bureau_balance(bureau, bureau_balance), CLIENT_ID, measures
    ).withColumns(
        {
            "bureau_active_ratio": smoothed_ratio(
                "bureau_active_count", "bureau_loan_count"
            ),
            "bureau_debt_credit_ratio": smoothed_ratio(
                "bureau_amt_credit_debt_sum", "bureau_amt_credit_sum"
            ),
        }
    )


def aggregate_previous_applications(previous_applications: DataFrame) -> DataFrame:
    """Aggregate the amounts, terms and outcomes of previous applications to this lender per client.

    The sentinel is treated as null in ``days_decision`` but left as is in ``days_first_due``,
    to match how the saved models were trained.
    """
    measures = {
        "prev_app_count": count(LOAN_ID),
        **_build_stat_measures("prev_amt_credit", "amt_credit", "mean", "sum", "max"),
        "prev_amt_annuity_mean": mean("amt_annuity"),
        "prev_amt_goods_price_mean": mean("amt_goods_price"),
        **_build_stat_measures(
            "prev_days_decision", sentinel_to_null("days_decision"), "mean", "min"
        ),
        "prev_app_credit_ratio_mean": mean(
            smoothed_ratio("amt_application", "amt_credit")
        ),
        "prev_credit_goods_ratio_mean": mean(
            smoothed_ratio("amt_credit", "amt_goods_price")
        ),
        "prev_approved_count": count_equal("name_contract_status", "Approved"),
        "prev_refused_count": count_equal("name_contract_status", "Refused"),
        "prev_canceled_count": count_equal("name_contract_status", "Canceled"),
        "prev_consumer_count": count_equal("name_contract_type", "Consumer loans"),
        "prev_cash_count": count_equal("name_contract_type", "Cash loans"),
        "prev_cnt_payment_mean": mean("cnt_payment"),
        "prev_days_first_due_mean": mean("days_first_due"),
    }
    return rollup(previous_applications, CLIENT_ID, measures).withColumns(
        {
            f"prev_{outcome}_ratio": smoothed_ratio(
                f"prev_{outcome}_count", "prev_app_count"
            )
            for outcome in ("refused", "approved")
        }
    )


def pos_cash_measures() -> dict[str, Measure]:
    return {
        **_build_stat_measures("pos_months_balance", "months_balance", "mean", "min"),
        "pos_months_balance_size": size(),
        **_build_stat_measures("pos_sk_dpd", "sk_dpd", "mean", "max"),
        **_build_stat_measures("pos_sk_dpd_def", "sk_dpd_def", "mean", "max"),
        "pos_active_count": count_equal("name_contract_status", "Active"),
        "pos_completed_count": count_equal("name_contract_status", "Completed"),
    }


def aggregate_pos_cash(balances: DataFrame) -> DataFrame:
    """Aggregate history length, status and days past due of point-of-sale and cash loans per client."""
    return rollup(balances, CLIENT_ID, pos_cash_measures())


def aggregate_credit_card(balances: DataFrame) -> DataFrame:
    """Aggregate credit card balances, limits, drawings, repayments and days past due per client."""
    drawing_ratio = smoothed_ratio("amt_drawings_current", "amt_credit_limit_actual")
    measures = {
        "cc_months_balance_count": count("months_balance"),
        **_build_stat_measures("cc_amt_balance", "amt_balance", "mean", "max"),
        "cc_amt_credit_limit_mean": mean("amt_credit_limit_actual"),
        "cc_amt_drawings_mean": mean("amt_drawings_current"),
        "cc_amt_payment_mean": mean("amt_payment_current"),
        **_build_stat_measures("cc_sk_dpd", "sk_dpd", "mean", "max"),
        "cc_balance_limit_ratio_mean": mean(balance_limit_ratio()),
        "cc_drawing_ratio_mean": mean(drawing_ratio),
        "cc_cnt_drawings_mean": mean("cnt_drawings_current"),
    }
    return rollup(balances, CLIENT_ID, measures)


def aggregate_installments(payments: DataFrame) -> DataFrame:
    """Aggregate amounts due and paid, shortfalls and late payments per client."""
    measures = {
        "inst_count": count(LOAN_ID),
        **_build_stat_measures("inst_amt_instalment", "amt_instalment", "mean", "sum"),
        **_build_stat_measures("inst_amt_payment", "amt_payment", "mean", "sum"),
        **_build_stat_measures(
            "inst_payment_diff", "payment_diff", "mean", "max", "sum"
        ),
        **_build_stat_measures("inst_days_past_due", "days_past_due", "mean", "max"),
        **_build_stat_measures("inst_late_payment", "late_payment", "mean", "sum"),
        "inst_payment_ratio_mean": mean("payment_ratio"),
    }
    return rollup(with_payment_features(payments), CLIENT_ID, measures)


# One column per rollup that is null if and only if the client has no rows in that history table.
HISTORY_COUNT_COLUMNS = (
    "bureau_loan_count",
    "prev_app_count",
    "pos_months_balance_size",
    "cc_months_balance_count",
    "inst_count",
)


def build_history_features(clients: DataFrame, tables: Tables) -> DataFrame:
    """Build the 70 history features for each client. Client ids must be unique.

    A client with no rows in a history table gets null for all of that table's features. Each rollup
    is already partitioned by client, so the joins add no shuffle. Only the join key is selected from
    ``clients``: passing a wide application row through five joins would copy it ten times.
    """
    return join_rollups(
        clients.select(CLIENT_ID),
        CLIENT_ID,
        aggregate_bureau(tables["bureau"], tables["bureau_balance"]),
        aggregate_previous_applications(tables["previous_application"]),
        aggregate_pos_cash(tables["pos_cash_balance"]),
        aggregate_credit_card(tables["credit_card_balance"]),
        aggregate_installments(tables["installments_payments"]),
    )


def prefilter_history(clients: DataFrame, tables: Tables) -> Tables:
    """Filter the history tables to the given clients if their ids are small enough to broadcast.

    Scoring a daily batch then scans the history tables but aggregates only the matching rows.
    For a large client set the filter is not worth its cost, so the tables are returned unchanged.
    """
    client_ids = checkpoint(clients.select(CLIENT_ID))
    if not is_small(client_ids):
        return tables
    filtered = {
        name: tables[name].join(broadcast(client_ids), CLIENT_ID, "left_semi")
        for name in HISTORY_TABLES
        if CLIENT_ID in SCHEMAS[name].names
    }
    credit_ids = checkpoint(filtered["bureau"].select(CREDIT_ID))
    if is_small(credit_ids):
        filtered["bureau_balance"] = tables["bureau_balance"].join(
            broadcast(credit_ids), CREDIT_ID, "left_semi"
        )
    return tables.replace(**filtered)


def behaviour_measures() -> dict[str, tuple[str, Measure]]:
    """Map each client behaviour metric to its source table and measure.

    These are for reporting rather than model input, so the refusal ratio is not smoothed.
    """
    return {
        "bureau_count": ("bureau", size()),
        "refused_ratio": (
            "previous_application",
            fraction_equal("name_contract_status", "Refused"),
        ),
        "pos_dpd_mean": ("pos_cash_balance", mean("sk_dpd")),
        "cc_dpd_mean": ("credit_card_balance", mean("sk_dpd")),
        "late_ratio": ("installments_payments", mean(late_payment_flag())),
    }


def with_behaviour_metrics(
    applications: DataFrame, tables: Tables, *metrics: str
) -> DataFrame:
    """Append the named ``behaviour_measures`` (default: all), with null for clients without that history."""
    measures = behaviour_measures()
    rollups = []
    for metric in metrics or measures:
        table_name, measure = measures[metric]
        rollups.append(rollup(tables[table_name], CLIENT_ID, {metric: measure}))
    return join_rollups(applications, CLIENT_ID, *rollups)
