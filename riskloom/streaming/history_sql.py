"""DuckDB reference queries used to test the final output of the history streams."""

from riskloom.plans.features_sql import OVERDUE, ratio_sql, count_where_sql

BUREAU_DELINQUENCY_SQL = f"""
    SELECT sk_id_curr, count(*) AS reported_credits, sum(months)::BIGINT AS month_rows,
        sum(overdue)::BIGINT AS bureau_bb_dpd_sum, avg(overdue / months) AS bureau_bb_dpd_mean
    FROM (
        SELECT sk_id_curr, count(*) AS months, {count_where_sql(OVERDUE)} AS overdue
        FROM bureau_balance JOIN bureau USING (sk_id_bureau) GROUP BY sk_id_curr, sk_id_bureau
    ) GROUP BY sk_id_curr
"""

MONTHLY_POS_DELINQUENCY_SQL = f"""
    SELECT months_balance, count(*) AS row_count,
        {count_where_sql("name_contract_status = 'Active'")} AS active_rows,
        {count_where_sql("sk_dpd > 0")} AS overdue_rows, overdue_rows / row_count AS overdue_share,
        avg(sk_dpd) AS dpd_mean, max(sk_dpd) AS dpd_max
    FROM pos_cash_balance WHERE months_balance IS NOT NULL GROUP BY months_balance
"""

LATEST_CARD_STATE_SQL = f"""
    SELECT sk_id_prev, sk_id_curr, months_balance, sk_dpd, amt_balance, amt_credit_limit_actual,
        {ratio_sql("amt_balance", "amt_credit_limit_actual")} AS balance_limit_ratio
    FROM credit_card_balance WHERE months_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_prev ORDER BY months_balance DESC, sk_dpd DESC NULLS LAST,
            amt_balance DESC NULLS LAST, amt_credit_limit_actual DESC NULLS LAST,
            sk_id_curr DESC NULLS LAST
    ) = 1
"""
