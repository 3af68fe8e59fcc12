"""DuckDB reference queries used to test the final output of the intake streams."""

from riskloom.plans.evaluation_sql import RISK_LABEL, mean_scores_sql
from riskloom.plans.intake_sql import (
    ACCEPTED_RECORDS_SQL,
    DELIVERY_AUDIT_SQL,
    LATEST_RECORDS_SQL,
)

LATEST_APPLICATION_SCORES_SQL = f"""
    SELECT *, {RISK_LABEL} AS risk_label
    FROM ({mean_scores_sql(LATEST_RECORDS_SQL, "form", "sk_id_curr, file_id, line_no")})
"""

DAILY_INTAKE_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS files, sum(accepted)::BIGINT AS accepted,
        sum(records - audit.accepted)::BIGINT AS rejected, coalesce(sum(asked), 0) AS amt_credit_sum
    FROM application_files JOIN ({DELIVERY_AUDIT_SQL}) AS audit USING (file_id)
    LEFT JOIN (
        SELECT file_id, sum(amt_credit) AS asked FROM ({ACCEPTED_RECORDS_SQL}) GROUP BY file_id
    ) USING (file_id)
    GROUP BY received_date
"""
