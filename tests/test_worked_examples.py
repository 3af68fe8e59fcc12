"""Test audits and model comparisons against hand-computed results on a small synthetic dataset."""

import math

import pytest

from riskloom.plans import evaluation, exploration, features, quality
from riskloom.schema import SCHEMAS
from tests.made_up import write_tables
from tests.support import collect_sorted_tuples


def make_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_decision_stump(
    feature: str, threshold: float, left_score: float
) -> list[dict]:
    """Build a stump that predicts ``left_score`` for nulls and values <= ``threshold``, else ``1 - left_score``."""
    margin = math.log(left_score / (1 - left_score))
    split = {
        "feature": feature,
        "threshold": threshold,
        "missing_left": True,
        "left_node": 1,
        "right_node": 2,
    }
    return [split, {"leaf_value": margin}, {"leaf_value": -margin}]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write test tables in which clients 1 and 3 default.

    The "form" models predict 0.75 for clients 1 and 2; the "full" models do so only for client 1.
    """
    trees = {
        "form": make_decision_stump("ext_source_2", 0.5, 0.75),
        "full": make_decision_stump("bureau_loan_count", 1.0, 0.25),
    }
    tables = {
        "application_train": make_rows(
            "sk_id_curr target ext_source_2 code_gender",
            (1, 1, 0.1, "F"),
            (2, 0, 0.5, "F"),
            (3, 1, 0.9, "F"),
            (4, 0, 0.8, "f"),
            (5, 0, 0.7, None),
        ),
        "application_test": make_rows("sk_id_curr", (6,)),
        "bureau": make_rows(
            "sk_id_bureau sk_id_curr", (10, 1), (11, 1), (12, 2), (13, 99)
        ),
        "bureau_balance": make_rows(
            "sk_id_bureau months_balance status",
            (10, 0, "C"),
            (10, 0, "c"),
            (10, None, "C"),
            (77, 0, "1"),
        ),
        "previous_application": make_rows(
            "sk_id_prev sk_id_curr name_contract_status",
            (20, 1, "Approved"),
            (21, 6, "Refused"),
        ),
        "pos_cash_balance": make_rows(
            "sk_id_prev sk_id_curr months_balance sk_dpd",
            (20, 1, -1, None),
            (20, 1, -1, None),
            (20, None, -2, 7),
        ),
        "installments_payments": make_rows(
            "sk_id_prev sk_id_curr days_instalment days_entry_payment amt_payment",
            (20, 1, -365.0, -360.0, 10.0),
            (20, 1, -366.0, None, None),
            (30, 2, -10.0, -10.0, 1.0),
            (30, 2, -400.0, -399.0, 1.0),
            (31, 3, -5.0, -4.0, 1.0),
        ),
        "model_trees": [
            {"model_name": name, "fold": fold, "round_no": 1, "nodes": nodes}
            for name, nodes in trees.items()
            for fold in range(1, 6)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), {name: [] for name in SCHEMAS} | tables
    )


EXPECTED_ROWS_BY_JOB = {
    quality.key_integrity_audit: [
        ("bureau", "sk_id_curr", 4, 0, 3, 1, 1, 4, 2),
        ("bureau_balance", "sk_id_bureau", 4, 0, 2, 1, 1, 3, 3),
        ("credit_card_balance", "sk_id_curr", 0, 0, 0, 0, 0, 6, 0),
        ("credit_card_balance", "sk_id_prev", 0, 0, 0, 0, 0, 2, 0),
        ("installments_payments", "sk_id_curr", 5, 0, 3, 0, 0, 3, 2),
        ("installments_payments", "sk_id_prev", 5, 0, 3, 3, 2, 1, 2),
        ("pos_cash_balance", "sk_id_curr", 3, 1, 1, 0, 0, 5, 2),
        ("pos_cash_balance", "sk_id_prev", 3, 0, 1, 0, 0, 1, 3),
        ("previous_application", "sk_id_curr", 2, 0, 2, 0, 0, 4, 1),
    ],
    quality.history_grain_audit: [
        ("bureau_balance", 10, 0, 2, 2),
        ("pos_cash_balance", 20, -1, 2, 1),
    ],
    features.previous_loan_history: [
        (20, 1, "Approved", 3, 7, None, None, 2, 1, 10.0),
        (21, 6, "Refused", *[None] * 7),
    ],
    exploration.default_rate_by_lateness_trend: [
        ("better", 1, 0, 0.0, 0.4),
        ("same", 0, 0, None, 0.4),
        ("unknown", 3, 1, 1 / 3, 0.4),
        ("worse", 1, 1, 1.0, 0.4),
    ],
    evaluation.score_deciles: [
        (1, 1, 1, 1.0, 0.75, 0.75, 0.75, 0.5),
        (3, 1, 0, 0.0, 0.75, 0.75, 0.75, 0.5),
        (5, 1, 1, 1.0, 0.25, 0.25, 0.25, 1.0),
        (7, 1, 0, 0.0, 0.25, 0.25, 0.25, 1.0),
        (9, 1, 0, 0.0, 0.25, 0.25, 0.25, 1.0),
    ],
    evaluation.segment_auc: [
        ("code_gender", "F", 3, 2, 2 / 3, 1.75 / 3, 2 / 3, 0.25),
        ("code_gender", "f", 1, 0, 0.0, 0.25, 0.0, None),
    ],
    evaluation.history_uplift: [
        ("0", 2, 0, None, None, 0),
        ("1", 1, 1, None, None, 0),
        ("2", 1, 0, None, None, 1),
        ("4", 1, 1, None, None, 0),
        ("all", 5, 2, 3.5 / 6, 4.5 / 6, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data, job):
    assert collect_sorted_tuples(job(spark, data)) == [
        pytest.approx(row) for row in EXPECTED_ROWS_BY_JOB[job]
    ]


def test_delinquency_trends(spark, tmp_path):
    monthly_dpd = [(-1, 30), (-3, 10), (-5, 0), (-5, 0), (None, 99), (-2, None)]
    tables = {name: [] for name in SCHEMAS} | {
        "application_train": make_rows("sk_id_curr target", (1, 0)),
        "pos_cash_balance": make_rows(
            "sk_id_curr months_balance sk_dpd", *((1, *row) for row in monthly_dpd)
        ),
        "credit_card_balance": make_rows(
            "sk_id_curr months_balance sk_dpd", (1, -2, 4), (1, -2, 6)
        ),
    }
    trends_df = features.dpd_trend_features(
        spark, write_tables(tmp_path, tables), recent_from=-3
    )
    assert collect_sorted_tuples(trends_df) == [
        pytest.approx(
            ("train", 1, *[None] * 4, 20, 0, 20, 80 / 11, 5, None, None, None)
        )
    ]
