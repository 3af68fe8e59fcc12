"""Features derived only from the application tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions.columns import (
    days_to_years,
    flag,
    is_sentinel,
    row_mean,
    row_min,
    row_product,
    row_std,
    row_sum,
    sentinel_to_null,
    smoothed_ratio,
)
from riskloom.operators.relational import union_tagged
from riskloom.sources.tables import Tables

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")


def union_applications(tables: Tables) -> DataFrame:
    """Union the train and test applications, tagging each row with its ``split``."""
    return union_tagged(
        "split",
        {"train": tables["application_train"], "test": tables["application_test"]},
    )


def debt_burden_ratios() -> dict[str, Column]:
    """Return ratios between the credit amount, income, annuity and goods price."""
    return {
        "credit_income_ratio": smoothed_ratio("amt_credit", "amt_income_total"),
        "annuity_income_ratio": smoothed_ratio("amt_annuity", "amt_income_total"),
        "credit_annuity_ratio": smoothed_ratio("amt_credit", "amt_annuity"),
        "goods_credit_ratio": smoothed_ratio("amt_goods_price", "amt_credit"),
    }


def demographic_features() -> dict[str, Column]:
    """Return age, job tenure and per-capita income features. Expects the employment sentinel to be nulled."""
    return {
        "age_years": days_to_years("days_birth"),
        "employment_years": days_to_years("days_employed"),
        "days_employed_ratio": smoothed_ratio("days_employed", "days_birth"),
        "income_per_person": smoothed_ratio("amt_income_total", "cnt_fam_members"),
    }


def external_score_summary() -> dict[str, Column]:
    """Return the row-wise mean, standard deviation and minimum of the non-null external scores."""
    return {
        "ext_source_mean": row_mean(EXTERNAL_SCORES),
        "ext_source_std": row_std(EXTERNAL_SCORES),
        "ext_source_min": row_min(EXTERNAL_SCORES),
    }


def external_score_products() -> dict[str, Column]:
    """Return external score interaction terms, which are high only when every factor indicates low risk."""
    pairwise_products = {
        f"ext_source_{a}_{b}": row_product([f"ext_source_{a}", f"ext_source_{b}"])
        for a, b in ((1, 2), (1, 3), (2, 3))
    }
    return {"ext_source_prod": row_product(EXTERNAL_SCORES), **pairwise_products}


def document_count(columns: Sequence[str]) -> Column:
    """Count submitted documents by summing whichever ``flag_document`` columns are present."""
    return row_sum([name for name in columns if "flag_document" in name]).cast("int")


def with_clean_employment(applications: DataFrame) -> DataFrame:
    """Replace the "not employed" sentinel with null and flag those rows in ``days_employed_anom``."""
    return applications.withColumns(
        {
            "days_employed": sentinel_to_null("days_employed"),
            "days_employed_anom": flag(is_sentinel("days_employed")),
        }
    )


def with_application_features(applications: DataFrame) -> DataFrame:
    """Clean the employment sentinel and append the 18 application features. Other columns pass through."""
    return with_clean_employment(applications).withColumns(
        {
            **debt_burden_ratios(),
            **demographic_features(),
            **external_score_summary(),
            **external_score_products(),
            "document_count": document_count(applications.columns),
            "days_id_publish_reg_diff": col("days_id_publish")
            - col("days_registration"),
        }
    )
