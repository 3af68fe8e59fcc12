"""Key columns and schemas for the lending tables.

The tables form a hierarchy. An application has bureau credits, each with monthly records, and
previous applications, each with monthly balances and payments. ``days_*`` and ``months_balance``
are offsets from the current application, negative for past events. DPD stands for days past due.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLIENT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
CREDIT_ID = "sk_id_bureau"
LABEL = "target"

# Sentinel value for "not applicable" in days_* columns.
DAY_SENTINEL = 365243

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _parse_schema(ddl: str) -> StructType:
    """Parse a "name type, ..." DDL string into a schema without an active SparkSession."""
    column_defs = (column.split() for column in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in column_defs]
    )


_BUILDING_MEASURES = """
    flats cellar service_years build_years shared_area lifts doors top_floor low_floor plot
    lived_flats lived_area other_flats other_area
""".split()
_BUILDING_DDL = ", ".join(
    f"home_{measure}_{statistic} double"
    for statistic in ("avg", "mode", "medi")
    for measure in _BUILDING_MEASURES
)
_DOCUMENTS_DDL = ", ".join(f"flag_document_{number} int" for number in range(2, 22))
_ENQUIRIES_DDL = ", ".join(
    f"amt_req_credit_bureau_{period} double"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)
_FORM_DDL = f"""
    name_contract_type string, code_gender string, flag_own_car string, flag_own_home string,
    cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
    amt_goods_price double, name_companion string, name_income_type string,
    name_education_type string, name_family_status string, name_housing_type string,
    region_population_share double, days_birth double, days_employed double,
    days_registration double, days_id_publish double, own_car_age double,
    flag_mobile int, flag_employer_phone int, flag_work_phone int, flag_reachable int,
    flag_home_phone int, flag_email int, occupation_type string, cnt_fam_members double,
    region_rating_client int, region_rating_city int, start_weekday string, start_hour int,
    flag_region_moved int, flag_region_works_away int, flag_region_commutes int,
    flag_city_moved int, flag_city_works_away int, flag_city_commutes int,
    organization_type string, ext_source_1 double, ext_source_2 double, ext_source_3 double,
    {_BUILDING_DDL},
    home_fund string, home_kind string, home_walls string, home_state string,
    home_total_area double, cnt_circle_seen_30 double, cnt_circle_late_30 double,
    cnt_circle_seen_60 double, cnt_circle_late_60 double, days_phone_change double,
    {_DOCUMENTS_DDL}, {_ENQUIRIES_DDL}
"""

APPLICATION_SCHEMA = _parse_schema(f"sk_id_curr bigint, {_FORM_DDL}")

TREE_NODE_SCHEMA = _parse_schema(
    """feature string, threshold double, missing_left boolean, left_node int, right_node int,
    leaf_value double"""
)

SCHEMAS = {
    "application_train": _parse_schema(f"sk_id_curr bigint, target int, {_FORM_DDL}"),
    "application_test": APPLICATION_SCHEMA,
    "bureau": _parse_schema(
        """sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit double, days_credit_update double, cnt_credit_prolong int,
        amt_credit_sum double, amt_credit_sum_debt double, amt_annuity double"""
    ),
    "bureau_balance": _parse_schema(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        name_contract_status string, amt_application double, amt_credit double,
        amt_annuity double, amt_goods_price double, cnt_payment double, days_decision double,
        days_first_due double"""
    ),
    "pos_cash_balance": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment_future double,
        name_contract_status string, sk_dpd int, sk_dpd_def int"""
    ),
    "credit_card_balance": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual double, amt_drawings_current double, amt_payment_current double,
        cnt_drawings_current int, sk_dpd int"""
    ),
    "installments_payments": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, num_instalment_number int,
        days_instalment double, days_entry_payment double, amt_instalment double,
        amt_payment double"""
    ),
    "application_files": _parse_schema(
        "file_id bigint, file_name string, received_at timestamp_ntz, body string"
    ),
    "model_trees": _parse_schema(
        "tree_id bigint, model_name string, fold int, round_no int"
    ).add("nodes", ArrayType(TREE_NODE_SCHEMA)),
}
SCHEMAS["coded_model_trees"] = SCHEMAS["model_trees"]

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES


def get_string_columns(schema: StructType) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def get_numeric_features(schema: StructType) -> list[str]:
    """Return the numeric column names in schema order, excluding the client ID and the label."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (CLIENT_ID, LABEL)
    ]
