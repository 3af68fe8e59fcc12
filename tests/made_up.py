"""Generators for small edge-case datasets. All applicants, files and models here are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schema import (
    APPLICATION_SCHEMA,
    SCHEMAS,
    get_numeric_features,
    get_string_columns,
)

# Covers case, leading/trailing spaces, NFC and NFD forms of one word, and code points that sort differently in UTF-16.
CATEGORIES = [
    "a",
    "A",
    " a",
    "a ",
    "Café",
    "Café",
    "Ａ",
    "\U00020bb7",
    'x,"y"',
    "x\\y",
]
STATUSES = {
    "status": ["0", "1", "2", "5", "6", "C", "X", " 1", "c"],
    "credit_active": ["Active", "Closed", "active", "Closed ", "Sold"],
    "name_contract_type": ["Cash loans", "Consumer loans", "cash loans"],
    "name_contract_status": [
        "Approved",
        "Refused",
        "Canceled",
        "Active",
        "Completed",
        "ACTIVE",
        "Signed",
    ],
}
FORM_FEATURES = get_numeric_features(APPLICATION_SCHEMA)[:10] + [
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "cnt_fam_members",
    "own_car_age",
    "flag_mobile",
    "start_hour",
]
FULL_FEATURES = FORM_FEATURES + [
    "days_employed_anom",
    "document_count",
    "bureau_loan_count",
    "prev_refused_count",
    "pos_sk_dpd_max",
    "cc_amt_balance_max",
    "inst_late_payment_sum",
]


def write_rows(
    data_dir: Path, table_name: str, rows: list[dict], part: str = "part-0"
) -> None:
    """Add one Parquet file to a table, filling missing columns with null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
        table_dir / f"{part}.parquet",
    )


def _random_value(rng: random.Random, column: str, data_type: str):
    if column == "flag_mobile":
        return 1
    if rng.random() < 0.15 or column in ("own_car_age", "home_fund"):
        return None
    if data_type == "string":
        return rng.choice(STATUSES.get(column, CATEGORIES))
    if column == "months_balance":
        return -rng.randrange(5)
    if data_type != "double":
        return rng.choice([0, 0, 1, 2, 45, 700] if "dpd" in column else [0, 1, 1, 2])
    if column == "days_birth":
        return -365.0 * rng.choice([18, 25, 30.5, 47, 65, 100, 101])
    if column.startswith("days_"):
        return rng.choice(
            [365243.0, 0.0, -1.0, -365.0, -366.0, -float(rng.randrange(3000))]
        )
    if column.startswith("amt_"):
        return rng.choice([-1.0, 0.0, 20250.0, 20350.0, rng.randrange(4_000_000) / 4])
    return 0.1 if column == "home_total_area" else rng.randrange(1000) / 1000


def generate_row(rng: random.Random, table_name: str, **overrides) -> dict:
    return {
        field.name: _random_value(rng, field.name, field.dataType.simpleString())
        for field in SCHEMAS[table_name]
    } | overrides


def generate_tree(
    rng: random.Random, features: list[str], num_splits: int, chain: bool = False
) -> list[dict]:
    """Generate a tree whose thresholds occur in the data. Features repeat, so some leaves are unreachable."""
    nodes = [{"leaf_value": rng.randint(-16, 16) / 64}]
    leaves = [0]
    for _ in range(num_splits):
        feature = rng.choice(features)
        data_type = (
            "double"
            if feature.startswith(("amt_", "days_", "ext_", "region_"))
            else "int"
        )
        nodes[leaves.pop(-1 if chain else rng.randrange(len(leaves)))] = {
            "feature": feature,
            "threshold": float(_random_value(rng, feature, data_type) or 0),
            "missing_left": rng.random() < 0.5,
            "left_node": len(nodes),
            "right_node": len(nodes) + 1,
        }
        leaves += [len(nodes), len(nodes) + 1]
        nodes += [{"leaf_value": rng.randint(-16, 16) / 64} for _ in range(2)]
    return nodes


def _generate_model_trees(rng: random.Random) -> list[dict]:
    rows = []
    for model_name, features in (("form", FORM_FEATURES), ("full", FULL_FEATURES)):
        for fold in range(1, 6):
            trees = [
                generate_tree(rng, features, rng.randrange(4))
                for _ in range(99 + 4 * fold)
            ]
            trees[3] = generate_tree(rng, features, 33, chain=True)
            rows += [
                {
                    "model_name": model_name,
                    "fold": fold,
                    "round_no": round_no,
                    "nodes": nodes,
                }
                for round_no, nodes in enumerate(trees, 1)
            ]
    rng.shuffle(rows)
    return [row | {"tree_id": tree_id} for tree_id, row in enumerate(rows)]


def format_csv_line(values) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def _generate_delivered_files(rng: random.Random, client_ids: list[int]) -> list[dict]:
    bodies = []
    for header in [APPLICATION_SCHEMA.names] * 3 + [
        APPLICATION_SCHEMA.names[::-1],
        [*APPLICATION_SCHEMA.names[:9], "notes"],
    ]:
        records = [
            generate_row(rng, "application_test", sk_id_curr=rng.choice(client_ids))
            for _ in range(6)
        ]
        lines = [
            format_csv_line(map(str.upper, header)),
            *(format_csv_line(map(row.get, header)) for row in records),
        ]
        lines.insert(2, "")
        bodies.append(rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"]))
    # Synthetic files that are deliberately malformed.
    double_values = [
        "1e3",
        "+.5",
        "7.",
        "1e999",
        "Infinity",
        "1f",
        "0x10",
        " 1",
        '"1,000"',
        "NA",
        '"null"',
        "-",
    ]
    int_values = ["+3", "2.0", "2147483648", "1e2", "٣", "N/A"]
    string_values = ['"open', 'in"side', '"a"b', '""', '""""', " NA", "x,y"]
    bodies += [
        "SK_ID_CURR,Amt_Credit\n"
        + "\n".join(f"{client_ids[0]},{text}" for text in double_values),
        '"sk_id_curr",CNT_CHILDREN\r\n'
        + "\r\n".join(f"{client_ids[1]},{text}" for text in int_values),
        "SK_ID_CURR,CODE_GENDER\n"
        + "\n".join(f"{client_ids[2]},{text}" for text in string_values),
        "SK_ID_CURR\nNULL\n9223372036854775808\n-9223372036854775807\n1.0\n",
        "AMT_CREDIT,ONLY_HERE\n1,2",
        "SK_ID_CURR,NEVER_FILLED\n",
    ]
    start_time = datetime(2025, 3, 29, 23)
    return [
        {
            "file_id": file_id,
            "file_name": "made-up.csv",
            "received_at": start_time + timedelta(hours=rng.choice([0, 0, 1, 3, 49])),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, orphans, ties, extreme IDs and skew (one client has a third of all history)."""
    rng = random.Random(seed)
    client_ids = [-7, -5, 0, 2**62, *range(1, 137)]
    rng.shuffle(client_ids)
    train_ids = client_ids[:120]
    test_ids = client_ids[120:]

    def sample_client_id() -> int:
        return (
            train_ids[0]
            if rng.random() < 1 / 3
            else rng.choice([*client_ids[10:130], 999])
        )

    tables = {
        "application_train": [
            generate_row(
                rng,
                "application_train",
                sk_id_curr=client_id,
                target=int(rng.random() < 0.3),
            )
            for client_id in train_ids
        ],
        "application_test": [
            generate_row(rng, "application_test", sk_id_curr=client_id)
            for client_id in test_ids
        ],
        "bureau": [
            generate_row(rng, "bureau", sk_id_bureau=i, sk_id_curr=sample_client_id())
            for i in range(400)
        ],
        "bureau_balance": [
            generate_row(rng, "bureau_balance", sk_id_bureau=rng.randrange(250, 420))
            for _ in range(500)
        ],
        "previous_application": [
            generate_row(
                rng, "previous_application", sk_id_prev=i, sk_id_curr=sample_client_id()
            )
            for i in range(300)
        ],
        "application_files": _generate_delivered_files(
            rng, [*test_ids[:6], train_ids[0], 5000, 5001]
        ),
        "model_trees": _generate_model_trees(rng),
    }
    tables["application_test"][0]["code_gender"] = "0 only in test"
    loan_ids = range(200, 320)
    for table_name in (
        "pos_cash_balance",
        "credit_card_balance",
        "installments_payments",
    ):
        rows = [
            generate_row(
                rng,
                table_name,
                sk_id_prev=rng.choice(loan_ids),
                sk_id_curr=sample_client_id() if i % 20 else None,
            )
            for i in range(500)
        ]
        tables[table_name] = rows + rows[:25]
    features = [*get_string_columns(APPLICATION_SCHEMA), *FULL_FEATURES]
    tables["coded_model_trees"] = [
        {
            "tree_id": i,
            "model_name": "coded",
            "fold": 1,
            "round_no": i,
            "nodes": generate_tree(rng, features, 5),
        }
        for i in range(1, 21)
    ]
    return tables


def make_sparse_tables() -> dict[str, list[dict]]:
    """Build mostly null tables with three training applicants of one class and no history or delivered files."""
    return {table_name: [] for table_name in SCHEMAS} | {
        "application_train": [
            {"sk_id_curr": client_id, "target": 0, "amt_credit": 5.0}
            for client_id in (1, 2, 7)
        ],
        "application_test": [{"sk_id_curr": 10, "amt_credit": 5.5}, {"sk_id_curr": 11}],
        "model_trees": _generate_model_trees(random.Random(1)),
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], num_files: int = 2
) -> str:
    for table_name, rows in tables.items():
        for part in range(num_files):
            write_rows(data_dir, table_name, rows[part::num_files], f"part-{part}")
    return str(data_dir)
