"""Serialise models to and from a table with one row per tree: ``tree_id, model_name, fold, round_no, nodes``."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, size, when

from riskloom.functions.trees import Model, Node
from riskloom.operators.relational import collect_bounded, create_literal_df
from riskloom.schema import SCHEMAS

# Models are sent to every scoring task. Their size depends on the training settings rather than the
# data volume; these limits raise a clear error if the wrong table is loaded.
MAX_TREES = 50_000
MAX_NODES_PER_TREE = 511

# Saved model names: "form" uses the raw application columns and "full" uses the feature matrix.
FORM_MODEL = "form"
FULL_MODEL = "full"


def load_models(
    trees_df: DataFrame, name: str, fold: int | None = None
) -> dict[int, Model]:
    """Load the models with the given name, keyed by fold and optionally filtered to ``fold``."""
    filtered_df = trees_df.filter(col("model_name") == name)
    if fold is not None:
        filtered_df = filtered_df.filter(col("fold") == fold)
    validated_nodes = when(size("nodes") <= MAX_NODES_PER_TREE, col("nodes")).otherwise(
        raise_error(lit(f"A tree has more than {MAX_NODES_PER_TREE} nodes"))
    )
    arrow_table = collect_bounded(
        filtered_df.select("fold", "round_no", validated_nodes.alias("nodes")),
        MAX_TREES,
        f"the {name!r} models",
    )
    if not arrow_table.num_rows:
        raise LookupError(
            f"There is no saved {name!r} model" + (f" of fold {fold}" if fold else "")
        )
    arrow_table = arrow_table.sort_by(
        [("fold", "ascending"), ("round_no", "ascending")]
    )
    node_lists = arrow_table["nodes"].combine_chunks()
    all_nodes = map(
        Node,
        *(
            node_lists.flatten().field(field_name).to_pylist()
            for field_name in Node._fields
        ),
    )
    models = defaultdict(list)
    for fold_no, node_count in zip(
        arrow_table["fold"].to_pylist(), node_lists.value_lengths().to_pylist()
    ):
        models[fold_no].append(list(islice(all_nodes, node_count)))
    return dict(models)


def load_model(trees_df: DataFrame, name: str, fold: int) -> Model:
    return load_models(trees_df, name, fold)[fold]


def build_model_table(
    spark: SparkSession, name: str, models: Mapping[int, Model]
) -> DataFrame:
    """Convert models to a DataFrame with one row per tree; the inverse of ``load_models``."""
    trees = (
        (name, fold, round_no, [node._asdict() for node in tree])
        for fold, model in models.items()
        for round_no, tree in enumerate(model, 1)
    )
    rows = ((tree_id, *tree) for tree_id, tree in enumerate(trees, 1))
    return create_literal_df(spark, rows, SCHEMAS["model_trees"]).coalesce(1)
