import random
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.llm.test_boilerplate import reference_remove_boilerplate
from tests.llm.test_simhash import reference_simhash_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, cleaned, deduplicated, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    retained_ids = {row.doc_id for row in non_toxic}
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_rows("sf0.01", "labels")
    )
    assert (
        retention_counts[1, False] > 3 * retention_counts[1, True]
        and retention_counts[0, True] > 50 * retention_counts[0, False]
    )

    expected = reference_remove_boilerplate(
        [(row.doc_id, row.source, row.text) for row in non_toxic], 0.05, 3
    )
    assert any(dropped for *_, dropped in expected)
    assert {(r.doc_id, r.text, r.n_chars) for r in cleaned} == {
        (n, text, len(text)) for n, _, text, *_ in expected
    }

    canonical_ids = {
        canonical_id
        for *_, canonical_id in reference_simhash_rows(
            [(row.doc_id, row.text) for row in cleaned]
        )
    }
    assert (
        sorted(deduplicated)
        == sorted(row for row in cleaned if row.doc_id in canonical_ids)
        != sorted(cleaned)
    )

    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(tokenize(row.text)) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)

    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def count_full_row_shuffles(plan) -> int:
    is_text_shuffle = (
        plan.nodeName() == "Exchange" and "text:string" in plan.schema().catalogString()
    )
    return is_text_shuffle + sum(
        count_full_row_shuffles(plan.children().apply(n))
        for n in range(plan.children().size())
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_text_column_is_shuffled_once(spark, many_tasks, stage):
    data_dir = data_folder("sf0.001")
    result_df = stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir)
    assert (
        count_full_row_shuffles(
            result_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        == 1
    )


@pytest.mark.parametrize("filled", [True, False])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, filled):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 100_000)]
    rows = [(n, text, None, "a", None) for n, text in enumerate(texts)] * 2 + [
        (None, "no id at all", "en", None, 12)
    ]
    documents_df = with_conflicting_columns(
        create_partitioned_df(spark, rows if filled else [], SCHEMA)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(3, 0), (4, None)] if filled else []
    create_partitioned_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    counts_by_doc_id = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert set(counts_by_doc_id) == ({3, 4, 5, 6, 7, 8, None} if filled else set())
    assert set(counts_by_doc_id.values()) <= {1, 2}
