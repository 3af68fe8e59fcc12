import random
from collections import Counter

import pytest

from riskloom.llm import boilerplate, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    uses_python_udf,
    with_conflicting_columns,
)

SCHEMA = "page_id long, host string, text string"


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def strip_whitespace(line):
        return line.strip(" \t\r\f\v")

    page_counts = Counter(host for _, host, _ in rows)
    doc_freqs = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(strip_whitespace, (text or "").split("\n")))
    )
    frequent_lines = {
        key
        for key, n in doc_freqs.items()
        if key[1] and n >= min_pages and n / page_counts[key[0]] > max_ratio
    }
    result = []
    for page_id, host, text in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line
            for line in lines
            if (host, strip_whitespace(line)) not in frequent_lines
        ]
        result.append(
            (
                page_id,
                host,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return sorted(result, key=str)


@pytest.mark.parametrize("broadcast", [True, False])
def test_matches_reference_with_skewed_hosts_and_edge_cases(
    spark, many_tasks, monkeypatch, broadcast
):
    monkeypatch.setattr(boilerplate, "is_small", lambda df: broadcast)
    rng = random.Random(1)

    def generate_page():
        return "\n".join(
            f"line {int(400 ** rng.random())}{rng.choice(['', ' ', chr(13)])}"
            for _ in range(8)
        )

    rows = [
        (n, rng.choice(["hot"] * 4 + ["a", "b", "", None]), generate_page())
        for n in range(400)
    ]
    rows += [(None, "a", text) for text in EDGE_CASE_TEXTS] + [
        (7, "tiny", "same\nlines")
    ] * 2
    rows += [(n, "long", "\n".join(map(str, range(n, 30_000)))) for n in range(3)]
    pages = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    cleaned_df = boilerplate.drop_boilerplate(pages, "host", max_ratio=0.1)
    assert cleaned_df.columns == [*pages.columns, "n_lines", "n_dropped"]
    actual = cleaned_df.select(
        "page_id", "host", "text", "n_lines", "n_dropped"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == reference_remove_boilerplate(
        rows, 0.1, 3
    )


def test_line_frequency_is_per_host_and_counts_each_page_once(spark):
    rows = [
        (n, "a", f"own {n}\nmenu" if n < 3 else "echo\necho\necho") for n in range(4)
    ]
    rows += [(10 + n, "b", "menu" if n < 3 else f"own {n}") for n in range(6)]
    cleaned_df = boilerplate.drop_boilerplate(
        create_partitioned_df(spark, rows, SCHEMA), "host", max_ratio=0.5
    )
    texts = {row.page_id: row.text for row in cleaned_df.collect()}
    assert (texts[0], texts[3], texts[10]) == ("own 0", "echo\necho\necho", "menu")
    assert (
        boilerplate.drop_boilerplate(
            create_partitioned_df(spark, [], SCHEMA), "host"
        ).count()
        == 0
    )


def test_extracts_host_and_visible_text(spark):
    rows = [
        (
            "HTTPS://me@Blog.Example.com:8080/a?b#c",
            '<p>A <b>b</b></p><script>x="</p>"</script><!-- c --><li>&amp;lt;',
        ),
        ("no url", "1 < 2<br>three<style>never closed"),
        (None, None),
    ]
    pages = create_partitioned_df(spark, rows, "url string, html string")
    actual = pages.select(
        boilerplate.extract_host("url"), boilerplate.extract_visible_text("html")
    ).collect()
    assert set(map(tuple, actual)) == {
        ("blog.example.com", "A b\n&lt;"),
        (None, "1 < 2\nthree"),
        (None, None),
    }


def test_removes_boilerplate_without_python_udfs(spark):
    cleaned_df = queries.pages_without_boilerplate(spark, data_folder("sf0.1"))
    assert not uses_python_udf(cleaned_df)
    total_lines, dropped_lines = (
        cleaned_df.groupBy().sum("n_lines", "n_dropped").first()
    )
    assert 0.05 * total_lines < dropped_lines < 0.6 * total_lines
