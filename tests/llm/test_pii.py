"""All addresses, card numbers and phone numbers here are synthetic test data."""

import hashlib
import random
import re

import pytest

from riskloom.llm import pii, queries
from riskloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    get_physical_plan,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def found_in(spark, detector, texts):
    return pii.detect_pii(
        with_conflicting_columns(create_partitioned_df(spark, enumerate(texts))),
        detector,
    )


def test_spans_flagged_certain_match_strict_rules(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"@@...  -+()\n_aé😀",
        "1",
        "25",
        "007",
        "256",
        "b.c",
        "x@y.z",
        "1.2.3.4",
    ]
    fragments += ["4111 1111", "+49 30", "000000"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    for row in found_in(spark, detector, texts).collect():
        assert [span[:3] for span in row.spans if span.certain] == find_strict_spans(
            row.text
        ), row.text


def test_model_detects_pii_missed_by_rules_without_false_positives(spark, detector):
    expected_redactions = {
        "Please call (212) 555-0147 tonight": "Please call [PHONE] tonight",
        "mobile 2125550147": "mobile [PHONE]",
        "😀 jo.doe [at] example [dot] com.": "😀 [EMAIL].",
        "seen from 2001:db8::8a2e:7334 and 10[.]20[.]3[.]140": "seen from [IP] and [IP]",
        "x\n+1 (212) 555-0147 4111111111111111 y": "x\n[PHONE] [CARD] y",
        "mail 10.0.0.1@example.com": "mail [EMAIL]",
    }
    non_pii_texts = [
        "Order 2125550147 has shipped",
        "At 12:30:45 on 2024-03-17 it had 1234567890 bytes",
        "ISBN 9780306406158, version 4.0",
        'token = "0b96a8c8d79c4a5085919698889f59b72ab7bb6"',
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = pii.redact(
        found_in(spark, detector, [*expected_redactions, *non_pii_texts])
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_recall_and_precision_on_held_out_examples(spark, detector):
    held_out_df = (
        generate_synthetic_examples(spark, 10_000)
        .subtract(generate_synthetic_examples(spark))
        .withColumnRenamed("spans", "marked")
    )
    rows = pii.detect_pii(held_out_df, detector).collect()
    true_positives = sum(
        len({span[:3] for span in row.spans} & set(map(tuple, row.marked)))
        for row in rows
    )
    assert true_positives >= 0.98 * sum(len(row.marked) for row in rows)
    model_span_is_correct = [
        span[:3] in map(tuple, row.marked)
        for row in rows
        for span in row.spans
        if not span.certain
    ]
    assert sum(model_span_is_correct) >= 0.98 * len(model_span_is_correct)


def test_very_long_texts_take_linear_time(spark, detector):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " 1",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "jo@example.com, " * 10_000,
    ]
    rows = pii.redact(found_in(spark, detector, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "[EMAIL], " * 10_000]
    assert found_in(spark, detector, []).count() == 0


def test_fit_requires_both_classes(spark):
    with pytest.raises(ValueError, match="Too few examples"):
        pii.fit_detector(generate_synthetic_examples(spark, 2))


def test_scans_corpus_without_python_udf_or_shuffle(spark):
    result_df = queries.personal_data(spark, data_folder("sf0.01"))
    assert not uses_python_udf(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    texts = {row["doc_id"]: row["text"] for row in read_rows("sf0.01", "documents")}
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_strict_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in STRICT_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
