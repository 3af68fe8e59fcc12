import hashlib
import json
import os
import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import bpe, queries
from riskloom.llm.tokenizer import DEFAULT_FILE, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    get_physical_plan,
    read_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "s",
    "t",
    "a",
    "the",
    "é",
    "́",
    "1",
    "٣",
    "²",
    "!",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\x00",
    "😀",
    "中",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )


def encode_with_reference_tokenizer(reference_tokenizer, texts):
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=20,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == encode_with_reference_tokenizer(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_long_fragments_without_split_points_match_reference(tokenizer, library):
    rng = random.Random(1)
    texts = [
        "a" * 30_001,
        " " * 999 + "x",
        "=-" * 5000,
        "".join(rng.choices("eatnis", k=20_000)),
    ]
    texts += ["e" * length for length in range(44, 54)]
    assert tokenizer.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == encode_with_reference_tokenizer(library, texts)


def test_no_token_spans_a_forced_boundary(tokenizer):
    assert 0.5 < tokenizer.forced.mean() < 1
    non_special_tokens = set(tokenizer.tokens.to_binary().to_pylist()) - set(
        tokenizer.special_ids
    )
    assert not any(
        tokenizer.forced[256 * a + b]
        for token in non_special_tokens
        for a, b in zip(token, token[1:])
    )


def test_dataframe_round_trip_with_edge_cases(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "long text " * 500_000),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_partitioned_df(spark, rows)), tokenizer
    )
    decoded = bpe.decode(with_conflicting_columns(encoded_df), tokenizer).collect()
    assert sorted(map(tuple, decoded), key=str) == sorted(
        ((n, text or "") for n, text in rows), key=str
    )
    assert bpe.encode(create_partitioned_df(spark, []), tokenizer).count() == 0


def test_decode_handles_invalid_token_ids(spark, tokenizer, library):
    partial_char_ids = encode_with_reference_tokenizer(library, ["😀"])[0][:1]
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, -5, 10**6, 65]),
        (4, [*partial_char_ids, 64]),
        (5, [50256]),
    ]
    decoded = dict(
        bpe.decode(
            create_partitioned_df(spark, rows, "doc_id long, token_ids array<int>"),
            tokenizer,
        ).collect()
    )
    assert decoded == {
        1: "",
        2: "",
        3: "ab",
        4: library.decode(rows[3][1]),
        5: "<|endoftext|>",
    }


def test_rejects_unsupported_tokenizer(tmp_path, library):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(path))


def test_corpus_digests_match_reference(spark, tokenizer, library):
    documents = read_rows("sf0.001", "documents")
    expected = {
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            documents,
            encode_with_reference_tokenizer(
                library, [row["text"] or "" for row in documents]
            ),
        )
    }
    assert (
        set(map(tuple, queries.token_digests(spark, data_folder("sf0.001")).collect()))
        == expected
    )
    documents_df = queries.read_corpus_table(spark, data_folder("sf0.001"), "documents")
    assert "Exchange" not in get_physical_plan(bpe.encode(documents_df, tokenizer))
