"""A byte-level BPE tokenizer that encodes batches of texts by splitting at forced token boundaries.

Two bytes that are not adjacent in any token can never be merged, so there is always a token boundary
between them. Splitting there and between pre-tokens yields short, independent fragments. BPE merges
are applied once per distinct fragment in a batch, and the results are concatenated.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from riskloom.llm.buffers import Ragged, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode has no letters, numbers or whitespace at or above this code point.
_CLASSIFIED_CODE_POINTS = 0x40000
# Fragments up to this length use the vectorized matrix merge; longer ones use a heap.
_MATRIX_WIDTH = 48


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _build_character_classes() -> np.ndarray:
    """Return the character class of each code point, using the tokenizers library's Unicode version."""
    characters = re.sub(
        "[\ud800-\udfff]", "?", "".join(map(chr, range(_CLASSIFIED_CODE_POINTS)))
    )
    classes = np.full(_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    for class_id, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        for _, (start, end) in pre_tokenizers.Split(
            Regex(negated_pattern), "removed"
        ).pre_tokenize_str(characters):
            classes[start:end] = class_id
    return classes


@dataclass(frozen=True, eq=False)
class Tokenizer:
    tokens: Ragged
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    # Indexed by merge rank: the input id pair packed into one integer, and the resulting token id.
    merge_pairs: np.ndarray
    merge_results: np.ndarray
    # Indexed by 256 * first byte + second byte: True if no token contains that byte pair.
    forced: np.ndarray
    classes: np.ndarray

    @property
    def size(self) -> int:
        return len(self.tokens.offsets) - 1

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. Special token strings are mapped to their special ids."""
        data, offsets = Ragged.of_bytes(texts)
        segment_boundaries = np.zeros(len(data) + 1, bool)
        segment_boundaries[offsets] = True
        special_spans = self._find_specials(data.tobytes(), offsets)
        segment_boundaries[special_spans] = True
        split_mask = self._pretoken_starts(data, segment_boundaries)
        split_mask[1:-1] |= self.forced[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        starts = np.flatnonzero(split_mask)
        fragments = Ragged(data, starts).to_binary().dictionary_encode()
        ids = self._merge(fragments.dictionary).take(fragments.indices.to_numpy())
        return ids.regroup(np.searchsorted(starts, offsets))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < self.size)
        raw = (
            self.tokens.take(ids.values[in_vocab])
            .regroup(lengths_to_offsets(in_vocab)[ids.offsets])
            .to_binary()
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
            )

    def _find_specials(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        present_tokens = sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_spans = zip(offsets[:-1], offsets[1:]) if present_tokens else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pretoken_starts(
        self, data: np.ndarray, segment_boundaries: np.ndarray
    ) -> np.ndarray:
        """Flag the first byte of each pre-token: a same-class run with its leading space, or a contraction."""
        classes = self.classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self.classes.take(code_points, mode="clip")[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]

        starts = segment_boundaries.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~segment_boundaries[1:-1]
        )
        starts[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        starts[last_spaces] = True

        apostrophes = np.flatnonzero(starts[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(data)]
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte)
                    & ~segment_boundaries[matches + offset]
                ]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return starts

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.merge_pairs)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merge_pairs.tolist())}

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unmergeable pairs rank last because -1 wraps around in uint32."""
        return self._pair_index.get_indexer(
            left.astype(np.int64) * self.size + right
        ).astype(np.uint32)

    def _merge(self, fragments: pa.Array) -> Ragged:
        """Return each fragment's token ids, staged at its byte offset in a buffer padded with -1."""
        data, offsets = Ragged.of_bytes(fragments)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        for token, special_id in self.special_ids.items():
            if (position := fragments.index(token).as_py()) >= 0:
                ids[starts[position]], lengths[position] = special_id, 0
        self._merge_short(data, starts, lengths, ids)
        for position in np.flatnonzero(lengths > _MATRIX_WIDTH):
            start, end = offsets[position : position + 2]
            merged = self._merge_long(self.byte_ids[data[start:end]].tolist())
            ids[start : start + len(merged)] = merged
        return Ragged(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ):
        """Merge short fragments in batches of equal width, writing the results to ``ids`` in place.

        Each step merges every fragment's lowest-rank pair and moves it to the next narrower batch.
        """
        symbols = self.byte_ids[data]
        initial_ranks = self._byte_pair_ranks[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        row_offsets = starts[:0]
        rows = symbols[:0]
        ranks = initial_ranks[:0]
        for width in range(min(lengths.max(initial=0), _MATRIX_WIDTH), 1, -1):
            byte_indices = starts[lengths == width, None] + np.arange(width)
            row_offsets = np.append(row_offsets, byte_indices[:, 0])
            rows = np.append(rows, symbols[byte_indices]).reshape(-1, width)
            ranks = np.append(ranks, initial_ranks[byte_indices[:, :-1]]).reshape(
                -1, width - 1
            )
            columns = ranks.argmin(axis=1)
            min_ranks = ranks.take(columns + np.arange(len(ranks)) * (width - 1))
            can_merge = min_ranks < len(self.merge_results)
            ids[row_offsets[~can_merge, None] + np.arange(width)] = rows[~can_merge]

            rows = _drop_cell_per_row(rows, can_merge, columns)
            ranks = _drop_cell_per_row(ranks, can_merge, columns)
            row_offsets, columns = row_offsets[can_merge], columns[can_merge]
            symbol_indices, rank_indices = (
                columns + np.arange(len(columns)) * stride
                for stride in (width - 1, width - 2)
            )
            rows[symbol_indices] = self.merge_results[min_ranks[can_merge]]
            for has_pair, shift in ((columns > 0, -1), (columns < width - 2, 0)):
                left = symbol_indices[has_pair] + shift
                ranks[rank_indices[has_pair] + shift] = self._ranks(
                    rows[left], rows[left + 1]
                )
        ids[row_offsets] = rows
        ids[starts[lengths == 1]] = symbols[starts[lengths == 1]]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one fragment, lowest rank first and then leftmost, in O(n log n)."""
        end = len(symbols)
        next_indices = list(range(1, end + 1))
        prev_indices = list(range(-1, end))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_indices[left] == end:
                return None
            return self._rank_of_pair.get(
                symbols[left] * self.size + symbols[next_indices[left]]
            )

        queue = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while queue:
            rank, left = heapq.heappop(queue)
            if get_pair_rank(left) != rank:
                continue
            right = next_indices[left]
            symbols[left], symbols[right] = int(self.merge_results[rank]), -1
            next_indices[left] = next_indices[right]
            prev_indices[next_indices[left]] = left
            for neighbour in (prev_indices[left], left):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(queue, (rank, neighbour))
        return [symbol for symbol in symbols if symbol >= 0]


def _drop_cell_per_row(
    matrix: np.ndarray, row_mask: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Drop column ``columns[i]`` from each row ``i`` and return the rows in ``row_mask``, flattened."""
    keep_mask = np.repeat(row_mask, matrix.shape[1])
    keep_mask[columns + np.arange(len(matrix)) * matrix.shape[1]] = False
    return matrix.ravel()[keep_mask]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE file in the tokenizers library's format, by default from ``$TOKENIZER_DIR``.

    The file is only needed on the driver; executors receive the vocabulary in the task closure.
    """
    return _parse_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )


@cache
def _parse_tokenizer(content: bytes) -> Tokenizer:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes or dropout"
        )

    byte_decoder = _build_byte_decoder()
    vocab = model["vocab"]
    regular_ids = {
        bytes(map(byte_decoder.__getitem__, token)): token_id
        for token, token_id in vocab.items()
    }
    special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    tokens = [b""] * (max([*regular_ids.values(), *special_ids.values()]) + 1)
    for token, token_id in [*regular_ids.items(), *special_ids.items()]:
        tokens[token_id] = token
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    forced_boundaries = np.ones(1 << 16, bool)
    forced_boundaries[
        [
            256 * first + second
            for token in regular_ids
            for first, second in zip(token, token[1:])
        ]
    ] = False
    return Tokenizer(
        tokens=Ragged.of_bytes(pa.array(tokens)),
        special_ids=special_ids,
        byte_ids=np.array(
            [regular_ids[bytes([byte])] for byte in range(256)], np.int32
        ),
        merge_pairs=np.array(
            [vocab[left] * len(tokens) + vocab[right] for left, right in merges],
            np.int64,
        ),
        merge_results=np.array(
            [vocab[left + right] for left, right in merges], np.int32
        ),
        forced=forced_boundaries,
        classes=_build_character_classes(),
    )
