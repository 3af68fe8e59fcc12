"""Abuse detection features for a batch of texts, based on context-weighted lexicon matches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.buffers import EncodedWords, dictionary_encode_words
from riskloom.llm.levenshtein import LexiconAutomaton

# Prior probability that an unknown spelling is a variant of the term, indexed by edit distance.
DEFAULT_MATCH_CONFIDENCE = np.array([0.0, 0.9, 0.7])
EVIDENCE_FEATURES = ("direct", "quoted", "densest", "words")

# Cue words for reported speech and second-person address in English, French,
# German and Spanish.
_REPORTED_SPEECH_CUES = (
    "said says wrote called calling quoted word term insult slur "
    "dit écrit traité mot terme insulte sagte schrieb nannte wort begriff dijo escribió llamó palabra insulto"
).split()
_SECOND_PERSON_CUES = (
    "you your yourself tu toi vous bist dich dein tú eres usted".split()
)
# Context window sizes in words, and the weight multiplier for a match in each context.
_CUE_WINDOW = 5
_QUOTE_WINDOW = 20
_DENSITY_WINDOW = 50
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 2.0

_OPENING, _CLOSING = "«", "»"
_MASK_CHARACTERS = "*@$"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def normalize_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words and strip punctuation, keeping quotation marks as separate tokens.

    Masking characters inside a word are preserved, so ``st*pid`` remains one word.
    """
    raw_words, encoded = dictionary_encode_words(texts)
    has_symbols = pc.invert(pc.utf8_is_alnum(raw_words))
    cleaned = raw_words.filter(has_symbols)
    cleaned = pc.replace_substring_regex(
        cleaned, "^[(\\[]*[\"'“‘„«]", f"{_OPENING} ", max_replacements=1
    )
    cleaned = pc.replace_substring_regex(
        cleaned, "[\"'”’“»][.,;:!?)\\]]*$", f" {_CLOSING}"
    )
    cleaned = pc.replace_substring_regex(
        cleaned, f"[^\\pL\\pN\\pM{_MASK_CHARACTERS}{_OPENING}{_CLOSING}]+", " "
    )
    tokens, token_ids = dictionary_encode_words(
        pc.replace_with_mask(raw_words, has_symbols, cleaned)
    )
    normalized = pc.ascii_trim(
        pc.utf8_lower(tokens), _MASK_CHARACTERS
    ).dictionary_encode()
    token_ids = token_ids._replace(
        values=normalized.indices.to_numpy()[token_ids.values]
    )
    return EncodedWords(
        normalized.dictionary, token_ids.take(encoded.values).regroup(encoded.offsets)
    )


@dataclass(frozen=True, eq=False)
class Lexicon:
    terms: list[str]
    # Probability that each term is abusive, and fuzzy match confidence by term and edit distance.
    weights: np.ndarray
    trust: np.ndarray
    # Fuzzy matches seen in the labeled data, and the log-likelihood ratio that each is abusive.
    known_words: list[str]
    known_evidence: np.ndarray

    @classmethod
    def of_terms(cls, terms: list[str]) -> "Lexicon":
        """Build a lexicon from a curated list, giving every term a weight of 1."""
        terms = sorted({term.lower() for term in terms})
        return cls(
            terms,
            np.ones(len(terms)),
            np.tile(DEFAULT_MATCH_CONFIDENCE, (len(terms), 1)),
            [],
            np.zeros(0),
        )

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    @cached_property
    def _evidence_of(self) -> dict[str, float]:
        return dict(zip(self.known_words, self.known_evidence))

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the probability that each word is an abusive term or a misspelling of one."""
        word_idx, term_idx, edits = self._automaton.matches(words).T
        matched = words.take(word_idx)
        # Digits and masking characters imply deliberate obfuscation, even if many benign words resemble the term.
        is_obfuscated = ~pc.utf8_is_alpha(matched).to_numpy(zero_copy_only=False)
        prior = self.weights[term_idx] * np.where(
            is_obfuscated, DEFAULT_MATCH_CONFIDENCE[edits], self.trust[term_idx, edits]
        )
        log_ratios = np.array(
            [self._evidence_of.get(word, 0.0) for word in matched.to_pylist()]
        )
        odds = prior / (1 - prior) * np.exp(np.minimum(log_ratios, 50))
        weights = np.zeros(len(words))
        np.maximum.at(
            weights,
            word_idx,
            np.where(edits == 0, self.weights[term_idx], odds / (1 + odds)),
        )
        return weights

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's direct match weight, quoted match weight, peak window weight and word count."""
        vocabulary, encoded = normalize_words(texts)
        weights = self.weigh(vocabulary)
        hits = np.flatnonzero((weights > 0)[encoded.values])
        weights = weights[encoded.values[hits]]
        text_idx = np.searchsorted(encoded.offsets, hits, side="right") - 1
        start = encoded.offsets[text_idx]
        end = encoded.offsets[text_idx + 1]

        def get_cue_distances(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Return the distance in words from each match to the previous and next cue in the same text."""
            is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
            cue_positions = np.concatenate(
                [[-1], np.flatnonzero(is_cue[encoded.values]), [len(encoded.values)]]
            )
            next_idx = np.searchsorted(cue_positions, hits)
            prev_cue = cue_positions[next_idx - 1]
            next_cue = cue_positions[next_idx]
            return np.where(prev_cue >= start, hits - prev_cue, np.inf), np.where(
                next_cue < end, next_cue - hits, np.inf
            )

        (prev_opening, next_opening), (prev_closing, next_closing) = get_cue_distances(
            [_OPENING]
        ), get_cue_distances([_CLOSING])
        quoted = (prev_opening < np.minimum(prev_closing, _QUOTE_WINDOW)) & (
            next_closing < np.minimum(next_opening, _QUOTE_WINDOW)
        )
        addressed = np.minimum(*get_cue_distances(_SECOND_PERSON_CUES)) <= _CUE_WINDOW
        reported = get_cue_distances(_REPORTED_SPEECH_CUES)[0] <= _CUE_WINDOW
        direct = weights * np.select(
            [quoted, addressed, reported], [_QUOTED, _ADDRESSED, _REPORTED], 1.0
        )

        window_ends = np.searchsorted(hits, np.minimum(hits + _DENSITY_WINDOW, end))
        window_bounds = np.column_stack([np.arange(len(hits)), window_ends]).ravel()
        max_density = np.zeros(len(texts))
        np.maximum.at(
            max_density,
            text_idx,
            np.add.reduceat(np.append(direct, 0), window_bounds)[::2],
        )
        totals = (
            np.bincount(text_idx, scores, len(texts))
            for scores in (direct, np.maximum(weights - direct, 0))
        )
        return np.column_stack([*totals, max_density, encoded.lengths]).astype(
            np.float64
        )
