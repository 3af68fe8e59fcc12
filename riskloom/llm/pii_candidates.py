"""SQL expressions that extract candidate PII spans and their features from a text.

Each PII kind has several generators, whose spans may overlap. Their patterns use possessive or
bounded quantifiers, and offsets are computed with prefix sums, so the cost stays near linear in the
text length regardless of the number of matches.
"""

from collections.abc import Callable
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS = 32
# Every generator requires one of these, so lines without a match are skipped.
_PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]| dot |::"
# Context keywords that suggest PII, keywords that suggest non-PII, and units that follow quantities.
_PERSONAL_CUES = (
    "call|phone|tel|mobile|cell|fax|contact|reach|mail|email|write|card|visa|mastercard|amex|pay|paid"
    "|ip|address|host|client|login|téléphone|telefon|teléfono|carte|karte|tarjeta"
)
_TECHNICAL_CUES = (
    "order|invoice|serial|isbn|sku|part|version|build|release|tracking|ticket|ref|id|timestamp|total"
    "|price|population|hash|token|password|commit|mac|time|ratio|barcode"
)
_UNITS = "bytes|ms|km|kg|usd|eur|items|units|views|people"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Return SQL for a running sum or maximum of non-negative numbers, in log n stride-doubling passes."""
    step_sql = combine("own", "coalesce(get(so_far, place - shiftleft(1, sweep)), 0)")
    passes_sql = "sequence(0, int(log2(size(numbers) + 1)))"
    body = f"aggregate({passes_sql}, numbers, (so_far, sweep) -> transform(so_far, (own, place) -> {step_sql}))"
    return let("numbers", values, body)


def running_sum(values: str) -> str:
    return prefix_scan(values, "{} + {}".format)


def luhn_remainder(digits: str) -> str:
    digit = f"substr({digits}, -back, 1)"
    value = f"int(IF(back % 2 = 0, translate({digit}, '0123456789', '0246813579'), {digit}))"
    return f"aggregate(sequence(1, length({digits})), 0, (total, back) -> total + {value}) % 10"


_PASSES_LUHN = (
    f"IF(length(digits) BETWEEN 12 AND 19, {luhn_remainder('digits')} = 0, false)"
)


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: str
    # SQL predicate on ``found.value`` and its ``digits`` that marks a match as definite PII.
    certain: str = "false"


_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?(?:@|[\[({{](?i:at)[\])}}]) ?{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ at {_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(found.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _PASSES_LUHN),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[2-6][0-9]{3}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{4}(?:[ .-][0-9]{4}){3}|3[0-9]{3} [0-9]{6} [0-9]{5})(?![ .-]?[0-9])",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", r"(?<![0-9])[0-9]{3}[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator("phone", r"(?<![0-9])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9])"),
)


def _char_count_sql(characters: str) -> str:
    return f"length(found.value) - length(translate(found.value, '{characters}', ''))"


FEATURES = {
    **{
        f"is_{kind}": f"found.kind = {kind_index}"
        for kind_index, kind in enumerate(PII_KINDS)
    },
    "length": "length(found.value)",
    "digits": "length(digits)",
    "first_digit": "ascii(digits)",
    "passes_luhn": _PASSES_LUHN,
    "spaces": _char_count_sql(" "),
    "dots": _char_count_sql("."),
    "dashes": _char_count_sql("-"),
    "colons": _char_count_sql(":"),
    "brackets": _char_count_sql("([{+"),
    "shortened": "contains(found.value, '::')",
    "part_over_255": "found.value RLIKE '[3-9][0-9][0-9]|2[6-9][0-9]|25[6-9]'",
    "common_domain": r"found.value RLIKE r'(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$'",
    "glued_before": r"found.before RLIKE r'[\p{L}\p{N}_#$€]$|[0-9][.,/:-]$'",
    "glued_after": r"found.after RLIKE r'^(?:[\p{L}\p{N}_%]|[.,/:-][0-9])'",
    "personal_cue": rf"lower(found.before) RLIKE r'\b(?:{_PERSONAL_CUES})\b'",
    "technical_cue": rf"lower(found.before) RLIKE r'\b(?:{_TECHNICAL_CUES})\b'",
    "unit_after": rf"lower(found.after) RLIKE r'^ ?(?:{_UNITS})\b'",
}


def _matches_sql(generator_index: int, generator: CandidateGenerator) -> str:
    """Return SQL for a generator's matches in ``line``, with offsets and context from the text between them."""
    pattern = f"r'{generator.pattern}'"
    match_sql = f"""named_struct(
        'kind', {PII_KINDS.index(generator.kind)}, 'generator', {generator_index}, 'value', value, 'end', ends[n],
        'before', right(gaps[n], {_CONTEXT_CHARACTERS}), 'after', left(gaps[n + 1], {_CONTEXT_CHARACTERS}))"""
    end_offsets = running_sum(
        "transform(matches, (value, n) -> length(gaps[n]) + length(value))"
    )
    spans_sql = let(
        "gaps",
        f"split(line, {pattern})",
        let("ends", end_offsets, f"transform(matches, (value, n) -> {match_sql})"),
    )
    return let(
        "matches",
        f"regexp_extract_all(line, {pattern}, 0)",
        f"IF(size(matches) = 0, array(), {spans_sql})",
    )


def candidates_sql(text: str) -> str:
    """Return SQL for an array of ``(kind, start, end, certain, features)`` candidates.

    Offsets are in code points, and ``end`` is exclusive.
    """
    certainty_cases = " ".join(
        f"WHEN {index} THEN {generator.certain}"
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    )
    features = ", ".join(f"double({feature})" for feature in FEATURES.values())
    end_offset = "coalesce(get(line_ends, line_number - 1), 0) + found.end"
    candidate = f"""named_struct(
        'kind', found.kind, 'start', {end_offset} - length(found.value), 'end', {end_offset},
        'certain', CASE found.generator {certainty_cases} END, 'features', array({features}))"""
    candidate = let("digits", "regexp_replace(found.value, '[^0-9]+', '')", candidate)
    matches = ", ".join(
        _matches_sql(index, generator)
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    )
    # No PII value is shorter than a@b.c, so a minimum length safely filters out most numbers.
    line_candidates = f"transform(filter(concat({matches}), found -> length(found.value) >= 5), found -> {candidate})"
    all_candidates = f"flatten(transform(lines, (line, line_number) -> IF(line RLIKE r'{_PREFILTER_PATTERN}', {line_candidates}, array())))"
    line_ends = running_sum("transform(lines, line -> length(line) + 1)")
    return let(
        "lines", rf"split({text}, '\n')", let("line_ends", line_ends, all_candidates)
    )
