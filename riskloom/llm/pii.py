"""Find and redact personal data with boosted trees over candidate spans. Built-in functions only.

MLlib fits the trees on a bounded sample of labelled candidates. They are then written out as one SQL
expression, so finding and redacting is a projection: no shuffle and no Python on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from riskloom.functions.columns import literal_array, quoted
from riskloom.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    candidates_sql,
    let,
    prefix_scan,
)
from riskloom.operators.relational import top_k
from riskloom.sources.storage import checkpoint

_KIND_NAMES = f"array{PII_KINDS!r}"
_CALIBRATION_MODULUS = 3
_THRESHOLDS = [step / 20 for step in range(1, 20)]
_NEUTRAL_THRESHOLD = 0.5


@dataclass(frozen=True)
class DetectorSettings:
    trees: int = 12
    depth: int = 6
    learning_rate: float = 0.3
    # Thresholds maximise the F-score that counts recall this many times as much as precision.
    recall_weight: float = 2.0
    # The fit uses at most this many labelled candidates, drawn by a hash of their texts.
    max_candidates: int = 100_000
    seed: int = 42


@dataclass(frozen=True)
class Detector:
    # SQL for the calibrated chance that a candidate with the given ``features`` is personal data.
    probability: str
    thresholds: dict[str, float]


def _sanitize_text_sql(column: str) -> str:
    return f"make_valid_utf8(coalesce(string({quoted(column)}), ''))"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """A tree as nested IFs, from the lines in which MLlib prints it."""
    words = next(lines).strip().rstrip(")").split()
    if words[0] == "Predict:":
        return f"{words[1]}D"
    _, _, feature, _, threshold = words
    below = _tree_to_sql(lines)
    next(lines)
    return f"IF(features[{feature}] <= {threshold}D, {below}, {_tree_to_sql(lines)})"


def _select_best_thresholds(
    scored: DataFrame, recall_weight: float
) -> dict[str, float]:
    """For each kind the threshold with the best F-score; of equal ones, that nearest even odds."""
    trials = scored.select(
        "*", explode(literal_array(_THRESHOLDS, "double")).alias("threshold")
    )
    chosen = col("probability") >= col("threshold")
    wanted = col("label") == 1
    f_score = try_divide(
        count_if(chosen & wanted),
        recall_weight**2 * count_if(wanted) + count_if(chosen),
    )
    merit = struct(
        "f_score", -F.abs(col("threshold") - _NEUTRAL_THRESHOLD), "threshold"
    )
    by_threshold = trials.groupBy("kind", "threshold").agg(f_score.alias("f_score"))
    best = dict(by_threshold.groupBy("kind").agg(max_by("threshold", merit)).collect())
    return {
        kind: best.get(number, _NEUTRAL_THRESHOLD)
        for number, kind in enumerate(PII_KINDS)
    }


def fit_detector(
    examples: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Fit on rows ``(text, spans)``, whose spans ``(kind, start, end)`` are all their personal data.

    A third of the texts is kept from the trees. It turns their margin into a probability (Platt
    scaling) and sets a threshold for each kind.
    """
    draw = xxhash64(lit(settings.seed), "text").alias("draw")
    proposed = examples.select(
        draw, "spans", inline_outer(expr(candidates_sql(_sanitize_text_sql("text"))))
    )
    is_marked = f"exists(spans, span -> span.kind = {_KIND_NAMES}[kind] AND span.start = start AND span.end = end)"
    labelled = proposed.filter("kind IS NOT NULL").withColumn(
        "label", expr(f"double({is_marked} <=> true)")
    )
    sample = checkpoint(
        top_k(
            labelled.drop("spans"),
            settings.max_candidates,
            "draw",
            "start",
            "end",
            "kind",
        )
    )
    held_back = pmod("draw", _CALIBRATION_MODULUS) == 0
    if sample.select(held_back, "label").distinct().count() < 4:
        raise ValueError(
            "Too few examples: fitting needs both personal data and look-alikes"
        )

    booster = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    ensemble = booster.fit(
        sample.filter(~held_back).withColumn("features", array_to_vector("features"))
    )
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
        for tree in ensemble.trees
    )
    margin = " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(ensemble.treeWeights, trees)
    )

    margins = checkpoint(
        sample.filter(held_back).selectExpr("kind", "label", f"{margin} AS margin")
    )
    platt = LogisticRegression(regParam=1e-3).fit(
        margins.withColumn("features", array_to_vector(array("margin")))
    )
    calibrated = f"1 / (1 + exp(-({platt.intercept}D + {platt.coefficients[0]}D * ({{}}))))".format
    scored = margins.withColumn("probability", expr(calibrated("margin")))
    return Detector(
        calibrated(margin), _select_best_thresholds(scored, settings.recall_weight)
    )


def detect_pii(
    documents: DataFrame, detector: Detector, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``, in place of any such column: ``(kind, start, end, certain, probability)``.

    Positions are code points with the end exclusive, ordered by start and then as in ``KINDS``.
    A span that passes its kind's strict rule is ``certain`` and always stays. Another stays if its
    probability reaches the threshold and no stronger span of its kind overlaps it. A certain span
    under the threshold, as when a rule has swallowed the next number, hides no other. Null and empty
    texts have no spans. Rows are judged one by one, so repeats and other columns do not matter.
    """
    thresholds = ", ".join(f"{detector.thresholds[kind]}D" for kind in PII_KINDS)
    scored = f"""transform({candidates_sql(_sanitize_text_sql(text_column))}, candidate -> named_struct(
        'kind', candidate.kind, 'start', candidate.start, 'end', candidate.end, 'certain', candidate.certain,
        'probability', {let("features", "candidate.features", detector.probability)}))"""
    likely = f"{{0}}.probability >= array({thresholds})[{{0}}.kind]"
    passing = f"filter({scored}, span -> span.certain OR {likely.format('span')})"

    # One generator's spans never overlap, so in sorted order a span's rivals lie next to it.
    reach = len(CANDIDATE_GENERATORS)
    merits = [
        f"int({likely})",
        "int({0}.certain)",
        "{0}.end - {0}.start",
        "-{0}.start",
        "{0}.probability",
    ]
    strength = f"struct({', '.join(merits)})".format
    beaten = f"""exists(slice(passing, greatest(1, n + 1 - {reach}), {2 * reach + 1}), rival ->
        rival.kind = span.kind AND rival.start < span.end AND span.start < rival.end
        AND {strength("rival")} > {strength("span")})"""
    chosen = let(
        "passing",
        f"sort_array({passing})",
        f"filter(passing, (span, n) -> span.certain OR NOT (span <=> get(passing, n - 1) OR {beaten}))",
    )
    ordered = f"array_sort({chosen}, (a, b) -> IF(a.start = b.start, a.kind - b.kind, a.start - b.start))"
    named = transform(
        expr(ordered), lambda span: span.withField("kind", expr(_KIND_NAMES)[span.kind])
    )
    return documents.withColumn("spans", named)


def redact(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each of a row's ``spans`` in its text by a tag such as ``[EMAIL]``.

    Spans that overlap become one tag, that of the first. A text without spans is left as it is.
    """
    covered = prefix_scan(
        "transform(spans, span -> span.end)", "greatest({}, {})".format
    )
    resume = "coalesce(get(covered, n - 1), 0)"
    piece = f"""IF(span.start < {resume}, '', concat(
        array_join(slice(letters, {resume} + 1, span.start - {resume}), ''), '[', upper(span.kind), ']'))"""
    rest = "array_join(slice(letters, element_at(covered, -1) + 1, size(letters)), '')"
    body = let(
        "covered",
        covered,
        f"concat(array_join(transform(spans, (span, n) -> {piece}), ''), {rest})",
    )
    redacted = let("letters", f"split({_sanitize_text_sql(text_column)}, '')", body)
    return found.withColumn(
        text_column, expr(f"IF(size(spans) > 0, {redacted}, {quoted(text_column)})")
    )
