"""Remove the lines that a site repeats on a large share of its pages. Built-in functions only.

Only hashes of lines are shuffled, and they are counted inside each task first. A site's boilerplate
is at most its mean number of lines per page divided by the ratio, however many pages it has, so it
travels to those pages as one sorted array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm.frames import pack_columns
from riskloom.operators.relational import join_rollup_salted, is_small
from riskloom.sources.storage import materialize

MAX_RATIO = 0.05
MIN_PAGES = 3

_TRIM_CHARACTERS = " \t\r\f\v"
_HOST = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
_HIDDEN_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))"
# The HTML elements that start a new line.
_BLOCK_TAG = (
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dt|footer|form|h[1-6]|header|hr|li|main"
    r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*+>"
)
_OTHER_TAG = r"<[A-Za-z/!?][^<>]*+>"
# Common character references; the ampersand comes last so that nothing is decoded twice.
_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_host(url: ColumnOrName) -> Column:
    """A URL's host in lower case, without user or port; null if it has none."""
    return nullif(lower(regexp_extract(as_column(url), _HOST, 1)), lit(""))


def extract_visible_text(html: ColumnOrName) -> Column:
    """The text of a page with one line per block element, without scripts, styles and comments."""
    text = regexp_replace(as_column(html), _HIDDEN_MARKUP, "")
    text = regexp_replace(regexp_replace(text, _BLOCK_TAG, "\n"), _OTHER_TAG, "")
    for reference, character in _ENTITIES.items():
        text = replace(text, lit(reference), lit(character))
    return array_join(array_remove(split(text, "\n"), ""), "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARACTERS)))


def _sorted_array_contains(ordered: Column, key: Column) -> Column:
    """Whether a sorted array holds the key, by binary search."""
    powers = sequence(log2(size(ordered)).cast("int"), lit(0))

    def advance(position: Column, power: Column) -> Column:
        probe = position + call_function("shiftleft", lit(1), power)
        return when(get(ordered, probe) <= key, probe).otherwise(position)

    return get(ordered, aggregate(powers, lit(0), advance)) == key


def _find_boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    keys = array_remove(
        array_distinct(transform("lines", _hash_line)), _hash_line(lit(""))
    )
    # The outer form keeps the optimizer from computing the keys a second time to test for none.
    postings = pages.select("site", explode_outer(keys).alias("line"))
    counts = postings.groupBy("site", "line").agg(count("line").alias("holders"))
    repeated = materialize(counts.filter(col("holders") >= min_pages), "repeated-lines")
    totals = pages.groupBy("site").agg(count("*").alias("pages"))
    shares = join_rollup_salted(repeated, "site", totals, ["line"])
    frequent = shares.filter(col("holders") / col("pages") > max_ratio)
    return frequent.groupBy("site").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )


def drop_boilerplate(
    pages: DataFrame,
    site: ColumnOrName,
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Every row, with its site's boilerplate taken out of its text.

    A line is boilerplate where more than ``max_ratio`` of a site's pages hold it, and at least
    ``min_pages``, so that a very small site keeps its text. Lines are compared without the white
    space at their ends, and blank lines always stay. ``n_lines`` and ``n_dropped`` are added, in
    place of any columns of those names; other columns are unchanged.

    Each row is a page, also a repeated one, and rows without a site form one site. A null or empty
    text stays so, has no lines, and counts in its site's total. A page of nothing but boilerplate
    is left with an empty text.
    """
    if not (0 < max_ratio <= 1 and min_pages >= 1):
        raise ValueError(
            "max_ratio must be above 0 and at most 1, and min_pages at least 1"
        )
    text = as_column(text_column)
    rows = pages.select(
        pack_columns(pages),
        coalesce(concat(lit("="), as_column(site).cast("string")), lit("")).alias(
            "site"
        ),
        split(text, "\n").alias("lines"),
    )
    by_site = materialize(
        _find_boilerplate_by_site(rows, max_ratio, min_pages), "boilerplate"
    )
    rows = rows.drop("lines")
    text = col("row")[text_column]
    if is_small(by_site):
        rows = rows.join(broadcast(by_site), "site", "left")
    else:
        salted = rows.withColumn("salt", xxhash64(col("row").cast("string")))
        rows = join_rollup_salted(salted, "site", by_site, ["salt"])

    rows = rows.withColumn(
        "lines", when(text != "", split(text, "\n")).otherwise(array())
    )
    verdicts = transform(
        transform("lines", _hash_line),
        lambda key: _sorted_array_contains(col("boilerplate"), key),
    )
    marked = zip_with(
        "lines", verdicts, lambda line, drop: when(~drop.eqNullSafe(True), line)
    )
    rows = rows.withColumn("kept", array_compact(marked))
    results = {
        text_column: when(text.isNotNull(), array_join("kept", "\n")),
        "n_lines": size("lines").cast("long"),
        "n_dropped": (size("lines") - size("kept")).cast("long"),
    }
    names = pages.withColumns(dict.fromkeys(results, lit(0))).columns
    return rows.select(
        *(results.get(name, col("row")[name]).alias(name) for name in names)
    )
