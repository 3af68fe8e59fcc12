"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

Each sentence contains one generated value: either PII or a hard negative that resembles it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.columns import literal_array
from riskloom.llm.pii_candidates import luhn_remainder

# Each template placeholder is replaced by a character from its charset, and ! by a Luhn check digit.
_PLACEHOLDER_CHARSETS = {
    "#": "0123456789",
    "%": "23456789",
    "&": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}

_PII_TEMPLATES = {
    "email": [
        "?????.????@??????.com",
        "????##@????.???.org",
        "??é??@??ü??.de",
        "????? @ ?????.net",
        "?????[at]??????.com",
        "????.??? (at) ????? (dot) org",
        "?????? [at] ???? [dot] ??",
        "?????? at ?????? dot com",
        "???.???? at ???? dot co dot uk",
    ],
    "ip": [
        "1##.%#.1##.#",
        "%#.1##.%#.%#",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#[.]%#",
        "2&&&:&&&::&&&&",
        "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "fe80::&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&:&:&&::&",
    ],
    "card": [
        "4##############!",
        "5##############!",
        "6##############!",
        "37############!",
        "4### #### #### ###!",
        "5###-####-####-###!",
        "4###.####.####.###!",
        "34## ###### ####!",
    ],
    "phone": [
        "+1 (%##) %##-####",
        "+44 ## #### ####",
        "+49 ### #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "0%##/#######",
    ],
}
# These count as PII only when preceded by a personal cue.
_UNFORMATTED_PHONE_TEMPLATES = ["%#########", "0%#########"]
_HARD_NEGATIVE_TEMPLATES = [
    *_UNFORMATTED_PHONE_TEMPLATES,
    "%######",
    "%#######",
    "1#########",
    "1############",
    "978##########",
    "9###############",
    "7### #### #### ####",
    "%##.###.###",
    "%# ### ###",
    "%##.9##.###.###",
    "1#.#.7##.#",
    "19##-20##",
    "20##-0%-1#",
    "1#:3#:4#",
    "&&:&&:&&:&&:&&:&&",
    "%:%:%",
    "dead::beef",
    "0.##############",
    "%#.#######",
    "978-#-###-#####-#",
    "??#########??",
    "##-###-#######-##",
    "????? @ %#.##",
    "????? at the dot ??????",
    "&&&&&&&&a%######&&",
    "%#########c&&&&&&&",
    "&&&e4##############!f&&",
    "&&b4###########!",
    "5############!d&&&",
]
_PII_PREFIXES = {
    "email": ["Write to ", "mail: ", "Contact "],
    "ip": ["Login from ", "client ", "IP address: "],
    "card": ["Paid by card ", "Visa ", "tarjeta "],
    "phone": ["Call me on ", "Tel: ", "mobile ", "Telefon "],
}
_TECHNICAL_PREFIXES = [
    "Order ",
    "invoice no. ",
    "Serial: ",
    "ISBN ",
    "version ",
    "tracking id ",
    "Total $",
    "token=",
]
_NEUTRAL_PREFIXES = [
    "",
    "It is ",
    "and then, ",
    "see (",
    "Dann kam ",
    "In 2019 ",
    "line 12: ",
    "voici ",
]
_SUFFIXES = ["", ".", ", or so", " and more", ") today", " 42 times", "\nNext line"]


def _choose_by_hash(choices: Sequence[str], salt: str) -> Column:
    return get(
        literal_array(choices),
        pmod(xxhash64("id", lit(salt)), len(choices)).cast("int"),
    )


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` deterministic ``(text, spans)`` rows, where a span is ``(kind, start, end)``."""
    example_specs = [
        *(
            (kind, templates, _PII_PREFIXES[kind] + _NEUTRAL_PREFIXES, _SUFFIXES)
            for kind, templates in _PII_TEMPLATES.items()
        ),
        (
            "phone",
            _PII_TEMPLATES["phone"][3:6] + _UNFORMATTED_PHONE_TEMPLATES,
            _PII_PREFIXES["phone"],
            _SUFFIXES,
        ),
        (
            None,
            _HARD_NEGATIVE_TEMPLATES + ["%##-%##-####"] * 4,
            _TECHNICAL_PREFIXES,
            _SUFFIXES,
        ),
        (
            None,
            _HARD_NEGATIVE_TEMPLATES,
            _NEUTRAL_PREFIXES,
            [*_SUFFIXES, " bytes", " EUR", " views"],
        ),
        (None, _HARD_NEGATIVE_TEMPLATES, _NEUTRAL_PREFIXES, _SUFFIXES),
    ]
    samples = [
        struct(
            lit(kind).cast("string").alias("kind"),
            _choose_by_hash(templates, "form").alias("form"),
            _choose_by_hash(prefixes, "lead").alias("lead"),
            _choose_by_hash(suffixes, "ending").alias("ending"),
        )
        for kind, templates, prefixes, suffixes in example_specs
    ]

    def fill_placeholder(char: Column, position: Column) -> Column:
        choices = coalesce(
            *(
                when(char == placeholder, charset)
                for placeholder, charset in _PLACEHOLDER_CHARSETS.items()
            ),
            char,
        )
        return substr(
            choices, pmod(F.hash("id", position), length(choices)) + 1, lit(1)
        )

    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return (
        spark.range(count)
        .select(
            "id",
            inline(
                F.slice(array(*samples), (col("id") % len(samples) + 1).cast("int"), 1)
            ),
        )
        .withColumn(
            "value", array_join(transform(split("form", ""), fill_placeholder), "")
        )
        .withColumn("digits", concat(regexp_replace("value", "[^0-9]", ""), lit("0")))
        .withColumn(
            "value",
            expr(
                f"replace(value, '!', string((10 - {luhn_remainder('digits')}) % 10))"
            ),
        )
        .select(
            concat("lead", "value", "ending").alias("text"),
            F.filter(array(span), lambda candidate: candidate.kind.isNotNull()).alias(
                "spans"
            ),
        )
    )
