"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; only :func:`normalize_name` needs Python (Unicode NFC and
case folding), and it runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ISO 8601 kickoff text: date, 'T', time, optional fraction, then an offset.
KICKOFF_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_kickoff(text: Column) -> Column:
    """Kickoff text to a UTC timestamp; anything but strict ISO 8601 is null.

    Each value is judged on its own: the offset is applied, 'Z' means UTC,
    and text such as 'TBD' or a bare date gives null instead of failing.
    """
    return F.when(text.rlike(KICKOFF_PATTERN), text.try_cast("timestamp"))


def variant_kind(value: Column) -> Column:
    """The JSON type name of a variant value ('BIGINT', 'STRING', ...)."""
    return F.schema_of_variant(value)


_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_json_integer(kind: Column) -> Column:
    return kind.isin(*_INT_KINDS)


NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
FRACTION_TEXT = r"^[^eE]*\.\d*[1-9]\d*$"


def integer_from_text(text: Column, where: Column) -> Column:
    """A JSON scalar's text as a nullable integer.

    Whole numbers, written as JSON numbers or as text ('2', '2.0'), give the
    number; other text, booleans, objects and arrays give null.  A
    fractional number cannot be stored as an integer and fails the job,
    naming ``where``.
    """
    t = F.trim(text)
    number = F.when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(38,10)"))
    # The decimal keeps ten places; a smaller fraction shows in the text, or in a double if there is an exponent.
    double = t.try_cast("double")
    tiny = t.rlike(FRACTION_TEXT) | (t.rlike("[eE]") & (double % 1 != 0))
    return F.when((number == F.floor(number)) & ~tiny, number.try_cast("bigint")).when(
        number.isNotNull(),
        F.raise_error(F.concat(F.lit("fractional value for an integer field in "), where)).cast("bigint"),
    )


def coerce_integer(value: Column, where: Column) -> Column:
    """A JSON value (variant) as a nullable integer, by :func:`integer_from_text`."""
    return integer_from_text(F.try_variant_get(value, "$", "string"), where)


def raw_json(value: Column) -> Column:
    """A variant value as JSON text, numbers with a fraction part kept as such.

    The variant encoding drops a trailing '.0' (2.0 is stored as the decimal
    2), so a decimal without a point gets '.0' back, as JSON parsers that read
    it as a float would print it.
    """
    text = F.to_json(value)
    kind = variant_kind(value)
    return F.when(
        kind.startswith("DECIMAL") & ~text.contains(".") & ~F.lower(text).contains("e"),
        F.concat(text, F.lit(".0")),
    ).otherwise(text)


def result_sign(gf: Column, ga: Column) -> Column:
    """1 for a win, 0 for a draw, -1 for a loss; null when a score is missing."""
    return F.signum(gf - ga).cast("bigint")


def label_1x2(goals_home: Column, goals_away: Column) -> Column:
    """'1' home win by up to 100 goals, 'X' draw, '2' away win by up to 99; null beyond."""
    d = goals_home - goals_away
    return (
        F.when(d.between(1, 100), F.lit("1"))
        .when(d == 0, F.lit("X"))
        .when(d.between(-99, -1), F.lit("2"))
    )


def label_over25(goals_home: Column, goals_away: Column) -> Column:
    """1 when the match had three goals or more, 0 otherwise."""
    return F.when((goals_home + goals_away) >= 3, F.lit(1)).when(
        (goals_home + goals_away).isNotNull(), F.lit(0)
    ).cast("bigint")


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, inner white space collapsed, case folded."""
    import unicodedata

    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()

    return names.map(one)
