"""Number parsing and rounding expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Words, NaN, Infinity, hex and Java suffixes such as
# "1d" do not match; Spark's own cast would accept some of them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308


def finite_double(text: Column) -> Column:
    """The text as a double if it is a finite decimal number, else null.

    The text is taken as it is; trim it first where the format allows padding.
    An exponent that overflows (``1e400``) gives infinity and is rejected.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)


def with_finite_doubles(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """``df`` with one more column per name: its text as by ``finite_double``.

    Text, cast and check are steps of their own, so that each text is made and read once.
    """
    df = df.select("*", *[t.alias(f"__text_{n}") for n, t in texts.items()])
    df = df.select("*", *[F.col(f"__text_{n}").try_cast("double").alias(f"__value_{n}") for n in texts])
    checked = [F.when(F.col(f"__text_{n}").rlike(DECIMAL_PATTERN) & F.col(f"__value_{n}").between(-_MAX_DOUBLE, _MAX_DOUBLE),
                      F.col(f"__value_{n}")).alias(n) for n in texts]
    return df.select("*", *checked)


def select_once(df: DataFrame, keep: tuple[str, ...], computed: list[Column]) -> DataFrame:
    """``keep`` and the computed columns, which later filters read but never compute again.

    The optimizer copies a projection's expressions into filters above it, and with them
    all the parsing they stand for; it leaves the output of a generator alone.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def round_half_up(value: Column, digits: int = 4) -> Column:
    """Round half up on the decimal form of the double (0.00015 -> 0.0002)."""
    return F.round(value, digits)


def scaled_int(value: Column, digits: int = 4) -> Column:
    """round(x * 10^digits) as a long: the exact integer form of a value with that many decimals."""
    return F.round(value * F.lit(10.0 ** digits)).cast("long")


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(text)


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")
