"""Text clean-up and field checks, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the blanks and control characters stripped at both ends of fields.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A run of non-word characters directly followed by a parenthesised ASCII number, such as " (1995)"
# or "! (1980)". Word characters are ASCII letters, digits and underscore.
TITLE_YEAR_PATTERN = r"[^A-Za-z0-9_]+\([0-9]+\)"

WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends; inner text, case and nulls stay."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming control characters and blanks."""
    return trim_control(c) == F.lit("")


def strip_title_year(c: Column | str) -> Column:
    """Remove every parenthesised number together with the non-word run before it, then trim.

    ``Liftoff! (1980)`` becomes ``Liftoff`` and ``Twice (1) Told (1990)`` becomes ``Twice Told``;
    ``Tight(1999)`` has no non-word character before the bracket and stays.
    """
    return trim_control(F.regexp_replace(_col(c), TITLE_YEAR_PATTERN, ""))


def split_fields(c: Column | str, sep: str = "::") -> Column:
    """Split a delimited line into its raw fields, keeping empty ones; read them with ``field``.

    Fields are trimmed one by one as they are read, rather than with a ``transform`` lambda over
    the whole array, which is evaluated outside generated code and costs far more per row.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_col(c), pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, trimmed, or null when the line is shorter."""
    return trim_control(F.get(fields, index))


def is_whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Base-10 whole number, optional sign, that fits ``type_name``."""
    c = _col(c)
    return c.rlike(WHOLE_NUMBER_PATTERN) & c.try_cast(type_name).isNotNull()


def is_decimal_number(c: Column | str) -> Column:
    """Digits with at most one '.', optional leading sign."""
    return _col(c).rlike(DECIMAL_NUMBER_PATTERN)


def empty_to_null(c: Column | str) -> Column:
    """Turn '' into null, keep everything else."""
    return F.nullif(_col(c), F.lit(""))


def digits(c: Column | str) -> Column:
    """Number of decimal digits of a non-negative whole number."""
    return F.length(_col(c).cast("string"))
