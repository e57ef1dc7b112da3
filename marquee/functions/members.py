"""Member predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col, trim_control


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """Trimmed text equals ``value`` ignoring case; null and other values give false."""
    return F.coalesce(F.lower(trim_control(_col(c))) == F.lower(F.lit(value)), F.lit(False))


def in_gender(gender: str = "M") -> Column:
    """The cohort test on the members ``gender`` column: ``m`` and `` M `` count for 'M'."""
    return equals_ignore_case("gender", gender)
