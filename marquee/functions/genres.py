"""Genre lists and genre prose, built from native array expressions (no Python UDF)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col


def genre_list(c: Column | str) -> Column:
    """Split '|'-joined genres: trailing empty items dropped, inner ones kept.

    ``A||B`` gives ``[A, '', B]``, ``A|B|`` gives ``[A, B]``, ``''`` and ``|`` give ``[]``,
    and null stays null. Items are neither trimmed nor case-folded.
    """
    stripped = F.regexp_replace(_col(c), r"\|+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\|", -1)
    )


def contains_any(c: Column | str, names: list[str]) -> Column:
    """Case-sensitive substring test on the whole text for any of ``names``; null never matches."""
    c = _col(c)
    tests = [c.contains(F.lit(n)) for n in names]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def english_list(items: Column, conjunction: str) -> Column:
    """'' for no item, the item for one, else the leading items joined by ',' then conjunction and the last."""
    n = F.size(items)
    head = F.array_join(F.slice(items, 1, F.greatest(n - 1, F.lit(1))), ",")
    return (
        F.when(n == 0, F.lit(""))
        .when(n == 1, F.get(items, 0))
        .otherwise(F.concat(head, F.lit(conjunction), F.element_at(items, -1)))
    )


def rotate_last_first(items: Column) -> Column:
    """Move the last item to the front; lists of zero or one item stay."""
    n = F.size(items)
    return F.when(n <= 1, items).otherwise(
        F.concat(F.slice(items, -1, 1), F.slice(items, 1, F.greatest(n - 1, F.lit(1))))
    )


def prose(c: Column | str) -> Column:
    """Genres in stored order: ``A, and B``; ``A,B, and C``. Null genres give ''."""
    return F.coalesce(english_list(genre_list(c), ", and "), F.lit(""))


def prose_reversed(c: Column | str) -> Column:
    """Genres in reverse order: ``B and A``; ``C,B and A``. Null genres stay null."""
    return english_list(F.reverse(genre_list(c)), " and ")


def prose_rotated(c: Column | str) -> Column:
    """Genres with the last moved first: ``B and A``; ``C,A and B``. Null genres stay null."""
    return english_list(rotate_last_first(genre_list(c)), " and ")
