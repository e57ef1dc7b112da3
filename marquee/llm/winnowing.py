"""Document fingerprints by winnowing.

Every run of eight characters is hashed, blanks left out, and of each window of sixteen neighbouring hashes
the least is kept, the rightmost where several are least. Two texts that share 23 such characters in a row
therefore share a fingerprint, wherever the passage stands and whether or not the script puts blanks
between words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.decision_list import BLANK, let

GRAM_CHARS = 8
# Takes one character after the other, and with each the gram that starts there.
GRAM = rf"(?s)(?=(.{{{GRAM_CHARS}}}))."
DOUBLINGS = 4
WINDOW_HASHES = 1 << DOUBLINGS
# A window of hashes spans so many characters.
WINDOW_CHARS = GRAM_CHARS + WINDOW_HASHES - 1
HIGH_BITS, LOW_BITS = 0x7FFFFFFF << 32, (1 << 32) - 1
FOUND = "array<struct<position:int,hash:bigint>>"


def minima_of_pairs(distance: int):
    """From an array, the lesser of each value and the one ``distance`` places on."""
    return lambda values: F.transform(values, lambda x, i: F.least(x, F.get(values, i + distance)))


def in_order(hashed: Column, position: Column) -> Column:
    """A number whose upper half orders by hash; its lower half makes the rightmost of equal ones the least."""
    return hashed.bitwiseAND(F.lit(HIGH_BITS)).bitwiseOR(F.lit(LOW_BITS) - position)


def position_in(order: Column) -> Column:
    return (F.lit(LOW_BITS) - order.bitwiseAND(F.lit(LOW_BITS))).cast("int")


def visible(text: Column) -> Column:
    """``text`` without blanks; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK, "")


def fingerprints(text: Column) -> Column:
    """Selected hashes of ``text`` in order, an array of ``position`` (in characters that are no
    blanks, from 0) and ``hash``.

    Null, empty and blank texts have none. A text of fewer than eight characters is one gram, and one with
    fewer grams than a window is one window.
    """

    def grams_of(chars: Column) -> Column:
        return F.when(F.length(chars) < GRAM_CHARS, F.array(chars)).otherwise(F.regexp_extract_all(chars, F.lit(GRAM), F.lit(1)))

    def selected(grams: Column) -> Column:
        least = F.transform(grams, lambda x, i: in_order(F.xxhash64(x), i))
        for step in range(DOUBLINGS):
            least = let(least, minima_of_pairs(1 << step))
        windows = F.slice(least, 1, F.greatest(F.size(grams) - (WINDOW_HASHES - 1), F.lit(1)))
        positions = F.transform(F.array_distinct(windows), position_in)
        return F.transform(positions, lambda p: F.struct(p.alias("position"), F.xxhash64(F.get(grams, p)).alias("hash")))

    found = let(visible(text), lambda c: F.when(c != "", let(grams_of(c), selected)).otherwise(F.lit(None).cast(FOUND)))
    return F.coalesce(found, F.array().cast(FOUND))


def of_beginning(found: Column, n_chars: Column) -> Column:
    """From a text's fingerprints ``found``, those of the windows that lie in its first ``n_chars`` characters.

    Minima never move left from one window to the next, so all up to that of the last such window belong to them.
    """
    start = n_chars - WINDOW_CHARS
    in_last = F.filter(found, lambda x: x["position"].between(start, start + (WINDOW_HASHES - 1)))
    last = position_in(F.array_min(F.transform(in_last, lambda x: in_order(x["hash"], x["position"]))))
    return F.when(start >= 0, let(last, lambda end: F.filter(found, lambda x: x["position"] <= end))).otherwise(F.array().cast(FOUND))


def spliced(found: Column, text: Column, next_found: Column, next_text: Column) -> Column:
    """Fingerprints of ``text`` followed by ``next_text``, each the beginning of a text with the fingerprints given.

    Equal to those of the joined text, but only the characters around the seam are hashed.
    """

    def moved(hashes: Column, by: Column) -> Column:
        return F.transform(hashes, lambda x: F.struct((x["position"] + by).cast("int").alias("position"), x["hash"].alias("hash")))

    def parts(chars: Column, sizes: Column) -> Column:
        head, tail = chars[0], chars[1]
        n, m, side = sizes[0], sizes[1], WINDOW_CHARS - 1
        # Every window of the seam takes characters of both sides, or is the whole text.
        seam = F.when((F.least(n, m) > 0) | (n + m < WINDOW_CHARS), F.concat(F.right(head, F.lit(side)), F.left(tail, F.lit(side))))
        across = moved(fingerprints(seam), F.greatest(n - side, F.lit(0)))
        every = F.concat(of_beginning(found, n), across, moved(of_beginning(next_found, m), n))
        # Minima never move left, so repeats stand side by side. Telling structs apart with array_distinct takes quadratic time.
        return let(every, lambda e: F.filter(e, lambda x, i: (i == 0) | (x["position"] > F.get(e, i - 1)["position"])))

    # Lengths are bound before the hashes are gone through: counting characters anew for each hash takes quadratic time.
    return let(F.array(visible(text), visible(next_text)), lambda chars: let(F.transform(chars, F.length), lambda sizes: parts(chars, sizes)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two arrays of hashes over all of theirs; 1 if both are empty."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / every)
