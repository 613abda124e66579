"""Column helpers shared by the text operators: words, rolling hashes, row keys.

Words and windows are computed inside each row with array functions, so a
document's text is read once and never shuffled. ``let`` binds an array to a
lambda variable; without it Spark would evaluate the array's expression again
for every element that a later lambda looks at. Arrays made this way are
unnested with the ``outer`` forms of ``explode``: for the plain forms Spark adds
a filter on the array's size, which would compute the array a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: blank, and the ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: What separates alphanumeric words: every ASCII character that is no lower-case letter or digit.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), lambda v: body(v)), 1)


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, separator: str = BLANKS) -> Column:
    """The words between separators, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def shifted(values: Column, by: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each element and the one ``by`` places later, while there is one."""
    n = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, by + 1, n), lambda a, b: combine(a, b))


def window_hashes(word_hashes: Column, width: int) -> Column:
    """64-bit hashes of all windows of ``width`` consecutive words.

    A window's hash combines the hashes of two shorter windows that cover it,
    so the work per word grows with the logarithm of the width.
    """
    have, hashes = 1, word_hashes
    while have < width:
        step = min(have, width - have)
        hashes = let(hashes, partial(shifted, by=step, combine=F.xxhash64))
        have += step
    return hashes


def hashed(values: Column) -> Column:
    return F.transform(values, lambda v: F.xxhash64(v))


#: Two values that stand among 64-bit hashes. The first ends each document's list, so that documents
#: without any match keep a row; the second fills places where no window starts.
END_OF_DOCUMENT, NO_WINDOW = 0, 1
#: Rows of a small table that may be copied to every executor.
BROADCAST_ROWS = 200_000


def small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcasting if it has at most ``rows`` rows, else left to Spark's own choice."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def covered_words(spans: Column) -> Column:
    """How many places lie in any of the ``(start, end)`` spans; ends are exclusive."""
    reach = F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(seen["end"], s["end"]).alias("end")))
    return reach["n"]
