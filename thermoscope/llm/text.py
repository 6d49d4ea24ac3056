"""Column expressions over whole texts that the corpus operators share.

All of them are built-in expressions.  A null text gives the value of an
empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The white space of ASCII besides the space.
BLANKS = "\t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, blanks: str = BLANKS) -> Column:
    """The words of ``text``: what stands between spaces and ``blanks``."""
    text = F.coalesce(text, F.lit(""))
    for blank in blanks:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def pair_hashes(hashes: Column, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places on.

    Applied to word hashes with distances 1, 2 and 4 in turn, it gives a hash
    of the eight words that start at each place.
    """
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + distance))))
