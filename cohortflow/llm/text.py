"""Column expressions on whole texts, shared by the operators that stay in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII lower-case letters, digits and any non-ASCII character. Single characters are listed
#: because Java matches such a class with one table lookup.
LETTER_WORD = r"[abcdefghijklmnopqrstuvwxyz0123456789\x{80}-\x{10FFFF}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, pattern: str = WORD) -> Column:
    """All matches of ``pattern`` in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased, as far as ASCII words can tell.

    ``lower`` is much faster than ``translate`` and treats A-Z alike. Two characters outside ASCII
    have ASCII letters in their lower case, so texts that hold one of them take the exact way.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[\\u0130\\u212A]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def shifted_hashes(items: Column, shift: int) -> Column:
    """Hash each element together with the one ``shift`` places on; the last ``shift`` have no partner."""
    n = F.greatest(F.size(items) - shift, F.lit(0))
    return F.zip_with(F.slice(items, 1, n), F.slice(items, shift + 1, n), lambda a, b: F.xxhash64(a, b))
