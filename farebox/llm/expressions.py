"""Column expressions shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, so offsets and other scripts stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shifted(array: Column, by: int) -> Column:
    """The array without its first ``by`` entries."""
    return F.slice(array, F.lit(by + 1), F.greatest(F.size(array) - by, F.lit(0)))


def _running(numbers: Column, step: Callable[[Column, Column], Column], block: int) -> Column:
    """What ``step`` makes of 0 and the entries so far, at each entry of an array of integers.

    Results are appended block by block, so an array of a million entries copies
    some thousand blocks and not a million growing arrays.
    """
    nothing = F.array().cast("array<long>")

    def extend(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long"))
        inner = F.aggregate(part, nothing, lambda acc, x: F.concat(acc, F.array(
            step(x.cast("long"), F.coalesce(F.try_element_at(acc, F.lit(-1)), start)))))
        return F.concat(done, inner)

    def blocks(xs: Column) -> Column:
        last = F.floor((F.size(xs) - 1) / block).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda b: F.slice(xs, b * block + 1, F.lit(block)))

    return bind(numbers, lambda xs: F.when(F.size(xs) > 0, F.aggregate(
        blocks(xs), nothing, extend)).otherwise(nothing))


def running_totals(numbers: Column, block: int = 1000) -> Column:
    """Running totals of an array of integers."""
    return _running(numbers, lambda x, total: x + total, block)


def running_maxima(numbers: Column, block: int = 1000) -> Column:
    """The largest entry so far, at each entry of an array of integers from 0 on."""
    return _running(numbers, F.greatest, block)
