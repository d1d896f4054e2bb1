"""Column expressions over long arrays and texts that take time in proportion to their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, followed by the running totals of an array of integers.

    Appending copies an array, so totals are gathered in blocks of about the square root of
    its size.  ``values`` is read once per block: bind it by :func:`let`.
    """
    size = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")

    def block(done: Column, first: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        return F.array_append(done, F.aggregate(
            F.slice(values, first, size), F.array(last),
            lambda own, v: F.array_append(own, combine(F.element_at(own, -1), v)),
            lambda own: F.slice(own, F.lit(2), F.size(own))))

    firsts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), size)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.aggregate(firsts, F.array(F.array(F.lit(0))), block))


def chunks(text: Column) -> Column:
    """A text in pieces of equal length, for :func:`excerpt`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))


def excerpt(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end``, without reading the text before them."""
    first = F.floor(start / _CHUNK).cast("int")
    n = F.floor(end / _CHUNK).cast("int") - first + 1
    return F.substr(F.array_join(F.slice(pieces, first + 1, n), ""), start - first * _CHUNK + 1, end - start)
