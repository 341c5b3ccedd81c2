"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular-expression class.
SPACE = r"[\x20\x09-\x0D]"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array built outside a lambda but used inside it would be built again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, gap: str = SPACE + "+") -> Column:
    """The words of ``text`` between matches of ``gap``; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), gap, -1), lambda w: w != "")


def windows(items: Column, width: int, body: Callable[[list[Column]], Column]) -> Column:
    """``body`` of each run of ``width`` neighbouring ``items``; empty when there are fewer."""
    return once(
        items,
        lambda all_items: F.when(
            F.size(all_items) >= width,
            F.transform(F.sequence(F.lit(0), F.size(all_items) - width), lambda i: body([F.get(all_items, i + k) for k in range(width)])),
        ).otherwise(F.array().cast("array<long>")),
    )


def total(values: Column) -> Column:
    """The sum of an array of whole numbers, 0 if empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)
