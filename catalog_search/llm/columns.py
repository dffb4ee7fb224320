"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space.  No text has no words."""
    return F.coalesce(F.array_remove(F.split(text, SPACES), ""), F.array().cast("array<string>"))


def uniform(bits: Column) -> Column:
    """A number strictly between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 12) + F.lit(0.5)) / F.lit(float(2**52))


def versions(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``text`` and the columns in ``more``.

    The pair (doc_id, version) identifies a text even where a key is repeated.
    Rows without a key are left out.
    """
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.xxhash64("text").alias("version"), "text", *more))
