"""Shared pieces of the corpus operators: word rule, staging, row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.sources.tables import checkpoint_root

#: White space that separates words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
#: A word is a maximal run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read stored rows: nothing is computed twice, and a lost
    executor costs a re-read, not the whole lineage.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda is evaluated for every element; a
    lambda's own argument is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def digest(text: Column) -> Column:
    """16-byte key under which equal texts meet."""
    return F.unhex(F.md5(text.cast("binary")))
