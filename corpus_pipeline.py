"""Turn raw documents into a training mix.

Each stage takes the documents that the one before it kept, as stored rows, and
returns documents again; the last one adds how much of each enters the mix.

Documents may have further columns of any name: they pass through unchanged. Only the
last stage replaces columns called ``size`` and ``taken``. No documents give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import WORD, stage
from saleslake.llm.decontamination import find_benchmark_items
from saleslake.llm.language_id import fit_languages, identify_languages
from saleslake.llm.line_dedup import drop_common_lines
from saleslake.llm.mixing import mix_sources
from saleslake.llm.near_dedup import group_near_duplicates


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others as one struct ``others``, so that no name clashes."""
    return docs.select(*used, F.struct(*[f"`{c}`" for c in docs.columns if c not in used]).alias("others"))


def _together(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """``columns`` in their order: those in ``new`` as given there, the rest from ``others``."""
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"others.`{c}`") for c in columns])


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``gone``; those without an id stay."""
    gone = gone.select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents without a clear one go.

    So do NULL and blank texts. A NULL ``lang`` or ``source`` says nothing.
    """
    rows = docs.select("text", "lang", "source", F.struct("*").alias("others"))
    found = identify_languages(
        rows, fit_languages(rows), F.col("lang"), F.col("source"), F.lit(None).cast("string"), ["others"]
    )
    return _together(found.where("accepted"), docs.columns, lang=F.col("language"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that many documents share; a text may become empty, a NULL one stays."""
    rest = drop_common_lines(_apart(docs, "text", "n_chars"))
    return _together(rest, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the least id stays.

    Documents without an id stay, and so do NULL and blank texts.
    """
    copies = group_near_duplicates(docs.select("doc_id", "text")).where("doc_id <> group_id")
    return _without(docs, copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go; NULL and blank texts hold none."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return _without(docs, leaks)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``: their words in it, repeats included.

    NULL and blank texts have no words and go. Rows that share an id, or have none, get
    the largest ``size`` and ``taken`` among them.
    """
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id")).agg(
        F.max("size").alias("size"), F.max("taken").alias("taken")
    )
    rows = _apart(docs, "doc_id", "text").where(F.col("text").rlike(WORD))
    own = [c for c in docs.columns if c not in ("size", "taken")]
    mixed = rows.join(taken, rows["doc_id"].eqNullSafe(taken["id"]))
    return _together(mixed, [*own, "size", "taken"], **{c: F.col(c) for c in ("doc_id", "text", "size", "taken")})


STAGES = [
    ("language", identify_language),
    ("lines", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents below ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
