"""Identify a document's language from its text and where it comes from.

Bayesian fusion of independent evidence: the likelihood of the text's byte
trigrams, the language that the markup declares, and a prior of the host. Host
priors are grouped sums of the text's own verdicts, smoothed by the prior of the
address suffix, which in turn is smoothed by that of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import WORD, stage, text_or_empty

BUCKETS = 1 << 15
PIECE = 1 << 20
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def trigram_buckets(text: str):
    """Bucket numbers of all byte trigrams, A-Z in lower case, in bounded pieces."""
    data = text.encode("utf-8", "replace")
    for at in range(0, max(len(data) - 2, 0), PIECE):
        b = LOWER[np.frombuffer(data[at : at + PIECE + 2], dtype=np.uint8)]
        yield ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """``table[language, bucket]``: log-probability of a trigram, of fixed size."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, text: str) -> list[float]:
        total = np.zeros(len(self.languages))
        for buckets in trigram_buckets(text):
            total += self.table[:, buckets].sum(axis=1, dtype=np.float64)
        return total.tolist()


def fit_languages(labelled: DataFrame, docs_per_language: int = 500, sample_chars: int = 5000) -> LanguageModel:
    """Fit on about ``docs_per_language`` different texts of each language in (lang, text).

    At most ``sample_chars`` of each text are read. A language with fewer texts
    is fitted on all of them, however small its share of the rows.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 2)).select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, min(1.0, docs_per_language / r.n))])
    # Texts are picked by their hash, so copies are picked together and then count once.
    rows = (
        labelled.where(F.xxhash64("text") / 2.0**64 + 0.5 <= shares[F.col("lang")])
        .select("lang", F.substring("text", 1, sample_chars).alias("text"))
        .distinct()
        .collect()
    )
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), BUCKETS), 0.5)
    for r in rows:
        for buckets in trigram_buckets(r.text):
            counts[languages.index(r.lang)] += np.bincount(buckets, minlength=BUCKETS)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(logs: Column) -> Column:
    """Probabilities that are proportional to ``exp(logs)``."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    declared: Column,
    host: Column,
    suffix: Column,
    keep: list[str],
    text_weight: float = 0.2,
    declared_trust: float = 0.9,
    smoothing: float = 20.0,
    min_confidence: float = 0.65,
) -> DataFrame:
    """The columns ``keep`` with ``language``, ``confidence`` and ``accepted``.

    ``text_weight`` tempers the trigram likelihoods, since neighbouring trigrams
    are not independent. A declared language is right with probability
    ``declared_trust``; NULL or an unknown one says nothing. A NULL host or
    suffix is a group of its own. Blank texts, and texts whose best language stays
    under ``min_confidence``, are not accepted; of a text under three bytes only
    the other evidence speaks.
    """
    n = len(model.languages)
    if not n:
        return docs.select(
            *keep, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted")
        )

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        return texts.map(model.likelihoods)

    known = F.array(*[F.lit(x) for x in model.languages])
    says = F.lower(declared)
    scored = docs.select(
        F.struct(*keep).alias("row"),
        text_or_empty().rlike(WORD).alias("readable"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(suffix, F.lit("")).alias("suffix"),
        F.when(F.array_contains(known, says), says).alias("declared"),
        likelihoods(text_or_empty()).alias("logs"),
    )
    scored = stage(scored.withColumn("logs", F.transform("logs", lambda x: x * text_weight)), "language-scores")
    each = range(n)
    hosts = stage(
        scored.where("readable").select("suffix", "host", _shares(F.col("logs")).alias("p"))
        .groupBy("suffix", "host").agg(*[F.sum(F.get("p", F.lit(i))).alias(f"h{i}") for i in each]),
        "host-languages",
    )
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"h{i}").alias(f"s{i}") for i in each])
    every = suffixes.agg(*[F.sum(f"s{i}").alias(f"a{i}") for i in each])
    total = lambda letter: sum((F.col(f"{letter}{i}") for i in each), F.lit(0.0))
    # ``every`` is a single row.
    priors = hosts.join(suffixes, "suffix").join(F.broadcast(every)).select(
        "suffix", "host",
        F.array(*[
            F.log(
                (F.col(f"h{i}") + smoothing * (F.col(f"s{i}") + smoothing * (F.col(f"a{i}") + 1) / (total("a") + n)) / (total("s") + smoothing))
                / (total("h") + smoothing)
            )
            for i in each
        ]).alias("prior"),
    )
    stated = F.transform(
        known,
        lambda x: F.when(F.col("declared").isNull(), F.lit(0.0))
        .when(F.col("declared") == x, F.lit(float(np.log(declared_trust))))
        .otherwise(F.lit(float(np.log((1 - declared_trust) / max(n - 1, 1))))),
    )
    fused = F.transform(
        F.arrays_zip("logs", stated.alias("stated"), F.coalesce("prior", F.array_repeat(F.lit(0.0), n)).alias("prior")),
        lambda x: x["logs"] + x["stated"] + x["prior"],
    )
    best = F.array_max("p")
    return (
        scored.join(priors, ["suffix", "host"], "left")
        .select("row", "readable", _shares(fused).alias("p"))
        .select(
            "row.*",
            F.when(F.col("readable"), F.get(known, (F.array_position("p", best) - 1).cast("int"))).alias("language"),
            best.alias("confidence"),
            (F.col("readable") & (best >= min_confidence)).alias("accepted"),
        )
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; its source stands for the host."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify_languages(
        docs, fit_languages(docs), F.col("lang"), F.col("source"), F.lit(None).cast("string"), ["doc_id"]
    )


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every raw web page, with its ``lang`` attribute, host and address suffix.

    The text model comes from the labelled documents.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("text", "lang")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html", visible.alias("text"))
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    stated = F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]{2})""", 1)
    return identify_languages(pages, fit_languages(docs), stated, host, F.substring_index(host, ".", -1), ["page_id"])
