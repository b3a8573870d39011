"""Quality verdicts: fixed base rules, then robust multivariate outliers.

The outlier test compares a document with others of its language and source.
Each group's centre and spread come from a minimum-covariance-determinant fit:
starting with the documents nearest to the medians, each step estimates mean
and covariance from the nearest three quarters and measures all documents
anew, which never raises the determinant. Junk in a group thus cannot widen
the spread it is judged by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import WORD, let, stage, text_or_empty, words

#: Transformed statistics, each with the least spread it is judged by. A floor
#: keeps a statistic that is constant in a group (most have no symbols at all)
#: from turning any deviation into an outlier.
FEATURES = {"f_length": 0.06, "f_symbols": 0.05, "f_lines": 0.12, "f_repeats": 0.12}
#: Share of a group that the fit rests on, and the factor that makes the
#: covariance of that nearest share consistent for four normal variables.
CORE_SHARE, CONSISTENCY = 0.75, 1.49


def repeated_words(all_words: Column) -> Column:
    """Words in 3-word windows that the text has twice or more."""

    def positions(hashes: Column) -> Column:
        return let(
            F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)),
            ),
        )

    def covered(hashes: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(positions(hashes), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
            )
        )

    windows = F.slice(
        F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2))),
        F.lit(1),
        F.greatest(F.size(all_words) - 2, F.lit(0)),
    )
    return let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source with the counts the rules use; NULL text counts as empty."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    duplicate = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return docs.select(
        "doc_id", "lang", "source",
        counts.alias("w"), duplicate.alias("l"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    ).select("doc_id", "lang", "source", "w.*", "l.*", "n_symbols")


def _fitted(rows: DataFrame, core: Column) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's core rows."""
    names = list(FEATURES)
    held = rows.where(core).groupBy("g_lang", "g_source").agg(
        *[F.avg(a).alias(f"m_{a}") for a in names],
        *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]],
    )
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = F.col(f"c_{a}_{b}") * CONSISTENCY
            for k in names[:j]:
                value = value - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            # Adding the floor to the diagonal keeps the matrix positive definite.
            held = held.withColumn(
                f"l_{a}_{b}", F.sqrt(F.greatest(value, F.lit(0.0)) + FEATURES[a] ** 2) if i == j else value / F.col(f"l_{b}_{b}")
            )
    return held.select("g_lang", "g_source", *[f"m_{a}" for a in names], *[c for c in held.columns if c.startswith("l_")])


def _measured(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance`` to the group's fit."""
    names, joined = list(FEATURES), rows.drop("distance").join(fit, ["g_lang", "g_source"], "left")
    for i, a in enumerate(names):
        value = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            value = value - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", value / F.col(f"l_{a}_{a}"))
    total = sum((F.col(f"z_{a}") ** 2 for a in names), F.lit(0.0))
    return joined.select(*[c for c in rows.columns if c != "distance"], total.alias("distance"))


def judge_quality(
    docs: DataFrame, max_distance: float = 7.0, steps: int = 3, min_group: int = 100
) -> DataFrame:
    """Counts and verdicts, one row per row of ``docs``.

    ``base_failed``: under 50 words, or more than half of the words in repeated
    3-word windows. ``kept`` is false for those and for documents farther than
    ``max_distance`` from their group. Groups with fewer than ``min_group``
    usable documents are pooled by language, so are NULL sources; a NULL
    language is a language. Blank texts fail the base rules.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    stats = stage(
        text_statistics(docs)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("f_length", F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n))
        .withColumn("f_symbols", F.log1p(F.col("n_symbols") / n))
        .withColumn("f_lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(5)))
        .withColumn("f_repeats", F.col("n_repeat_words") / n)
        .withColumn("g_lang", F.coalesce("lang", F.lit(""))),
        "text-statistics",
    )
    usable = stats.where(~F.col("base_failed"))
    large = stage(
        usable.where(F.col("source").isNotNull()).groupBy("g_lang", "source").count()
        .where(F.col("count") >= min_group).select("g_lang", "source", F.col("source").alias("g_source")),
        "large-groups",
    )
    rows = usable.select("g_lang", "source", *FEATURES).join(large, ["g_lang", "source"], "left").select(
        "g_lang", F.coalesce("g_source", F.lit("")).alias("g_source"), *FEATURES
    )
    # Stored, the few rows per group have a known size: they are broadcast while
    # small, so a large group's documents stay spread over all tasks.
    middle = stage(
        rows.groupBy("g_lang", "g_source").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in FEATURES]),
        "group-medians",
    )
    start = sum((((F.col(a) - F.col(f"m_{a}")) / floor) ** 2 for a, floor in FEATURES.items()), F.lit(0.0))
    measured = rows.join(middle, ["g_lang", "g_source"]).select(*rows.columns, start.alias("distance"))
    for _ in range(steps):
        reach = stage(
            measured.groupBy("g_lang", "g_source").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach")),
            "group-reach",
        )
        fit = stage(
            _fitted(measured.join(reach, ["g_lang", "g_source"]), F.col("distance") <= F.col("reach")), "group-fit"
        )
        measured = _measured(rows, fit)
    placed = stats.join(large, ["g_lang", "source"], "left").withColumn("g_source", F.coalesce("g_source", F.lit("")))
    return _measured(placed, fit).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= max_distance**2)).alias("kept"),
        F.sqrt("distance").alias("distance"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang", "source"))
