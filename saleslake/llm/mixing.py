"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equal numbers of words. Sources get integer
block quotas by the highest quotients ``target / (2 * seats + 1)``; the shards
of a source then share its quota the same way. A shard lays its documents out
in a seeded order and takes its blocks from there, starting over when they are
used up, so a document is taken at most ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.common import WORD, stage, text_or_empty


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: int) -> DataFrame:
    """Target words per source: (source, source_size) gains ``target``.

    Sources by code point, NULL last, weigh ``weights`` in turn and share
    ``total_share`` times all words. A target stops at ``max_repeats`` times its
    source; the excess goes to the others by weight. That is one water level
    for all: target = min(cap, level * weight). With the sources by cap per
    weight, the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn(
            "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
        )
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(total_share))
        .withColumn("open", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("open") / F.sum("weight").over(ahead))
        # The first source that its level does not fill sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))).over(everything)["level"])
        .select(
            "source", "source_size",
            F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")).alias("target"),
        )
    )


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Add the Sainte-Lague ``quota`` of each row's ``votes`` in ``seats``.

    Rounding votes / divisor with a divisor slightly too large gives every party
    the seats of the highest quotients but for at most as many seats as there
    are parties; only those last quotients are listed and ranked.
    """
    group = Window.partitionBy(*within)
    parties = (
        parties.withColumn("_seats", seats)
        .withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_parties", F.count("*").over(group))
        .withColumn("_free", F.greatest(F.col("_seats") - F.col("_parties") / 2, F.lit(0.0)))
        .withColumn("_share", F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(F.lit(0.0)))
        .withColumn("_sure", F.floor(F.col("_share") * F.col("_free") + 0.5))
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    )
    # A party wins at most its share of the seats left to divide, rounded up.
    extra = F.ceil(F.col("_share") * (F.col("_parties") + 1)) + 1
    last = (
        parties.where(F.col(votes) > 0)
        .select(*within, *[c for c in order if c not in within], "_left", "_sure", votes, F.explode(F.sequence(F.lit(0), extra.cast("int"))).alias("_i"))
        .withColumn("_quotient", F.col(votes) / (2 * (F.col("_sure") + F.col("_i")) + 1))
        .withColumn("_rank", F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("_quotient"), *order)))
        .where(F.col("_rank") <= F.col("_left"))
        .groupBy(*order)
        .agg(F.count("*").alias("_won"))
    )
    own = [c for c in parties.columns if not c.startswith("_")]
    p, w = parties.alias("p"), last.alias("w")
    same = F.lit(True)
    for c in order:
        same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}"))
    return p.join(w, same, "left").select(
        *[F.col(f"p.{c}") for c in own],
        (F.col("p._sure") + F.coalesce(F.col("w._won"), F.lit(0))).cast("long").alias("quota"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 128,
    shard_words: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    Returns (doc_id, source, size, source_size, target, taken), one row per row
    of ``docs``. ``size`` counts words, 0 for a NULL or blank text; ``taken``
    counts the words the mix takes of the document, repeats included. Where a
    shard's last block ends inside a document, only that part is taken.
    A NULL source is a source. Equal rows are told apart only by their order,
    which changes nothing but which of the copies is taken.
    """
    sized = stage(
        docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")),
        "document-sizes",
    )
    sources = stage(
        source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats
        ),
        "source-targets",
    )
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = apportion(sources.withColumn("mix", F.lit(0)), "target", seats, ["mix"], ["source"])
    s, d = quotas.alias("s"), sized.alias("d")
    spread = F.ceil(F.col("s.source_size") / shard_words).cast("long")
    placed = d.join(s, F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.*", "s.source_size", "s.target", F.col("s.quota").alias("source_quota"),
        F.pmod(F.xxhash64(F.lit(seed), "d.doc_id"), F.greatest(spread, F.lit(1))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "d.doc_id").alias("draw"),
    )
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")
    )
    shards = apportion(shards, "shard_size", F.col("source_quota"), ["source"], ["source", "shard"])
    laid = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    p = placed.withColumn("end", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0))).alias("p")
    q = shards.alias("q")
    words = F.least(F.col("q.quota") * block_words, F.col("q.shard_size") * max_repeats)
    rounds = F.when(F.col("q.shard_size") > 0, F.floor(words / F.col("q.shard_size"))).otherwise(F.lit(0))
    rest = words - rounds * F.col("q.shard_size")
    part = F.least(F.greatest(rest - (F.col("p.end") - F.col("p.size")), F.lit(0)), F.col("p.size"))
    return p.join(q, F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard"))).select(
        "p.doc_id", "p.source", "p.size", "p.source_size", "p.target",
        (F.col("p.size") * rounds + part).cast("long").alias("taken"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents, one row per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
