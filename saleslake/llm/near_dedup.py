"""Group near-duplicate documents by weighted Jaccard similarity of word shingles.

Signatures follow BagMinHash. Every shingle has Poisson processes of points in
time, one for each interval of weight 1, 1, 2, 4, 8 ...; a point has a register
and a position within the interval, and a document sees it if the shingle's
count lies above that position. Each register keeps its earliest point. Two
documents agree in a register with probability equal to their weighted Jaccard
similarity. Only the first few points of all shingles are ever generated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import digest, stage, text_or_empty
from saleslake.llm.components import components
from saleslake.llm.hashing import batches_of_texts, mix, shingle_hashes, shingles_of_texts, unit

#: Shingle frequencies are kept for this many ranges of hashes.
RANGES = 1 << 18
RANGE_SHIFT = np.uint64(46)


def bag_signatures(shingles: np.ndarray, owners: np.ndarray, n: int, registers: int) -> np.ndarray:
    """Earliest point of each register for ``n`` multisets of shingle hashes.

    ``owners`` gives the multiset of each hash. Rows of empty multisets are zero.
    """
    _, index, counts = np.unique(mix(shingles + mix(owners.astype(np.uint64))), return_index=True, return_counts=True)
    keys, owner = shingles[index], owners[index]
    # Interval 0 is [0, 1), interval i is [2^(i-1), 2^i): all that begin below the count.
    parts = [(keys, owner, counts, np.zeros(len(keys)), np.ones(len(keys)))]
    low = 1
    while (more := counts > low).any():
        level = np.full(more.sum(), float(low))
        parts.append((mix(keys[more] ^ np.uint64(low)), owner[more], counts[more], level, level))
        low *= 2
    points = [np.concatenate(column) for column in zip(*parts)]
    sizes = np.bincount(owners, minlength=n)
    horizon = registers * (np.log(registers) + 3) / np.maximum(sizes, 1)
    result = np.zeros((n, registers))
    unfilled = sizes > 0
    while unfilled.any():
        first = np.full(n * registers, np.inf)
        seed, who, weight, start, rate = (x[unfilled[points[1]]] for x in points)
        at = np.zeros(len(seed))
        while len(seed):
            seed = mix(seed)
            at = at - np.log(unit(seed)) / rate
            live = at < horizon[who]
            seed, who, weight, start, rate, at = (x[live] for x in (seed, who, weight, start, rate, at))
            place = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            seen = start + rate * unit(mix(place)) < weight
            np.minimum.at(first, (who * registers + (place % np.uint64(registers)).astype(np.int64))[seen], at[seen])
        first = first.reshape(n, registers)
        filled = unfilled & np.isfinite(first).all(axis=1)
        result[filled] = first[filled]
        unfilled &= ~filled
        horizon = horizon * 2
    return result.view(np.uint64)


def band_keys(texts: list[str], bands: int, rows: int) -> tuple[list[np.ndarray | None], list[int]]:
    """The bucket of each text in every band, None for blank texts; and its number of shingles."""
    found, totals = [], []
    for part in batches_of_texts(texts):
        shingles, owners = shingles_of_texts(part)
        signature = bag_signatures(shingles, owners, len(part), bands * rows).reshape(len(part), bands, rows)
        key = np.tile(np.arange(bands, dtype=np.uint64), (len(part), 1))
        for i in range(rows):
            key = mix(key ^ signature[:, :, i])
        sizes = np.bincount(owners, minlength=len(part))
        found += [k if n else None for k, n in zip(key.view(np.int64), sizes)]
        totals += sizes.tolist()
    return found, totals


def bag_similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' five-word shingles."""
    x, y = (np.unique(shingle_hashes(t), return_counts=True) for t in (a, b))
    _, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    shared = np.minimum(x[1][i], y[1][j]).sum()
    total = x[1].sum() + y[1].sum() - shared
    return float(shared / total) if total else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those stored ``pairs`` (a, b) whose texts reach the threshold. Only texts in a pair are moved."""

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([bag_similarity(x, y) for x, y in zip(a, b)], dtype="float64")

    one, two = (
        texts.toDF(side, f"text_{side}").join(pairs.select(side).distinct(), side, "left_semi") for side in "ab"
    )
    return pairs.join(one, "a").join(two, "b").where(similarity("text_a", "text_b") >= threshold).select("a", "b")


def bag_elements(text: str) -> np.ndarray:
    """One hash for each occurrence of a shingle: two multisets share as many as these sets do."""
    kinds, counts = np.unique(shingle_hashes(text), return_counts=True)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(kinds, counts) ^ mix(copy.astype(np.uint64)))


def element_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of all elements fall into each of a fixed number of hash ranges."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RANGES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                places, n = np.unique(bag_elements(text) >> RANGE_SHIFT, return_counts=True)
                total[places] += n
        held = np.flatnonzero(total)
        yield pd.DataFrame({"place": held, "n": total[held]})

    rows = texts.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(RANGES, np.int64)
    result[rows["place"].to_numpy(dtype=np.int64)] = rows["n"]
    return result


def likely_among(docs: DataFrame, node: Column, nodes: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``docs`` without most of those whose ``node`` is not in ``nodes``; none in it is lost.

    The nodes leave bits in a map of fixed size (8 MB at most), which goes to every task. So
    texts that no pair needs are not shuffled, however many nodes there are.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    seen = nodes.select(place(F.col("node")).alias("place"))
    marks = seen.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place(node))
    byte = F.conv(F.hex(F.substring(marks["marks"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(marks), (F.bitmap_bucket_number(place(node)) == marks["bucket"]) & marked, "left_semi")


def similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, label, text) with different labels that may reach the threshold.

    Prefix filter: with all elements in one order, rare ones first, two texts
    that reach the threshold share an element near the start of both. None is
    missed, whatever the order; the rare ones first keep chance meetings few.
    Of two texts the smaller one needs the shorter start, and their first shared
    element must leave room for enough others. Then the whole starts of a pair are
    compared: what they do not share, the rest of the text has to make up for.
    """
    common = texts.sparkSession.sparkContext.broadcast(element_frequencies(texts))
    both = threshold / (1 + threshold)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, sizes = [], []
            for text in batch["text"]:
                own = bag_elements(text)
                n = len(own)
                own = own[np.lexsort((own, common.value[own >> RANGE_SHIFT]))][: n - int(np.ceil(threshold * n - 1e-6)) + 1]
                parts.append(own.view(np.int64))
                sizes.append(n)
            yield pd.DataFrame({"node": batch["node"], "label": batch["label"], "size": sizes, "start": parts})

    found = stage(texts.mapInPandas(starts, "node long, label long, size long, start array<long>"), "rare-shingles")
    elements = found.select("node", "label", "size", F.posexplode("start").alias("at", "element")).withColumn("rest", F.col("size") - F.col("at"))
    x, y = (elements.select("element", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "size", "rest")]) for side in "xy")
    needed = both * (F.col("size_x") + F.col("size_y")) - 1e-6
    pairs = (
        x.where(F.col("rest_x") >= 2 * both * F.col("size_x") - 1e-6)
        .join(
            y,
            (x["element"] == y["element"]) & (F.col("label_x") != F.col("label_y"))
            & (F.struct("size_x", "node_x") < F.struct("size_y", "node_y"))
            & (F.least("rest_x", "rest_y") >= needed) & (F.col("size_x") >= needed),
        )
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()
    )
    one, two = (found.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("start").alias(f"start_{side}")) for side in "ab")
    # Of two starts, all shared elements of the one that ends first are in the other, too.
    shared = F.size(F.array_intersect("start_a", "start_b"))
    rest = F.greatest(F.col("size_a") - F.size("start_a"), F.col("size_b") - F.size("start_b"))
    enough = shared + rest >= both * (F.col("size_a") + F.col("size_b")) - 1e-6
    return stage(pairs, "rare-pairs").join(one, "a").join(two, "b").where(enough).select("a", "b")


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, bands: int = 24, rows: int = 5, small: int = 64
) -> DataFrame:
    """(doc_id, group_id): one row per row of ``docs``; a group is named by its least id.

    Documents are linked if their similarity reaches ``threshold``; groups are
    the connected components. Equal texts are compared once. At similarity 0.8,
    a pair shares no band with probability (1 - 0.8 ** rows) ** bands < 0.01 %.
    First every document is checked against the most central member of its
    buckets. Where a bucket of over ``small`` members still spans several groups,
    each member is checked against the most central documents of two of them;
    this only joins large groups early. The members of all buckets that span
    several groups are then compared across groups by their rare shingles,
    which finds every pair left. Blank texts stay alone. Rows that share
    an id are one document; NULL ids are replaced by a hash of the text.
    """
    text = text_or_empty()
    node = F.coalesce("doc_id", F.xxhash64(text))

    @F.pandas_udf("keys array<long>, size long")
    def signature(texts: pd.Series) -> pd.DataFrame:
        keys, sizes = band_keys(list(texts), bands, rows)
        return pd.DataFrame({"keys": pd.Series(keys, dtype=object), "size": sizes})

    signed = docs.select("doc_id", node.alias("id"), digest(text).alias("text_key"), signature(text).alias("s"))
    signed = stage(signed.select("doc_id", "id", "text_key", "s.keys", "s.size"), "signatures")
    distinct = signed.where("keys is not null").groupBy("text_key").agg(
        F.min("id").alias("node"), F.first("keys").alias("keys"), F.first("size").alias("size")
    )
    buckets = stage(distinct.select("node", F.explode("keys").alias("key")), "buckets")
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = buckets.join(sizes, "key")
    # Copies of one original keep most of its buckets, so the original sits in the fullest ones.
    central = met.groupBy("node").agg(F.sum("n").alias("centrality"))
    shared = stage(met.join(central, "node").join(distinct.select("node", "size"), "node"), "shared-buckets")
    reps = shared.groupBy("key").agg(F.min(F.struct(-F.col("centrality"), "node", "size")).alias("r")).select(
        "key", F.col("r.node").alias("rep"), F.col("r.size").alias("rep_size")
    )
    # Texts of too different lengths cannot reach the threshold.
    alike = F.least("size", "rep_size") >= threshold * F.greatest("size", "rep_size") - 1e-6

    involved = shared.select("node").distinct()
    texts = stage(
        likely_among(docs, node, involved).select(node.alias("node"), text.alias("text")).join(involved, "node", "left_semi").dropDuplicates(["node"]), "texts"
    )
    pair = [F.least("node", "rep").alias("a"), F.greatest("node", "rep").alias("b")]
    star = stage(shared.join(reps, "key").where("node <> rep").where(alike).select(*pair).distinct(), "star-pairs")
    links = stage(_verified(star, texts, threshold), "near-links")
    labels = stage(components(links), "groups")

    labelled = shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("l1"), F.max("label").alias("l2")).where("l1 <> l2").select("key")
    open_ = stage(labelled.join(mixed, "key"), "open-buckets")
    most = F.struct(-F.col("centrality"), "node", "label", "size")
    chosen = ["key", F.col("r.node").alias("rep"), F.col("r.label").alias("rep_label"), F.col("r.size").alias("rep_size")]
    first = open_.where(F.col("n") > small).groupBy("key").agg(F.min(most).alias("r"))
    first = first.select(*chosen)
    second = open_.join(first, "key").where("label <> rep_label").groupBy("key").agg(F.min(most).alias("r"))
    second = second.select(*chosen)
    across = stage(
        open_.join(first.unionByName(second), "key").where("label <> rep_label").where(alike)
        .select(*pair).distinct().join(star, ["a", "b"], "left_anti"),
        "pairs-across",
    )
    more = stage(_verified(across, texts, threshold), "near-links")
    labels = stage(components(labels.toDF("a", "b").unionByName(more)), "groups")
    members = open_.select("key", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = members.groupBy("key").agg(F.min("label").alias("l1"), F.max("label").alias("l2")).where("l1 <> l2").select("key")
    left = stage(members.join(apart, "key").select("node", "label").distinct().join(texts, "node"), "texts-apart")
    rest = stage(_verified(stage(similar_pairs(left, threshold), "open-pairs"), texts, threshold), "near-links")
    copies = signed.join(distinct.select("text_key", "node"), "text_key", "left").select(
        F.col("id").alias("a"), F.coalesce("node", "id").alias("b")
    )
    # Within a group, copies link to the text's first document, so they form stars.
    final = components(labels.toDF("a", "b").unionByName(rest).unionByName(copies))
    return signed.select("doc_id", "id").join(final, F.col("id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("label", "id").alias("group_id")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
