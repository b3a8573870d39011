"""Cut byte strings that occur more than once, within or across documents.

Every start of a 200-byte string has an anchor: the 32-byte piece inside it with
the least hash. Equal strings have equal anchors at equal places, so documents
only need to meet by anchor. Starts with one anchor form a run, about 85 bytes
apart; runs whose whole surroundings are equal repeat as a whole and are settled
by counting hashes. Only the others, at the edges of repeats, are compared as
bytes: their suffixes are sorted, and a scan of the common prefixes walks the tree
of suffix intervals and gives every maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import stage, text_or_empty
from saleslake.llm.hashing import mix

ANCHOR = 32
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
#: Stands for the byte on the left where there is none, or where several differ.
OPEN = -1
RUNS = "key long, start int, n_starts int, place int, anchor long, around long"


class Rolling:
    """Hashes of any stretch of a byte string from running sums, modulo 2^64."""

    letters = mix(np.arange(256, dtype=np.uint64))
    base, inverse = (np.uint64(x) for x in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)))

    def __init__(self, size: int):
        ones = np.ones(size, np.uint64)
        self.powers, self.inverses = (np.multiply.accumulate(np.concatenate([ones[:1], ones[1:] * x])) for x in (self.base, self.inverse))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.powers[: len(data)])])

    def between(self, sums: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix((sums[high] - sums[low]) * self.inverses[low])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(text: bytes, length: int, rolling: Rolling) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, n_starts, place, anchor, around) of all runs, in bounded pieces."""
    for at in range(0, len(text) - length + 1, PIECE):
        data = np.frombuffer(text[at : at + PIECE + length - 1], dtype=np.uint8)
        sums, grams = rolling.sums(data), np.arange(len(data) - ANCHOR + 1)
        hashes = rolling.between(sums, grams, grams + ANCHOR)
        least = sliding_least((hashes & ~PLACE) | grams.astype(np.uint64), length - ANCHOR + 1) & PLACE
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        n = np.diff(np.append(first, len(least)))
        spot = least[first].astype(np.int64)
        around = rolling.between(sums, first, first + n + length - 1) ^ mix((n * 1000 + spot - first).astype(np.uint64))
        yield first + at, n, spot - first, hashes[spot].view(np.int64), around.view(np.int64)


def prefix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Number every suffix so that equal first ``length`` bytes get equal numbers.

    Doubles the known prefix, from 8 bytes on, by numbering pairs of numbers.
    """
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    paired = np.zeros(len(data), np.uint64)
    for i in range(8):
        paired = (paired << np.uint64(8)) | padded[i : i + len(data)]
    rank, known = pd.factorize(paired)[0].astype(np.int64), 8
    while known < length:
        step = min(known, length - known)
        paired = rank.copy()
        paired[:-step] = rank[:-step] * (rank.max() + 1) + rank[step:]
        rank = pd.factorize(paired)[0].astype(np.int64)
        known += step
    return rank


def branching_suffixes(data: np.ndarray, starts: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Places in ``starts`` whose first ``length`` bytes recur after different left bytes.

    Where all suffixes of a class have the same byte on their left, so have all
    intervals below it, and none of those is a maximal repeat.
    """
    own = prefix_classes(data, length)[starts]
    twice = np.flatnonzero(np.bincount(own)[own] > 1)
    twice = twice[np.argsort(own[twice], kind="stable")]
    if not len(twice):
        return twice
    first = np.flatnonzero(np.append(True, np.diff(own[twice]) != 0))
    low, high = (f.reduceat(left[twice], first) for f in (np.minimum, np.maximum))
    return twice[np.repeat((low != high) | (low == OPEN), np.diff(np.append(first, len(twice))))]


def common_prefixes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it; 0 for the first."""
    shared, width = np.zeros(len(starts), np.int64), int(sizes.max(initial=0))
    views = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    for at in range(1, len(starts), 1 << 15):
        here = slice(at, at + (1 << 15))
        before = slice(at - 1, min(at - 1 + (1 << 15), len(starts) - 1))
        differ = views[starts[here]] != views[starts[before]]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        shared[here] = np.minimum(same, np.minimum(sizes[here], sizes[before]))
    return shared


def maximal_intervals(shared: list[int], left: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """(common, first, end) of each maximal repeat, from one scan with a stack.

    The intervals of suffixes with a common prefix form a tree; the stack holds
    the open ones, each with the byte on the left of all its suffixes, or OPEN
    once these differ. An interval closes where the common prefix gets shorter.
    It cannot be extended to the right; if its left bytes differ, not to the
    left either.
    """
    held: list[list[int]] = []
    for i, depth in enumerate([*shared[1:], 0]):
        first, seen = i, left[i]
        while held and held[-1][0] > depth:
            common, first, before = held.pop()
            seen = before if before == seen else OPEN
            if seen == OPEN:
                yield common, first, i + 1
        if held and held[-1][0] == depth:
            held[-1][2] = seen if held[-1][2] == seen else OPEN
        elif depth >= length:
            held.append([depth, first, seen])


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(common, owners, offsets): each maximal repeat of ``length`` bytes or more, with all places.

    A repeat is maximal if its occurrences agree neither on the byte before nor
    on the one after. The suffixes are sorted, and their common prefixes scanned.
    """
    joined = b"".join(texts)
    data, sizes = np.frombuffer(joined, dtype=np.uint8), np.array([len(t) for t in texts])
    n, begins = np.maximum(sizes - length + 1, 0), np.cumsum(sizes) - sizes
    if not n.sum():
        return
    owner = np.repeat(np.arange(len(texts)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = begins[owner] + offset
    left = np.where(offset > 0, data[starts - 1].astype(np.int64), OPEN)
    chosen = branching_suffixes(data, starts, left, length)
    suffixes = [joined[a:b] for a, b in zip(starts[chosen].tolist(), (begins + sizes)[owner[chosen]].tolist())]
    chosen = chosen[sorted(range(len(chosen)), key=suffixes.__getitem__)]
    shared = common_prefixes(data, starts[chosen], sizes[owner[chosen]] - offset[chosen])
    if len(chosen):
        for common, first, end in maximal_intervals(shared.tolist(), left[chosen].tolist(), length):
            yield common, owner[chosen[first:end]], offset[chosen[first:end]]


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(key, spans): for texts with repeats, the (low, high) byte ranges to remove.

    ``key`` is the text's xxhash64. Each row of ``docs`` is a document of its own,
    so equal texts of ``length`` bytes or more repeat as a whole.
    """
    text, key = text_or_empty(), F.xxhash64(text_or_empty())

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = Rolling(PIECE + length)
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 500 + 1):
                found = [
                    pd.DataFrame(dict(zip(("start", "n_starts", "place", "anchor", "around"), run))).assign(key=k)
                    for k, t in batch.iloc[part].itertuples(index=False)
                    for run in anchored_runs(bytes(t), length, rolling)
                ]
                if found:
                    yield pd.concat(found)[["key", "start", "n_starts", "place", "anchor", "around"]]

    texts = docs.select(key.alias("key"), text.cast("binary").alias("text"))
    runs = stage(texts.where(F.length("text") >= length).mapInPandas(runs_of, RUNS), "anchored-runs")
    met = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("open")).where("n > 1")
    # Joined from storage, so that adaptive execution can split the runs of a frequent anchor.
    met = stage(met.select("anchor", "open"), "met-anchors")
    shared = stage(runs.join(met, "anchor"), "shared-runs")
    whole = shared.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.max("n_starts").alias("n_starts"), F.max("open").alias("open"),
        F.min(F.struct("key", "start", "n_starts")).alias("one"),
    )
    whole = stage(whole, "run-kinds")
    settled = whole.where("n > 1").select("anchor", "around", F.lit(0).alias("low"), (F.col("n_starts") - 1).alias("high"))

    one = whole.where("open").select("anchor", "around", "one.*", (F.col("n") == 1).alias("asks"))
    sources = texts.join(one.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    edges = one.join(sources, "key").select(
        "anchor", "around", "asks", F.substring("text", F.col("start") + 1, F.col("n_starts") + length - 1).alias("bytes")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            low, high = np.full(len(rows), length), np.full(len(rows), -1)
            for common, owners, offsets in maximal_repeats(rows["bytes"].tolist(), length):
                np.minimum.at(low, owners, offsets)
                np.maximum.at(high, owners, offsets + common - length)
            return rows[["anchor", "around"]].assign(low=low, high=high)[rows["asks"].to_numpy() & (high >= 0)]

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            last = held["anchor"] == held["anchor"].iloc[-1] if len(held) else None
            if len(held) and not last.all():  # rows of the last anchor may go on in the next batch
                yield settle(held[~last])
                held = held[last]
        if held is not None and len(held):
            yield settle(held)

    compared = edges.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        compare, "anchor long, around long, low int, high int"
    )
    verdicts = stage(settled.unionByName(compared), "repeats")
    return (
        shared.join(verdicts, ["anchor", "around"])
        .groupBy("key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length).alias("high"))).alias("spans"))
    )


def cut_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed stretches and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return summarise_cuts(docs, find_repeats(docs))


def summarise_cuts(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, lows, highs):
            data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
            if low is None or not len(low):
                rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            edge = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            n = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), n, hashlib.sha256(data[~gone]).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.select("doc_id", text_or_empty().alias("text"), F.xxhash64(text_or_empty()).alias("key")).join(repeats, "key", "left")
    return joined.select("doc_id", cut("text", F.col("spans.low"), F.col("spans.high")).alias("c")).select("doc_id", "c.*")
