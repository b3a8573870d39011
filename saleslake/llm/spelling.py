"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Words become rows of padded code-point matrices, one aligned at the start and one at
the end. Two words are a single edit apart if their common prefix and common suffix
together reach the longer length minus one. Only words that share most of their letters
at the ends are in one block; large blocks are compared in pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import stage

#: Letters of Western European languages.
LETTERS = "A-Za-zÀ-ÿ"
#: Cells of a matrix compared at once in a task.
CELLS = 4_000_000
PAIRS = "word string, n long, other string, other_n long"


def letter_runs(text: Column | str, shortest: int) -> Column:
    """Maximal runs of letters in a text, those of at least ``shortest``."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


# --- Blocks -----------------------------------------------------------------------


def _blocks(words: DataFrame, tile: int) -> DataFrame:
    """Words that may be a single edit apart, together: (longer, kind, members), one row for each pair of tiles.

    Let t be a third of the longer length. Common prefix and suffix reach that length minus one, so two
    words share 2t letters at the start (kind 0), or 2t at the end (1), or t at both (2). A
    word is the longer one or one letter shorter. ``side`` tells the tiles of a pair apart.
    """
    length = F.length("word")
    longer = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer")).withColumn("t", F.floor(F.col("longer") / 3).cast("int"))
    parts = [F.expr("substring(word, 1, 2 * t)"), F.expr("right(word, 2 * t)"), F.expr("concat(substring(word, 1, t), right(word, t))")]
    keyed = longer.select("word", "n", "longer", F.posexplode(F.array(*parts)).alias("kind", "part"))
    key = ["longer", "kind", "part"]
    large = keyed.groupBy(key).agg(F.count("*").alias("size")).where(F.col("size") > tile)
    large = large.select(*key, F.ceil(F.col("size") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    met = F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = keyed.join(large, key, "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("met", F.explode(met))
    member = F.struct("word", "n", (F.col("own") > F.col("met")).alias("side"))
    low, high = F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high")
    tiles = placed.groupBy(*key, low, high).agg(F.collect_list(member).alias("members"))
    return tiles.where(F.size("members") > 1).select("longer", "kind", (F.col("low") == F.col("high")).alias("same"), "members")


# --- Comparison -------------------------------------------------------------------


def padded(words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in a row, from the start and from the end; zero beyond it."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    codes = codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes
    ends, at = np.cumsum(lengths), np.arange(lengths.max())
    inside = at < lengths[:, None]
    first, last = (ends - lengths)[:, None] + at, ends[:, None] - 1 - at
    return codes[np.where(inside, first, 0)] * inside, codes[np.where(inside, last, 0)] * inside


def _equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns agree from the first one on."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def near_in_blocks(words: list[str], side: np.ndarray, sizes: np.ndarray, longer: np.ndarray, kind: np.ndarray, same: np.ndarray):
    """Places (a, b) of words a single edit apart, for consecutive blocks of ``sizes`` words.

    A pair is reported in one block only: the one for its longer length and the first
    kind that it fits.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    block = np.repeat(np.arange(len(sizes)), sizes)
    start, end = padded(words, lengths)
    # Each word meets those after it in its block.
    meets = np.cumsum(sizes)[block] - 1 - np.arange(len(words))
    total, low = np.cumsum(meets), 0
    while low < len(words):
        done = total[low - 1] if low else 0
        high = max(int(np.searchsorted(total, done + max(CELLS // start.shape[1], 1), "right")), low + 1)
        a = np.repeat(np.arange(low, high), meets[low:high])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[low:high] - meets[low:high] - done, meets[low:high])
        of = block[a]
        open_ = (np.maximum(lengths[a], lengths[b]) == longer[of]) & (same[of] | (side[a] != side[b]))
        a, b, of = a[open_], b[open_], of[open_]
        shortest = np.minimum(lengths[a], lengths[b])
        prefix = np.minimum(_equal_run(start[a], start[b]), shortest)
        suffix = np.minimum(_equal_run(end[a], end[b]), shortest)
        share = 2 * (longer[of] // 3)
        first = np.where(prefix >= share, 0, np.where(suffix >= share, 1, 2))
        near = (prefix + suffix >= longer[of] - 1) & (first == kind[of])
        yield a[near], b[near]
        low = high


def near_words(words: DataFrame, tile: int = 1000) -> DataFrame:
    """All ordered pairs (word, n, other, other_n) of distinct ``words`` (word, n) a single edit apart."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words of like length share a matrix, so that a long one does not widen all.
            widths = np.ceil(np.log2(batch["longer"].to_numpy())).astype(int)
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                members = rows["members"].flatten()
                word, n = members.field("word"), members.field("n")
                blocks = [rows[c].to_numpy(zero_copy_only=False) for c in ("longer", "kind", "same")]
                sizes = rows["members"].value_lengths().to_numpy()
                for a, b in near_in_blocks(word.to_pylist(), members.field("side").to_numpy(zero_copy_only=False), sizes, *blocks):
                    if len(a):
                        one, two = pa.array(np.append(a, b)), pa.array(np.append(b, a))
                        yield pa.RecordBatch.from_arrays([word.take(one), n.take(one), word.take(two), n.take(two)], ["word", "n", "other", "other_n"])

    return _blocks(words, tile).mapInArrow(compare, PAIRS)


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``words`` (word: one row per occurrence).

    Words have at least ``shortest`` code points and ``least`` occurrences ``n``. ``n_near`` counts
    the words a single edit apart; ``form`` is the most frequent of them (of equals the first by code
    point) if it is ``ratio`` times as frequent, else NULL. ``root`` is the last form that forms
    lead to, or the word itself. NULL words do not count; no words give no rows.
    """
    counts = stage(
        words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words"
    )
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    enough = -F.col("best.rank") >= ratio * F.col("n")
    found = stage(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.other")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # A form is far more frequent than its word, so a chain has few links.
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while not roots.join(forms, "root", "left_semi").isEmpty():
        roots = stage(roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
