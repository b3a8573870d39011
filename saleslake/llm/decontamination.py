"""Find benchmark items in documents, reworded ones included.

Latent semantic retrieval: passages are TF-IDF vectors over hashed words, and a
randomised singular value decomposition projects them to a small latent space.
Windows of every document that lie close to an item there are candidates. The
longest common subsequence of words then decides; a looser match counts only if
the item's answer is there too.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from saleslake.llm.common import SPACES, stage, text_or_empty
from saleslake.llm.hashing import batches_of_texts, mix

#: Words are known by a 16-bit hash, so a document takes two bytes a word.
BUCKETS = 1 << 16
#: An odd number, so that its powers can be divided by.
BASE = 0x9E3779B97F4A7C15
PIECE_WORDS = 20_000
MATCHES = "doc_id long, item_id long, cosine double, common double, answer double"


def _kinds() -> np.ndarray:
    """What each code point is: 0 between words, 1 part of a word, 2 a word of its own."""
    kinds = np.ones(1 << 16, np.uint8)
    kinds[[ord(c) for c in SPACES + ".,;:!?\"'()[]"]] = 0
    # Scripts without spaces between words: South-East Asian ones, kana and Chinese characters.
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF)):
        kinds[first : last + 1] = 2
    return kinds


KINDS = _kinds()
SLICE = 1 << 20


@functools.cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * SLICE, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def _slices(text: str) -> Iterator[str]:
    """A long text in slices that end with a word, unless a word is longer than a slice."""
    while len(text) > SLICE:
        cut = text.rfind(" ", 0, SLICE) + 1 or SLICE
        yield text[:cut]
        text = text[cut:]
    yield text


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashed words of each text, all texts at once.

    A word's hash is the sum of its code points times rising powers of a number. The powers run
    through all texts; each sum is then divided by the power its word begins with.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kind = KINDS[np.minimum(codes, len(KINDS) - 1)]
    begins = (kind == 2) | (kind == 1)
    begins[1:] &= (kind[1:] == 2) | (kind[:-1] != 1)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return [np.zeros(0, "<u2")] * len(texts)
    values = codes * (kind > 0) * _powers(BASE)[: len(codes)]
    hashes = mix(np.add.reduceat(values, starts) * _powers(pow(BASE, -1, 1 << 64))[starts])
    ends = np.cumsum([len(t) + 1 for t in texts])[:-1]
    return np.split((hashes >> np.uint64(48)).astype("<u2"), np.searchsorted(starts, ends))


def word_buckets(texts: list[str]) -> list[np.ndarray]:
    """Hashed words of each text, without case and punctuation."""
    found = []
    for part in batches_of_texts(texts, SLICE // 2):
        part = [t.lower() for t in part]
        if sum(map(len, part)) + len(part) > SLICE:
            found += [np.concatenate([_word_hashes([s])[0] for s in _slices(t)]) for t in part]
        else:
            found += _word_hashes(part)
    return found


@F.pandas_udf(BinaryType())
def packed_words(texts: pd.Series) -> pd.Series:
    return pd.Series([w.tobytes() for w in word_buckets(list(texts))], dtype=object)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u2")


# --- Latent space -----------------------------------------------------------------


def inverse_frequencies(packed: DataFrame) -> np.ndarray:
    """log(documents / documents with the word), for each of the BUCKETS."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for data in batch["words"]:
                total[np.unique(unpack(data))] += 1
                n += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(held, -1), "n": np.append(total[held], n)})

    rows = packed.select("words").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(rows["bucket"], rows["n"]))
    total = counts.pop(-1, 0)
    result = np.full(BUCKETS, np.log(total + 2.0))
    if counts:
        result[list(counts)] = np.log((total + 2.0) / np.array(list(counts.values())))
    return result.astype(np.float32)


def latent_basis(items: DataFrame, weights: np.ndarray, place: np.ndarray, rank: int, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix A, (words, rank).

    Randomised: A'A is applied to a thin random matrix twice. Tasks add up the
    product of their items and Spark sums these by word; the driver only
    handles thin matrices. ``place`` numbers the items' words.
    """
    spark, n = items.sparkSession, int(place.max()) + 1

    def times(thin: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(thin)

        def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((n, rank))
            for batch in batches:
                for data in batch["words"]:
                    own, values = place[unpack(data)], weights[unpack(data)][:, None]
                    latent = (values * shared.value[own]).sum(axis=0) / (values**2).sum()
                    np.add.at(total, own, values * latent)
            held = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"word": held} | {f"c{i}": total[held, i] for i in range(rank)})

        schema = "word long, " + ", ".join(f"c{i} double" for i in range(rank))
        sums = items.select("words").mapInPandas(product, schema).groupBy("word")
        rows = sums.agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(rank)]).toPandas()
        result = np.zeros((n, rank))
        result[rows["word"].to_numpy(dtype=np.int64)] = rows.drop(columns="word").to_numpy()
        return result

    base = np.linalg.qr(times(np.random.default_rng(seed).standard_normal((n, rank))))[0]
    _, turn = np.linalg.eigh(base.T @ times(base))
    return base @ turn[:, ::-1]


# --- Search -----------------------------------------------------------------------


class Words:
    """The words of an item or answer, ready to be looked for in many passages."""

    def __init__(self, words: np.ndarray):
        self.size, self.places, self.known = len(words), {}, np.zeros(BUCKETS, bool)
        self.known[words] = True
        for i, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common(self, passage: np.ndarray, least: float) -> float:
        """Share of the words in the longest common subsequence with ``passage``; 0 if surely below ``least``.

        Takes one machine addition for each word of the passage that occurs here at all.
        """
        shared = passage[self.known[passage]].tolist()
        if len(shared) < least * self.size:
            return 0.0
        full = free = (1 << self.size) - 1
        for word in shared:
            if hit := free & self.places[word]:
                free = ((free + hit) | (free - hit)) & full
        return (self.size - free.bit_count()) / self.size


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 192,
    block_items: int = 256,
    min_cosine: float = 0.35,
    min_common: float = 0.7,
    min_common_with_answer: float = 0.5,
) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer): items found in documents, best match each.

    ``common`` is the share of the item's words in the longest common
    subsequence with the passage, ``answer`` the same for the item's answer:
    its ``answer`` column, if there is one, else its last quarter. A match needs
    ``common`` of ``min_common``, or ``min_common_with_answer`` with nearly all of the
    answer. Word frequencies cover all documents. The benchmark is searched in
    blocks of ``block_items``, each with a latent space of its own, so retrieval
    is as good for a large benchmark as for a small one; each block is searched
    in every window of every document. Items under five words are skipped;
    NULL texts and NULL ids match nothing. Rows with equal ids count as one.
    """
    packed = stage(docs.select("doc_id", packed_words(text_or_empty()).alias("words")), "document-words")
    answer = F.coalesce("answer", F.lit("")) if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select("item_id", packed_words(text_or_empty()).alias("words"), packed_words(answer).alias("answer"))
    place = F.row_number().over(Window.orderBy("item_id", "words")) - 1
    items = stage(
        items.where("item_id is not null and length(words) >= 10").withColumn("block", F.floor(place / block_items)), "item-words"
    )
    # Not squared: a few rare words put into an item must not hide the rest of it.
    weights = inverse_frequencies(packed)
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for block in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        found = found.unionByName(_found_in_block(packed, items.where(F.col("block") == block), weights, rank, min_cosine, min_common, min_common_with_answer))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("common", "cosine", "answer")).alias("m")).select(
        "doc_id", "item_id", "m.cosine", "m.common", "m.answer"
    )


def _found_in_block(
    packed: DataFrame, items: DataFrame, weights: np.ndarray, rank: int, min_cosine: float, min_common: float, min_loose: float
) -> DataFrame:
    rows = items.collect()
    if not rows:
        return packed.sparkSession.createDataFrame([], MATCHES)
    ids, item_words = [r.item_id for r in rows], [unpack(r.words) for r in rows]
    answers = [unpack(r.answer) if r.answer else w[-max(len(w) // 4, 3) :] for r, w in zip(rows, item_words)]
    known = np.unique(np.concatenate(item_words))
    # Words of no item share the last row of the table, which is zero.
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    rank = min(rank, len(known), len(rows))
    table = latent_basis(items, weights, place, rank) * weights[known][:, None]
    vectors = unit_rows(np.array([table[place[w]].sum(axis=0) for w in item_words]))
    # Windows have the power of two next to the item's length.
    sizes = np.array([max(16, 1 << int(np.ceil(np.log2(0.75 * len(w))))) for w in item_words])
    by_window = {int(s): np.flatnonzero(sizes == s) for s in np.unique(sizes)}
    # What each word adds to the product of a window with each item in the latent space.
    scores = {size: (table @ vectors[members].T).astype(np.float32) for size, members in by_window.items()}
    squares = weights.astype(np.float32) ** 2
    item_squares = {}
    for size, members in by_window.items():
        item_squares[size] = np.zeros(BUCKETS, np.float32)
        of_items = np.unique(np.concatenate([item_words[i] for i in members]))
        item_squares[size][of_items] = squares[of_items]
    shared = packed.sparkSession.sparkContext.broadcast(
        (scores, place, squares, item_squares)
    )

    def matches(every: np.ndarray, wanted: list[Words], answered: list[Words]) -> Iterator[tuple]:
        scores, place, squares, item_squares = shared.value
        reach = 2 * max(by_window)
        for at in range(0, len(every), PIECE_WORDS):
            words = every[at : at + PIECE_WORDS + reach]
            norms = np.append(0, np.cumsum(squares[words], dtype=np.float64))
            places = place[words]
            for size, members in by_window.items():
                last = max(len(words) - size, 0)
                starts = np.append(np.arange(0, last, size // 4), last)
                ends = np.minimum(starts + size, len(words))
                norm = norms[ends] - norms[starts]
                # A window's cosine to any item is at most the weight of these items' words in it.
                inside = np.append(0, np.cumsum(item_squares[size][words], dtype=np.float64))
                open_ = np.flatnonzero(inside[ends] - inside[starts] >= min_cosine**2 * norm)
                if not len(open_):
                    continue
                # Only words of items in these windows count.
                cover = np.bincount(starts[open_], minlength=len(words) + 1) - np.bincount(ends[open_], minlength=len(words) + 1)
                own = np.flatnonzero((np.cumsum(cover[:-1]) > 0) & (places >= 0))
                sums = np.zeros((len(own) + 1, len(members)), np.float32)
                np.cumsum(scores[size].take(places[own], axis=0), axis=0, out=sums[1:])
                low, high = np.searchsorted(own, starts[open_]), np.searchsorted(own, ends[open_])
                near = (sums.take(high, axis=0) - sums.take(low, axis=0)) / np.sqrt(norm[open_] + 1e-9).astype(np.float32)[:, None]
                for i, j in np.argwhere(near >= min_cosine):
                    item, start = members[j], starts[open_[i]]
                    reach_back = len(item_words[item]) // 2
                    region = words[max(start - reach_back, 0) : start + size + reach_back]
                    common = wanted[item].common(region, min_loose)
                    if common >= min_loose:
                        said = answered[item].common(region, 0)
                        if common >= min_common or said >= 0.8:
                            yield ids[item], float(near[i, j]), common, said

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, answered = [Words(w) for w in item_words], [Words(w) for w in answers]
        for batch in batches:
            found = [(d, *m) for d, data in zip(batch["doc_id"], batch["words"]) for m in matches(unpack(data), wanted, answered)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "common", "answer"])

    return packed.where("doc_id is not null").mapInPandas(search, MATCHES)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_benchmark_items(
        spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{source_dir}/benchmark.parquet"),
    )
