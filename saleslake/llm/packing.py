"""Pack documents into training sequences that never cross a document.

Every document is cut into pieces whose lengths are powers of two: as many of the
longest as fit, then the binary digits of the rest. Each piece is a sequence of its
own, so nothing is padded and nothing attends to another document. Sequences of equal
length form a bucket and are numbered one after the other, so a batch is a range of ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.common import stage, text_or_empty
from saleslake.llm.hashing import batches_of_texts

PIECES = "doc_id string, start long, length long, ids binary, doc_tokens long, task long, nth long"

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level BPE ``tokenizer`` (its JSON), without added special tokens.

    tiktoken gives the same ids several times faster; texts whose white space overflows its
    regular expression go through the tokenizers library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    rules, alphabet = json.loads(tokenizer), byte_alphabet()
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in rules["model"]["vocab"].items() if token not in special}
    fast, exact = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), Tokenizer.from_str(tokenizer)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``; none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """The pieces of every document: PIECES, one row each.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file; ``end_id`` ends each
    document, also an empty one (a NULL text is empty). ``ids`` holds little-endian 32-bit
    numbers. ``task`` and ``nth`` count the pieces of a length within a task. Rows with equal
    or NULL ids are documents of their own. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids = iter(batch["doc_id"])
            for texts in batches_of_texts(batch["text"]):
                rows = []
                for text in texts:
                    doc_id, start, data = next(doc_ids), 0, np.append(encode(text), end_id).astype("<u4").tobytes()
                    total = len(data) // 4
                    for length in piece_lengths(total, longest):
                        nth = seen[length] = seen.get(length, -1) + 1
                        rows.append((doc_id, start, length, data[4 * start : 4 * (start + length)], total, task, nth))
                        start += length
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    # Ids travel as text: pandas would turn numbers beside a NULL into floats.
    rows = docs.select(F.col("doc_id").cast("string"), text_or_empty().alias("text"))
    return rows.mapInPandas(cut, PIECES).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def number_sequences(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``.

    The longest sequences come first; those of one length have consecutive ids from one
    task to the next. Only one row for each task and length is ordered.
    """
    stored = stage(pieces, "pieces")
    sizes = stored.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.orderBy(F.col("length").desc(), "task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return stored.join(F.broadcast(starts), ["length", "task"]).select(
        *[c for c in stored.columns if c not in ("task", "nth")],
        (F.col("first") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """The sequences of all documents with their token ids (see ``cut_documents``)."""
    return number_sequences(cut_documents(docs, tokenizer, end_id, longest))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of the documents went, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    pieces = cut_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer, end_id=1)
    return number_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
