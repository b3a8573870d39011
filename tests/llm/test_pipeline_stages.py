"""Each stage of the pipeline on odd rows, extra columns and no rows at all."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import doc_frame

#: Names that the operators use themselves.
EXTRA = [
    "language", "accepted", "confidence", "row", "host", "suffix", "p", "n_lines", "n_dropped", "text_key", "keys",
    "id", "node", "label", "words", "item_id", "common", "source_size", "target", "others", "a.b",
]
STAGES = dict(corpus_pipeline.STAGES)
ITEM = "which of the seven rivers named below reaches the northern sea without crossing any border"


def prose(i):
    draw = random.Random(i)
    return " ".join(f"the{draw.randrange(9973)} cat" for _ in range(60))


TEXTS = [prose(i) + "\nshared line" for i in range(12)] + [prose(3) + "\nanother", f"{prose(50)} {ITEM} {prose(51)}", None, "", " \n", "x", prose(70)]
LEAK, BLANK = 13, {14, 15, 16}


@pytest.fixture
def odd(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = doc_frame(spark, TEXTS, sources=["web", None] * 9 + ["web"], langs=["en"] * 17 + [None, "en"])
    # The last document has no id.
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < len(TEXTS) - 1, F.col("doc_id")))
    return docs.select("*", *[F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in EXTRA]), str(tmp_path)


@pytest.mark.parametrize("name", STAGES)
def test_stage(spark, odd, name):
    docs, folder = odd
    kept = STAGES[name](spark, docs, folder)
    added = ["size", "taken"] if name == "mix" else []
    assert kept.columns == docs.columns + added
    rows = kept.collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert all(r[c] == f"{c}{i}" for r, i in zip(rows, ids) for c in EXTRA)
    every = {*range(len(TEXTS) - 1), -1}
    gone = {"language": BLANK, "lines": set(), "near duplicates": {12}, "benchmark": {LEAK}, "mix": BLANK}[name]
    assert len(ids) == len(set(ids))
    if name == "mix":
        assert set(ids) <= every - gone and all(0 < r.taken <= 2 * r.size for r in rows)
    else:
        assert set(ids) == every - gone
    if name == "lines":
        texts = dict(zip(ids, (r.text for r in rows)))
        assert texts[0] == prose(0) and texts[12] == TEXTS[12] and texts[14] is None
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_mix_replaces_its_own_columns(spark, odd):
    docs, folder = odd
    again = corpus_pipeline.mix(spark, docs.select("doc_id", "text", F.lit("old").alias("size"), "source", F.lit("old").alias("taken")), folder)
    assert again.columns == ["doc_id", "text", "source", "size", "taken"]
    assert all(r.size > 0 for r in again.collect())
