"""Targets, block quotas and taken words against step-by-step versions."""

import pytest

from pyspark.sql import functions as F

from saleslake.llm import mixing
from tests.llm.helpers import doc_frame, words_of


def targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share by weight; cut what is above its cap and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, open_ = {}, set(names)
    total = share * sum(sizes.values())
    while open_:
        level = (total - sum(fixed.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not over:
            return fixed | {s: level * weight[s] for s in open_}
        fixed |= {s: repeats * sizes[s] for s in over}
        open_ -= over
    return fixed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert sorted(r.size for r in rows) == sorted(len(words_of(d.text)) for d in docs.select("text").collect())
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        assert 0 <= r.taken <= 2 * r.size
    want = targets(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 128
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))


def test_quotas_are_those_of_the_highest_quotients(spark):
    votes = {f"p{i}": float((i * 37) % 23 + (i == 4) * 400) for i in range(12)}
    for seats in (0, 1, 3, 7, 50, 1001):
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            best = max(votes, key=lambda p: (votes[p] / (2 * won[p] + 1), [-ord(c) for c in p]))
            won[best] += 1
        rows = spark.createDataFrame([(0, p, v) for p, v in votes.items()], "g int, party string, votes double")
        got = mixing.apportion(rows, "votes", F.lit(seats), ["g"], ["party"]).collect()
        assert sum(r.quota for r in got) == seats
        assert sorted(votes[r.party] / (2 * r.quota + 1) for r in got) == pytest.approx(
            sorted(votes[p] / (2 * won[p] + 1) for p in votes)
        )


def test_many_shards_blank_texts_and_no_documents(spark):
    texts = [None, "", " \n"] + ["a b c " * (i % 40) for i in range(600)]
    docs = doc_frame(spark, texts, sources=[None, "a", "empty"] + ["ab"[i % 3 == 0] for i in range(600)])
    rows = mixing.mix_sources(docs, shard_words=500, block_words=16).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.02 * own[0].target + 64
    assert mixing.mix_sources(doc_frame(spark, [])).count() == 0
    assert all(r.taken == 0 for r in mixing.mix_sources(doc_frame(spark, [None, ""])).collect())
