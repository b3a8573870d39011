"""Language, near duplicates, benchmark leaks, token files and the whole pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import decontamination, language_id, near_dedup, token_counts
from saleslake.llm.components import components
from saleslake.llm.hashing import shingles_of_texts
from tests.llm.helpers import doc_frame, words_of


def prose(seed, n=120):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit_languages(docs.where("doc_id % 2 = 0"))
    nothing = F.lit(None).cast("string")
    rows = language_id.identify_languages(docs.where("doc_id % 2 = 1"), model, nothing, nothing, nothing, ["lang"]).collect()
    assert sum(r.lang == r.language for r in rows) >= 0.98 * len(rows)


def test_rare_languages_are_fitted(spark):
    common = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"),
        F.concat(F.when(F.col("id") % 2 == 0, "the cat and the dog ").otherwise("der Hund und die Katze "), "id").alias("text"),
    )
    rare = spark.createDataFrame([("fi", f"kissa ja koira {i}") for i in range(4)], "lang string, text string")
    model = language_id.fit_languages(common.unionByName(rare))
    assert model.languages == ["de", "en", "fi"]
    assert max(zip(model.likelihoods("koira ja kissa"), model.languages))[1] == "fi"


def test_other_evidence_decides_where_the_text_does_not(spark):
    texts = ["the cat and the dog"] * 30 + ["der Hund und die Katze"] * 30 + ["x", "x", None, " ", "x"]
    langs = ["en"] * 30 + ["de"] * 30 + ["de", None, "de", "en", "xx"]
    docs = doc_frame(spark, texts, sources=["a"] * 30 + ["b"] * 30 + [None, "b", "a", "a", "a"], langs=langs)
    nothing = F.lit(None).cast("string")
    model = language_id.fit_languages(docs)
    rows = language_id.identify_languages(docs, model, F.col("lang"), F.col("source"), nothing, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.language for r in rows[:60]] == langs[:60]
    assert [r.language for r in rows[60:]] == ["de", "de", None, None, "en"]
    assert [r.accepted for r in rows[62:64]] == [False, False]
    empty = doc_frame(spark, [])
    none = language_id.identify_languages(empty, language_id.fit_languages(empty), nothing, nothing, nothing, ["doc_id"])
    assert none.count() == 0


def test_register_agreement_is_weighted_similarity():
    a = prose(1, 400) * 2 + ["again"] * 200
    b = a[:300] + prose(2, 60) + a[360:] + ["again"] * 60
    texts = [" ".join(a), " ".join(b)]
    one, two = near_dedup.bag_signatures(*shingles_of_texts(texts), 2, 20_000)
    assert (one == two).mean() == pytest.approx(near_dedup.bag_similarity(*texts), abs=0.02)


def test_groups_are_those_of_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    bags, holders, group = {}, {}, {d.doc_id: d.doc_id for d in docs}
    for d in docs:
        words = words_of(d.text)
        bags[d.doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))
        for shingle in bags[d.doc_id]:
            holders.setdefault(shingle, []).append(d.doc_id)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in {(a, b) for own in holders.values() for a in own for b in own if a < b}:
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            a, b = sorted((top(a), top(b)))
            group[b] = a
    rows = near_dedup.near_duplicate_groups(spark, f"{data_root}/sf0.01").collect()
    assert {r.doc_id: r.group_id for r in rows} == {i: top(i) for i in group}
    assert len(set(map(top, group))) < len(group)


def test_near_duplicate_groups(spark):
    texts = []
    for group in range(6):
        base = prose(group)
        for copy in range(4 + 90 * (group == 0)):
            texts.append(" ".join(base[:copy % 100] + ["edited"] + base[copy % 100 + 1 :]))
    alone = len(texts)
    texts += [None, "", " ", "short", "short", "short text", " ".join(prose(99))]
    rows = near_dedup.group_near_duplicates(doc_frame(spark, texts)).orderBy("doc_id").collect()
    sizes = [94] + [4] * 5
    want = [start for start, n in zip(np.cumsum([0] + sizes), sizes) for _ in range(n)]
    assert [r.group_id for r in rows[:alone]] == want
    assert [r.group_id - alone for r in rows[alone:]] == [0, 1, 2, 3, 3, 5, 6]
    assert near_dedup.group_near_duplicates(doc_frame(spark, [])).count() == 0


def test_near_pairs_within_a_large_family_of_pages(spark):
    template, texts = prose(50, 304), []
    for pair in range(450):
        shared = prose(2000 + pair, 16)
        texts += [" ".join(template + shared + prose(4000 + 2 * pair + k, 34)) for k in range(2)]
    assert near_dedup.bag_similarity(texts[0], texts[1]) > 0.8 > 0.76 > near_dedup.bag_similarity(texts[0], texts[2])
    rows = near_dedup.group_near_duplicates(doc_frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_benchmark_items_are_found_reworded(spark):
    items = [prose(1000 + i, 30) for i in range(20)]
    texts = [" ".join(prose(i)) for i in range(40)]
    for i in range(20):
        words = [w for k, w in enumerate(items[i]) if k % 6 or i % 2]  # every other item loses each sixth word
        texts[i] = " ".join(prose(i)[:50] + words + prose(i)[50:]).upper()
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, "a b")], "item_id long, text string")
    docs = doc_frame(spark, texts + [None, "", "x"])
    got = decontamination.find_benchmark_items(docs, benchmark, block_items=8).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_items_reworded_with_rare_words_are_found(spark):
    common = lambda seed, n: [f"c{x}" for x in np.random.default_rng(seed).integers(0, 300, n)]
    items = [common(1000 + i, 30) for i in range(20)]
    texts = [common(i, 120) for i in range(40)]
    for i, item in enumerate(items):
        texts[i][50:50] = [f"rare{i}x{k}" if k % 5 == 2 else w for k, w in enumerate(item)]
    codes = [decontamination.word_buckets([" ".join(w) for w in ws]) for ws in (texts, items)]
    want = {(d, i) for d, b in enumerate(codes[0]) for i, a in enumerate(codes[1]) if decontamination.Words(a).common(b, 0) >= 0.7}
    assert {(i, i) for i in range(20)} <= want
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.find_benchmark_items(doc_frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_common_subsequence():
    for seed in range(30):
        a, b = (np.random.default_rng(seed + k).integers(0, 6, 20 + k) for k in (0, 90))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.Words(a).common(b, 0) * len(a) == pytest.approx(table[-1, -1])


def test_token_files(spark, tmp_path):
    rng, want = np.random.default_rng(3), []
    for number, last in enumerate(([], [5, 6])):
        docs = [rng.integers(3, 999, n).tolist() for n in (0, 1, 50, 0, 3, 200, 7)]
        data = [t for d in docs for t in [*d, 2]] + last
        np.array(data, "<u2").tofile(tmp_path / f"part{number}")
        want += [len(d) for d in docs] + [len(last)] * bool(last)
    (tmp_path / "none").touch()
    for block in (1, 7, 64, 10_000):
        rows = token_counts.count_document_tokens(spark, str(tmp_path), 2, block).orderBy("file", "position").collect()
        assert [r.n_tokens for r in rows] == want
        assert [r.ended for r in rows] == [True] * 14 + [False]


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    rows = mixed.collect()
    assert 0.5 * docs.count() < len(rows) and max(Counter(r.doc_id for r in rows).values()) == 1
    assert all(0 < r.taken <= 2 * r.size for r in rows)
