"""Removed bytes match a plain table of all strings of the given length."""

from collections import Counter

import numpy as np

from saleslake.llm import repeated_text
from tests.llm.helpers import doc_frame, sha256


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), sha256(kept)))
    return out


def test_maximal_repeats_of_short_texts():
    rng = np.random.default_rng(3)
    for _ in range(60):
        texts = [bytes(rng.choice([0, 97, 98], rng.integers(0, 30)).astype(np.uint8)) for _ in range(5)]
        places = {}
        for owner, text in enumerate(texts):
            for low in range(len(text)):
                for high in range(low + 9, len(text) + 1):
                    places.setdefault(text[low:high], []).append((owner, low))
        expected = {}
        for string, found in places.items():
            before = {texts[o][i - 1] if i else (o, i) for o, i in found}
            after = {texts[o][i + len(string)] if i + len(string) < len(texts[o]) else (o, i) for o, i in found}
            if len(before) > 1 and len(after) > 1:
                expected[string] = sorted(found)
        got = [(texts[o[0]][at[0] : at[0] + n], sorted(zip(o, at))) for n, o, at in repeated_text.maximal_repeats(texts, 9)]
        assert len(got) == len(expected) and dict(got) == expected


def test_matches_all_strings(spark):
    rng = np.random.default_rng(7)
    new = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    shared, long = new(230), new(900)
    texts = [new(50) + shared + new(80), shared, new(300) + shared[10:215] + "x", shared[:199], None, "", "a" * 450, new(199)]
    texts += [long[:400] + "!" + long[400:], long, long[:300] + "?" + long[301:], long, "ab" * 300 + shared * 2]
    texts += [long[i : i + 260] + new(60) for i in range(0, 600, 37)]
    docs = doc_frame(spark, texts)
    got = repeated_text.summarise_cuts(docs, repeated_text.find_repeats(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected(texts, 200)
    none = doc_frame(spark, [])
    assert repeated_text.summarise_cuts(none, repeated_text.find_repeats(none)).count() == 0


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    got = repeated_text.cut_repeats(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(t.doc_id, *x) for t, x in zip(texts, expected([t.text for t in texts], 200))]
