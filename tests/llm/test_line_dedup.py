"""Dropped lines match a plain count of line keys."""

from collections import Counter

import pytest

from saleslake.llm import line_dedup
from tests.llm.helpers import doc_frame, sha256

SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts, min_docs):
    split = [(t or "").split("\n") for t in texts]
    key = lambda line: line.strip(SPACES).translate(LOWER)
    seen = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    out = []
    for lines in split:
        kept = [x for x in lines if seen[key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_count_on_stored_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(tuple(r) for r in line_dedup.common_line_report(spark, f"{data_root}/{folder}").collect())
    want = sorted((d.doc_id, *x) for d, x in zip(docs, expected([d.text for d in docs], 10)))
    assert got == want


def test_odd_texts_and_extra_columns(spark):
    texts = [" Menu\t", "menu\nbody", "MENU", None, "", "\n\n", "É\nmenu", "É", "é"] + ["x\n" * 3000 + "menu"]
    docs = doc_frame(spark, texts).withColumnRenamed("lang", "pos").withColumnRenamed("source", "key")
    got = line_dedup.drop_common_lines(docs, min_docs=3, batches=3).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, sha256(r.text or "")) for r in got] == expected(texts, 3)
    assert got[3].text is None and got[0].pos == "en" and got[0].key == "web"


def test_runs_are_merged_by_level(spark):
    runs = line_dedup.LineRuns(spark, min_docs=3, fanout=2)
    for batch in (["a", "b"], ["a"], ["a", "b"], ["b", "a"]):
        runs.add(spark.createDataFrame([(bytearray(k.encode()),) for k in batch], "key binary"))
    assert {level: len(x) for level, x in runs.levels.items() if x} == {2: 1}
    assert {bytes(r.key) for r in runs.frequent().collect()} == {b"a", b"b"}


def test_no_documents(spark):
    assert line_dedup.drop_common_lines(doc_frame(spark, [])).count() == 0
