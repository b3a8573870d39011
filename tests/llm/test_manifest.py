"""Manifests against a step-by-step tree; changed rows miss the root."""

import pytest
from pyspark.sql import functions as F

from saleslake.llm.manifest import build_manifest, folded_root, proof_digest, row_digest
from tests.llm.helpers import doc_frame, sha256

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def tree(nodes, width):
    """The last node, and for each leaf the siblings of every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for i in range(0, len(nodes), width):
            run = nodes[i : i + width]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    paths[leaf].append("".join(run[:j] + run[j + 1 :]))
            above.append(sha256("".join(run)))
            held.append(sum(members[i : i + width], []))
        nodes, members = above, held
    return nodes[0], paths


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("width", [2, 8])
def test_every_row_leads_to_the_root(spark, width):
    texts = [None, "", "é" * 3] + [f"text {i}" for i in range(77)]
    langs = [None, None, "solo"] + ["de" if i % 9 == 0 else "en" for i in range(77)]
    docs = doc_frame(spark, texts, langs=langs).repartition(5)
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in FIELDS]).alias("leaf"), F.lit(1).alias("root"))
    got = build_manifest(leaves, "lang", ["doc_id"], width=width)
    got = got.withColumns({"proof": proof_digest(), "folded": folded_root("leaf"), "other": folded_root(F.sha2(F.lit("x"), 256))})
    got = {r.doc_id: r for r in got.collect()}
    groups = {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: tree([sha256("".join(written(r[c]) for c in FIELDS)) for r in groups[g]], width) for g in names}
    root, above = tree([trees[g][0] for g in names], width)
    assert len(got) == len(texts)
    for g, tops in zip(names, above):
        for r, path in zip(groups[g], trees[g][1]):
            found = got[r.doc_id]
            assert (found.subroot, found.root, found.proof) == (trees[g][0], root, sha256("".join(path + tops)))
            assert found.folded == root and found.other != root


def test_few_and_repeated_rows(spark):
    leaf = F.sha2(F.col("id").cast("string"), 256).alias("leaf")
    one = spark.range(1).select("id", F.lit("a").alias("g"), leaf)
    (r,) = build_manifest(one, "g", ["id"]).collect()
    assert r.root == r.subroot == r.leaf and r.path == []
    assert build_manifest(one.limit(0), "g", ["id"]).count() == 0
    copies = one.unionByName(one).unionByName(one)
    assert {(r.leaf, len(r.path)) for r in build_manifest(copies, "g", ["id"]).collect()} == {(sha256("0"), 1)}
