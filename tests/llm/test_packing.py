"""Packed pieces give back every document's ids."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import packing
from tests.llm.helpers import doc_frame


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_join_into_documents(spark, tokenizer):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(tokenizer)
    texts = [None, "", " ", "a  b \r\n\tc ", "it's <|endoftext|> 日本 ½", " " * 300_000, "word " * 5000, "x" * 20_000]
    docs = doc_frame(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id") + 2**60)).repartition(3)
    rows = packing.pack_documents(docs, tokenizer, end_id=1, longest=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == (i + 2**60 if i else None)), key=lambda r: r.start)
        ids = exact.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    in_order = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in in_order] == list(range(len(rows)))
    lengths = [r.length for r in in_order]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) <= {1 << b for b in range(7)}


def test_no_documents_and_wrong_lengths(spark, tokenizer):
    assert packing.pack_documents(doc_frame(spark, []), tokenizer, end_id=1).count() == 0
    with pytest.raises(ValueError):
        packing.cut_documents(doc_frame(spark, []), tokenizer, end_id=1, longest=100)
