"""Small document frames and plain-Python rules the operators are held against."""

import hashlib
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def doc_frame(spark, texts, sources=None, langs=None):
    """One document per text, ids from 0; missing sources and languages are constant."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "web", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
