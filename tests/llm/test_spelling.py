"""Spelling variants against a comparison of all pairs."""

import random

from saleslake.llm.spelling import letter_runs, near_words, spelling_variants
from tests.llm.helpers import doc_frame


def single_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def some_words(n, rng):
    """Made-up words of few letters, many of them close to each other."""
    return {"".join(rng.choice("abé日") for _ in range(rng.randint(1, 9))) for _ in range(n)}


def test_near_words_are_those_of_all_pairs(spark):
    words = sorted(some_words(400, random.Random(1)) | {"x" * 5000, "x" * 4999, ""})
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = sorted((a, b) for a in words for b in words if single_edit(a, b))
    for tile in (7, 1000):  # small tiles split the blocks
        assert sorted((r.word, r.other) for r in near_words(frame, tile).collect()) == want


def test_forms_and_roots(spark):
    counts = {"language": 1000, "langage": 100, "langag": 10, "languages": 99, "lonely": 3, "aanguage": 1000, "anguage": 100}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("once",)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string"), shortest=6).collect()}
    assert found == {
        "language": (None, "language", 1000, 3 + 1, None),
        "aanguage": (None, "aanguage", 1000, 2, None),
        "langage": ("language", "language", 100, 2, 1000),
        "langag": ("langage", "language", 10, 1, 100),
        "languages": ("language", "language", 99, 1, 1000),
        "anguage": ("aanguage", "aanguage", 100, 2, 1000),
        "lonely": (None, "lonely", 3, 0, None),
    }
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = doc_frame(spark, ["Éclair1abc, of abcdé×f日abcd", None, ""])
    assert [r[0] for r in docs.select(letter_runs("text", 4)).collect()] == [["Éclair", "abcdé×f", "abcd"], None, []]
