"""Secret, licence and quality scans against plain-Python versions."""

import re
from collections import Counter

import pytest

from saleslake.llm import license_scan, quality_rules, secret_scan
from tests.llm.helpers import doc_frame, sha256, words_of

# Made up for the test: none of these is a real credential.
SECRETS = [
    'api_key: "abcdefgh1234" and token=secret: abcdefgh1234',
    "é𝄞 PASSWORD = hunter2hunter2, passwd=short",
    "AKIA" + "Q7" * 8 + " AKIAAKIA " + "0123456789abcdef" * 2 + "0123456789abcde",
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "aB3" * 12 + " https://me:hunter2@example.com/x",
    None,
    "",
    "token=" + "f" * 32 + " x" * 5000 + " token=" + "e" * 40,
]
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text, re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def stored(spark, folder, texts):
    path = f"{folder}/documents.parquet"
    doc_frame(spark, texts).write.parquet(path)
    return str(folder)


def test_secrets(spark, tmp_path):
    rows = secret_scan.secret_report(spark, stored(spark, tmp_path, SECRETS * 2)).orderBy("doc_id").collect()
    assert [r.base_sha256 for r in rows] == [sha256(base_spans(t)) for t in SECRETS * 2]
    assert [k.split(":")[0] for k in rows[3].spans.split(",")] == ["private_key", "code_host_token", "url_login"]
    assert (rows[4].spans, rows[4].n_hex) == ("", 0)


def test_signed_tokens_in_long_runs(spark):
    # Made up for the test: runs that begin like a token again and again, then one token.
    token = "eyJ" + "a" * 12 + "." + "b" * 12 + "." + "c" * 12
    run = "eyJ" * 300_000
    docs = doc_frame(spark, [run, f"{run} {token}", f"({token})"])
    rows = secret_scan.scan_secrets(docs).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.found.signed_token] for r in rows] == [[], [(900_001, 900_042)], [(1, 42)]]


def test_every_match_has_the_trigrams_of_its_query():
    samples = {"assign": "ApiKey=12345678", "access": "AKIA0000", "chat_token": "xoxb-1234567890", "url_login": "a://bc:def@"}
    for rule in secret_scan.RULES:
        if sample := samples.get(rule.kind):
            assert re.search(rule.pattern, sample)
            clauses = secret_scan.trigram_query(rule.pattern)
            assert clauses and all(any(all(t in sample.lower() for t in a) for a in clause) for clause in clauses)
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == [] == secret_scan.trigram_query("(ab|[0-9]+)x?")


def test_quality_counts_and_outliers(spark):
    texts = [" ".join(f"w{(i * 7919 + k * 104729) % 9973}" for k in range(60 + i % 50)) for i in range(300)]
    odd = [None, "", "a b c a b c a", "x\n\nx\n y\nx", "one#two $%& " * 40, " ".join(f"w{k}###$$$" for k in range(90))]
    docs = doc_frame(spark, texts + odd, sources=["s"] * 300 + [None, "s", "s", "t", None, "s"])
    rows = quality_rules.judge_quality(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, texts + odd):
        w = words_of(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(w), sum(map(len, w)), symbols)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    assert all(r.kept for r in rows[:300]) and not any(r.kept for r in rows[300:])
    assert quality_rules.judge_quality(doc_frame(spark, [])).count() == 0


def test_quality_on_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_rules.quality_verdicts(spark, folder).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_licenses(spark):
    filler = " ".join(f"word{i}" for i in range(200))
    notices = [t for ts in license_scan.TEMPLATES.values() for t in ts]
    texts = [f"{filler} {n.upper()} {filler}" for n in notices] + [filler, None, "", "released under the"]
    texts.append(f"Released under the MIT License. {notices[4]} " * 3)
    got = {(r.doc_id, r.template): r.containment for r in license_scan.scan_licenses(doc_frame(spark, texts)).collect()}
    assert {k for k in got if k[0] < len(notices)} == set(enumerate(notices))
    assert {t for i, t in got if i >= len(notices)} == {notices[0], notices[4]}
    with pytest.raises(ValueError):
        license_scan.scan_licenses(doc_frame(spark, texts), {"short": ("too short",)})
