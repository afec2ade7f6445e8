"""Jobs over the documents table against plain Python, on texts and credentials made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from rxmart.llm import jobs


@pytest.fixture
def folder(spark, tmp_path):
    """Writes rows as tables of one data folder."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edited_texts_end_with_the_start_of_the_next(spark, folder):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(("ä", "😀b", "cd", "efg", "h")) for _ in range(n)) for n in (300, 7, 1, 120, 40)] + ["", None, "x", "x"]
    ids = [50, 3, 17, 8, 90, 21, 4, 60, 61]
    data = folder(documents=(list(zip(ids, texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in jobs.fingerprint_documents(spark, data).collect()}
    order = sorted(zip(ids, (t or "" for t in texts)))
    for (key, text), (after, following) in zip(order, order[1:] + order[:1]):
        row, half = got[key], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert (row.near_edited == 1) or edited != text
        assert (row.near_next == 1) == (row.fingerprint == got[after].fingerprint)
    assert got[60].fingerprint == got[61].fingerprint != got[50].fingerprint


def test_fixed_shapes_of_secrets_equal_plain_patterns(spark, folder):
    rng = random.Random(4)
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", "\"", "'", "hunter2x", "abc", "a.b/c+d=",
              "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "\n", "é", "😀", "x" * 30]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(300)] + ["", None, "token=" + "f" * 5000]
    data = folder(documents=(list(enumerate(texts)), "doc_id long, text string"))
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    total = 0
    for row in jobs.find_secrets(spark, data).collect():
        text = texts[row.doc_id] or ""
        found = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        assert [row.n_assign, row.n_access, row.n_hex] == [len(f) for f in found]
        spans = sorted((start, kind, end) for kind, places in enumerate(found) for start, end in places)
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}
        total += len(listed)
    assert total > 100


def test_toxicity_is_learned_without_the_held_out_labels(spark, folder):
    rng = random.Random(6)
    calm = "the river runs past a quiet mill and children walk home with bread and apples".split()
    rows, labels = [], []
    for key in range(400):
        words = [rng.choice(calm) for _ in range(30)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(25)] = rng.choice(("grobnik", "snarfling"))
        rows.append((key, " ".join(words)))
        labels.append((key, toxic))
    held_out = {key for key, _ in rows if zlib.crc32(str(key).encode()) % 4 == 2}
    rows += [(1000, None), (1001, ""), (None, "grobnik")]
    documents = rows, "doc_id long, text string"
    schema = "doc_id long, toxic int"
    first = {r.doc_id: r for r in jobs.score_toxicity(spark, folder(documents=documents, labels=(labels, schema))).collect()}
    turned = [(key, 1 - toxic if key in held_out else toxic) for key, toxic in labels] + [(None, 1), (5, None)]
    second = {r.doc_id: r for r in jobs.score_toxicity(spark, folder(documents=documents, labels=(turned, schema))).collect()}
    assert first == second and len(first) == len(rows)
    assert {key for key, r in first.items() if r.held_out} - {1000, 1001} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in first.values())
    right = sum(first[key].predicted == toxic for key, toxic in labels if key in held_out)
    assert right >= 0.95 * len(held_out)
