"""Operators over whole corpora against brute force, on small tables made up for the tests with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from rxmart.llm import components, embedding_links, mixing, repeated_spans, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long"


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, shared passages, repeated rows, nulls and a long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(8, 150))) for _ in range(40)]
    passage = " ".join(word() for _ in range(60))
    for i in range(0, 20, 2):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[0]] * 5 + [texts[1].upper()] + [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(6)]
    texts += ["", None, "  ", "one two", "One  two\n", "ab" * 400, "x " + "ab" * 300, " ".join(texts[:20])]
    rows = [(i, t, "xx", rng.choice(["s1", "s2", "s3", None]), len(t or ""), 7) for i, t in enumerate(texts)]
    return rows + [rows[3]]


def roots(count, links):
    root = list(range(count))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


@pytest.mark.parametrize("task", [2_000_000, 300])  # all groups in one task, and large ones split over several
def test_similar_groups_equal_all_pairs(spark, corpus, monkeypatch, task):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task)
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(r[1]) for r in corpus[:-1]]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = roots(len(sets), links)
    got = shingle_join.similar_groups(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert len(got) == len(corpus) and len(links) > 10
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in got)


@pytest.mark.parametrize("copies", [2, 20])  # shingles of few texts, and of more than are paired with each other
def test_a_shared_passage_does_not_join_families(spark, copies):
    """Groups of near copies in a chain: each has 40 shingles of its own, and 3 in common with the next group."""
    groups = 6
    tokens = lambda g: [*range(100 * g, 100 * g + 43), *range(100 * g + 100, 100 * g + 103)]
    shared = [(t, 1000 * g + c) for g in range(groups) for c in range(copies) for t in tokens(g)]
    sizes = spark.createDataFrame([(1000 * g + c, 120) for g in range(groups) for c in range(copies)], "node long, n_shingles long")
    links = shingle_join.likely_links(spark.createDataFrame(shared, "token long, node long"), sizes, 75)
    families = {r.node: r.component for r in components.connected_components(links).collect()}
    assert families == {1000 * g + c: 1000 * g for g in range(groups) for c in range(copies)}


def test_texts_that_share_an_id_are_judged_apart(spark):
    words = [f"w{i}" for i in range(80)]
    first, other, third = " ".join(words[:40]), " ".join(words[40:]), " ".join(words[20:60])
    rows = [(1, first), (2, f"{first} more"), (2, other), (2, other), (3, third), (3, f"{third} more"), (None, first), (None, first), (4, ""), (4, None)]
    got = [tuple(r) for r in shingle_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    kept = [r for r in got if r[0] == 3]
    assert len(kept) == 1 and kept[0] in rows
    assert sorted((r for r in got if r[0] != 3), key=str) == sorted([(1, first), (2, other), (None, first), (4, ""), (4, None)], key=str)


def test_removed_bytes_equal_a_plain_count(spark, corpus):
    data = [(r[0], (r[1] or "").encode()) for r in corpus]
    seen = Counter(d[i:i + 200] for _, d in data for i in range(len(d) - 199))
    got = {r.doc_id: r for r in repeated_spans.without_repeats(spark.createDataFrame(corpus, SCHEMA)).collect()}
    for key, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = got[key]
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(gone), runs, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("cell, residents", [(4096, 8192), (8, 3)])  # one cell, and many that are split over tasks
def test_embedding_links_equal_all_pairs(spark, monkeypatch, cell, residents):
    monkeypatch.setattr(embedding_links, "CELL", cell)
    monkeypatch.setattr(embedding_links, "RESIDENTS", residents)
    monkeypatch.setattr(embedding_links, "TOLD", 2 * residents)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 8))
    vectors = [*base, *(base[:15] + rng.normal(size=(15, 8)) * 0.1), base[0], base[0] * 1e200, np.zeros(8)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(90, None), (91, [float("nan")] * 8), (92, [1.0, None] * 4), (93, [])]
    unit = [v / np.abs(v).max() for v in vectors[:-1]]
    unit = [v / np.linalg.norm(v) for v in unit]
    links = [(i, j) for i, j in combinations(range(len(unit)), 2) if unit[i] @ unit[j] >= 0.95]
    want, counts = roots(len(unit), links), Counter(i for pair in links for i in pair)
    got = embedding_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    for r in got:
        alone = r.vec_id >= len(unit)
        assert (r.n_links, r.component_id) == ((0, r.vec_id) if alone else (counts[r.vec_id], want[r.vec_id]))


def test_targets_share_all_words_and_stop_at_the_cap():
    assert mixing.target_sizes([100, 100, 100]) == pytest.approx([50, 100, 150])
    assert mixing.target_sizes([10, 500, 10]) == pytest.approx([30, 460, 30])
    assert mixing.target_sizes([]) == [] and mixing.target_sizes([0, 5]) == pytest.approx([0, 5])


def test_mix_meets_targets_and_repeats_itself(spark, corpus):
    rows = spark.createDataFrame(corpus, SCHEMA)
    got = sorted(map(tuple, mixing.words_taken(rows, block=16).collect()), key=str)
    assert got == sorted(map(tuple, mixing.words_taken(rows.repartition(5), block=16).collect()), key=str)
    assert len(got) == len(corpus) - 1 and all(taken <= 3 * size for _, size, _, _, taken, _ in got)
    for source, (_, target) in {r[5]: (r[2], r[3]) for r in got}.items():
        assert sum(r[4] for r in got if r[5] == source) == pytest.approx(target, abs=1)
    taken = {r[0]: r[4] for r in got if r[4]}
    words = Counter()
    for r in mixing.mixed(rows, block=16).collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == taken


def test_small_sources_stay_in_the_mix(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(60)), f"site {i:02}") for i in range(90)]
    got = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.taken == pytest.approx(r.target, abs=1) and 0 < r.taken <= 180 for r in got)
    assert {round(r.target) for r in got} == {30, 60, 90}


@pytest.mark.parametrize("size", [1, 5, 16, 17, 40, 250])
def test_slots_take_exactly_the_words_owed(size):
    passes = [(3 if -(-size // 16) % 3 else 1, 7), (1, 0), (1, 2)]
    blocks = -(-size // 16)
    held = [min(16, size - b * 16) for b in range(blocks)]
    for words in range(1, 3 * size + 1):
        slots, last = mixing.slots_for(words, size, 16, passes)
        order = [(passes[i // blocks][0] * (i % blocks) + passes[i // blocks][1]) % blocks for i in range(slots)]
        assert sum(held[b] for b in order[:-1]) + min(last, held[order[-1]]) == words


def test_columns_named_like_helpers_stay(spark, corpus):
    names = ["id", "key", "copy_key", "text_key", "ranges", "document", "taken", "count", "node", "number"]
    rows = spark.createDataFrame([(*r[:2], r[3], *range(len(names))) for r in corpus[:30]],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    for result in (shingle_join.one_per_group(rows), mixing.mixed(rows)):
        assert result.columns == rows.columns
        assert {tuple(r)[3:] for r in result.collect()} == {tuple(range(len(names)))}


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_keeps_clean_documents(spark, corpus, tmp_path, rows):
    docs = spark.createDataFrame(corpus if rows == "all" else [], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    similar = corpus_pipeline.drop_similar(spark, docs, str(tmp_path))
    assert similar.columns == docs.columns
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.intact for r in out) and bool(out) == (rows == "all")


def test_components_with_a_node_that_most_edges_meet(spark):
    """One node has most of the edges, a chain hangs on it, and loops and repeated edges change nothing."""
    count = 400
    edges = [(200, i) for i in range(100, count)] + [(i, i + 1) for i in range(90, 100)] + [(5, 6), (6, 5), (5, 6), (7, 7)]
    named = [(i * 7919 % 1009 - 500) for i in range(count)]  # ids in no order, some negative
    rows = [(named[a], named[b]) for a, b in edges]
    found = components.connected_components(spark.createDataFrame(rows, "a long, b long"))
    hub, pair = named[90:], named[5:7]
    want = {**{n: min(hub) for n in hub}, **{n: min(pair) for n in pair}}
    assert sorted(tuple(r) for r in found.collect()) == sorted(want.items())


def test_source_mix_broadcasts_no_documents(spark, corpus, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame(corpus, SCHEMA).write.parquet(path)
    plan = mixing.words_taken(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sent = [i for i, line in enumerate(plan) if "BroadcastExchange" in line]
    assert sent
    for i in sent:
        end = next((j for j in range(i + 1, len(plan)) if depth(plan[j]) <= depth(plan[i])), len(plan))
        assert not any("doc_id" in line for line in plan[i:end])
