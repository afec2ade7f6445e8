"""Sharding, spelling groups and conversation repair against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from rxmart.llm import conversation_repair, sharding, spelling


# sharding -----------------------------------------------------------------------------

@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_moves_every_number_once_and_back(count):
    numbers = np.arange(count)
    moved = sharding.permuted(numbers, count)
    assert sorted(moved) == list(range(count))
    assert (sharding.permuted(moved, count, backwards=True) == numbers).all()
    assert count < 1000 or (moved != sharding.permuted(numbers, count, seed=18)).mean() > 0.9


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"text {i}" * (i % 5), None if i % 7 else "a") for i in range(230)]
    rows += [(None, None, None), (5, "", "x")] + [(231, "same", "b")] * 60
    return spark.createDataFrame(rows, "doc_id long, text string, shard string")


def test_shards_are_even_gapless_and_the_same_on_any_partitioning(documents):
    got = sharding.document_places(documents, 7).collect()
    again = sharding.document_places(documents.repartition(5, "text"), 7).collect()
    assert len(got) == documents.count()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_a_slot_leads_back_to_its_row(spark):
    numbered = sharding.numbered(spark.range(100).withColumnRenamed("id", "doc_id"))
    rows = {r.number: r.doc_id for r in numbered.collect()}
    places = {r.doc_id: (r.shard, r.slot) for r in sharding.dealt(spark.range(100).withColumnRenamed("id", "doc_id"), 8).collect()}
    assert sorted(rows) == list(range(100))
    assert all(rows[sharding.row_at(shard, slot, 100, 8)] == doc_id for doc_id, (shard, slot) in places.items())


def test_written_shards_hold_all_rows(spark, documents, tmp_path):
    sharding.write_shards(documents.drop("shard"), str(tmp_path / "out"), 4, file_rows=20)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(map(tuple, back.select("doc_id", "text").collect())) == Counter(map(tuple, documents.select("doc_id", "text").collect()))
    assert back.select("shard").distinct().count() == 4


def test_an_empty_table_gives_no_shards(documents):
    assert sharding.document_places(documents.limit(0)).count() == 0


# spelling -----------------------------------------------------------------------------

def distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(4, 7))): rng.choice([3, 5, 12, 30, 70]) for _ in range(900)}
    words |= {"banana": 3, "bananas": 6, "bananasé": 12, "aaaaa": 5, "aaaaaa": 10, "lonelyword": 9}
    want = {}
    for word, n in words.items():
        near = [w for w in words if distance_is_one(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        want[word] = [best if best and words[best] >= 2 * n else None, None, n, len(near)]
    for word in want:
        root = word
        while want[root][0]:
            root = want[root][0]
        want[word][1] = root
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: [r.form, r.root, r.n, r.n_near] for r in spelling.spelling_groups(table).collect()}
    assert got == want
    assert sum(row[0] is not None and want[row[0]][0] is not None for row in want.values()) > 50  # chains


def test_words_are_counted_over_whole_texts(spark):
    rows = [("Hello, hello! HELLO Ärger ärger Ärger Ärger it's",), (None,), ("",), ("x" * 50_000,), ("hell0 hello" + " word" * 3,)]
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {"hello": 4, "Ärger": 3}


def test_no_words_give_no_groups(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_do_not_overlap_and_cost_least():
    rng = random.Random(4)
    for _ in range(300):
        at = sorted(rng.sample(range(12), rng.randint(3, 8)))
        costs = {p: rng.randint(0, 9) for p in at}
        a, b = spelling.rarest_apart(list(costs.items()))
        assert b - a >= 2
        assert costs[a] + costs[b] == min(costs[p] + costs[q] for p in at for q in at if q - p >= 2)


# conversations ------------------------------------------------------------------------

def cheapest(turns):
    """Cost, audit and result of the best of all edits with at most one inserted turn at each place."""
    seen, rows = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\r\v\f")
        rows.append((role, text, not words or (role, text) in seen, not words.endswith((".", "!", "?"))))
        seen.add((role, text))
    options = []
    for role, text, gone, cut in rows:
        kept = [] if gone else [(cut, "K", (role, text)), (2 + cut, "R", ("user", text)), (2 + cut, "R", ("assistant", text))]
        options += [[(0, "", None), (2, "I", ("user", "")), (2, "I", ("assistant", ""))], [(3, "D", None), *kept]]
    options.append([(0, "", None), (2, "I", ("user", "")), (2, "I", ("assistant", ""))])
    best = None
    for edits in product(*options):
        out = [e[2] for e in edits if e[2]]
        pairs = "".join(role[:1] for role, _ in out)
        body = pairs.removeprefix("s")
        if (body and not body.replace("ua", "")) or not pairs:
            found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), out)
            best = found if best is None or found[:2] < best[:2] else best
    return best


def test_repairs_are_the_cheapest_of_all_edits(spark, monkeypatch):
    rng = random.Random(8)
    texts = ["Hi there.", "Really?", "cut off", " ", "", "Yes! "]
    talks = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
             for i in range(60)}
    for talk, turns in talks.items():
        for block in (1, 2, 64):
            monkeypatch.setattr(conversation_repair, "BLOCK", block)
            repair, seen = conversation_repair.Repair(with_turns=True), set()
            for number, (role, text) in enumerate(turns):
                repair.add(number, role, text, (role, text) in seen)
                seen.add((role, text))
            got = repair.report()
            cost, audit, out = cheapest(turns)
            assert (got["cost"], got["audit"]) == (cost, audit), turns
            assert [(t["role"], t["text"]) for t in got["repaired"]] == out
            assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_conversations_with_odd_rows(spark):
    long_talk = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", 0) for i in range(1, 1001)]
    rows = long_talk + [
        (2, None, None, None, 0), (2, 3, "user", "What?", 0), (2, 3, "user", "What?", 0), (2, 7, "assistant", "This.", 0),
        (None, 1, "system", "Rules.", 0), (None, 2, "assistant", "x" * 100_000, 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, again int").repartition(7)
    got = {r.conv_id: r for r in conversation_repair.repaired(table).collect()}
    assert (got[1].cost, got[1].gaps, got[1].audit, len(got[1].repaired)) == (0, 0, "K" * 1000, 1000)
    assert (got[2].audit, got[2].cost, got[2].gaps, got[2].blank, got[2].duplicate, got[2].illegal) == ("DKDK", 6, 3, 1, 1, 2)
    assert (got[None].truncated, got[None].audit, got[None].cost) == (1, "KIK", 3)
    assert conversation_repair.repaired(table.limit(0)).count() == 0
