"""Sharding, hard negatives and spelling variants against brute force, on rows made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm import hard_negatives, sharding, spelling

# --- shards ---------------------------------------------------------------


def test_hypergeometric_quantiles_have_exact_probabilities():
    from math import comb

    good, bad, draws = 5, 7, 6
    shares = (np.arange(100_000) + 0.5) / 100_000
    got = Counter(sharding.hypergeometric(s, good, bad, draws) for s in shares[::10])
    for k in range(6):
        assert abs(got[k] / 10_000 - comb(5, k) * comb(7, 6 - k) / comb(12, 6)) < 2e-4
    assert abs(sharding.hypergeometric(0.5, 10**12, 10**12, 10**11) - 5 * 10**10) < 10


def test_part_counts_add_up_and_spread_like_a_shuffle():
    sizes, room = np.array([3, 0, 4, 1]), np.array([3, 3, 2])
    first = Counter()
    for seed in range(3000):
        matrix = np.stack([sharding.part_counts(sizes, room, part, seed) for part in range(4)])
        assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == room).all()
        first[int(matrix[0, 0])] += 1
    # Of the three rows of part 0, so many land among three of eight places.
    for k, ways in enumerate((10, 30, 15, 1)):
        assert abs(first[k] / 3000 - ways / 56) < 0.035


def test_every_row_gets_one_place(spark):
    rows = [(k % 90, None if k % 7 == 0 else "x" * (k % 5), "old") for k in range(103)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = sharding.shard_rows(docs, 8, seed=3).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    place = lambda rows: sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in rows)
    assert place(got) == place(sharding.shard_rows(docs.repartition(5), 8, seed=3).collect())
    assert place(got) != place(sharding.shard_rows(docs, 8, seed=4).collect())
    assert sharding.shard_rows(docs.where("false"), 8).count() == 0
    assert sharding.shard_rows(docs.limit(2), 8).count() == 2


def test_written_shards_hold_their_rows(spark, tmp_path):
    docs = spark.range(50).withColumn("text", F.lit("a"))
    placed = sharding.shard_rows(docs, 3)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select("id", "shard", "slot").collect())) == sorted(map(tuple, placed.select("id", "shard", "slot").collect()))


# --- hard negatives -------------------------------------------------------


def mined_by_hand(rows):
    """Every anchor against every row."""
    known = [(i, l, np.floor(256 * np.array(v, float))) for i, l, v in rows if None not in (i, l, v) and None not in v and np.isfinite(v).all()]
    out = set()
    for a, label, vector in known:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, l) for i, l, v in known if i != a)
        for p, i, l in [x for x in scored if x[2] == label][:5]:
            fits = [(s, j) for s, j, m in scored if m != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, i, rank + 1, j, -p, -s) for rank, (s, j) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("sample, block", [(4096, 4096), (40, 7), (1, 4096)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, sample, block):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 20)) / 4
    vectors[100:160] = vectors[100]
    rows = [(k, int(rng.integers(4)), [float(x) for x in v]) for k, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    rows += [(400, 1, None), (410, None, [0.5] * 20), (420, 1, [nan] * 20), (430, 1, [0.1] * 19 + [inf]), (440, 9, [0.3] * 20), (450, 2, [0.0] * 20), (460, 2, [None] * 20)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>").withColumn("score", F.lit("another column"))
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == mined_by_hand(rows)
    assert hard_negatives.hard_negatives(table.where("false"), F.col("id") % 10 == 0).count() == 0


def test_threshold_join_leaves_slabs_out_and_loses_nothing():
    rng = np.random.default_rng(1)
    anchors, rows = (np.round(rng.normal(size=(n, 40)) * np.geomspace(300, 1, 40)) for n in (30, 500))
    scores = anchors @ rows.T
    least = np.quantile(scores, 0.99, axis=1)
    a, r, s = hard_negatives.threshold_join(anchors, least, rows)
    assert set(zip(a, r)) == set(zip(*np.nonzero(scores >= least[:, None]))) and (s == scores[a, r]).all()


# --- spelling -------------------------------------------------------------


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def forms_by_hand(words):
    out, form = {}, {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
        out[w] = [form[w], None, n, len(others), words[best] if form[w] else None]
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w][1] = root
    return out


@pytest.mark.parametrize("task_words, leaf_words", [(4096, 32), (20, 2)])
def test_spelling_forms_match_all_pairs(spark, monkeypatch, task_words, leaf_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng = random.Random(4)
    words = {}
    for _ in range(150):
        word = "".join(rng.choice("abcdeéèz") for _ in range(rng.randint(1, 9)))
        for _ in range(4):
            words[word] = rng.choice([1, 2, 30, 31, 400, 5000])
            k = rng.randrange(len(word) + 1)
            word = rng.choice([word[:k] + "a" + word[k:], word[:k] + "é" + word[k + 1 :], word[:k] + word[k + 1 :] or "b"])
    words |= {"aaaaaaaaaa": 3, "aaaaaaaaa": 300, "x" * 5000: 1, "x" * 5001: 20}
    table = spark.createDataFrame([*words.items(), (None, 5), ("", 9)], "word string, n long").withColumn("came", F.lit(1))
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.spelling_forms(table).collect()}
    assert got == forms_by_hand(words)
    assert spelling.spelling_forms(table.where("false")).count() == 0


def test_letter_runs_and_counts(spark):
    docs = spark.createDataFrame([(1, "Überall überall ÜBERALL1 abc"), (2, None), (3, ""), (4, "überALL x-ray")], "doc_id long, text string")
    runs = spelling.letter_runs(docs, 4)
    assert sorted(map(tuple, runs.collect())) == [(1, "Überall"), (1, "Überall"), (1, "überall"), (4, "überall")]
    assert {tuple(r) for r in spelling.frequent_words(runs, 7, 2).collect()} == {("Überall", 2), ("überall", 2)}
