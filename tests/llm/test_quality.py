"""The quality model, over texts made up for the tests."""

import random

import numpy as np
import pytest

from rivulet.llm.quality import BINS, HASHED, Machine, quality


def texts(n, seed):
    """Plain lines, and the same words shouted between symbols."""
    numbers = random.Random(seed)
    for i in range(n):
        words = ["".join(numbers.choices("abcdefgh", k=5)) for _ in range(numbers.randrange(5, 80))]
        yield (" ".join(words) + ".", 1) if i % 4 else (" ".join(w.upper() + "!! |" for w in words), 0)


def test_scores_equal_the_sum_over_all_pairs():
    numbers = np.random.default_rng(2)
    machine = Machine(np.sort(numbers.random((3, BINS - 1)), axis=1))
    machine.weights = numbers.normal(size=machine.weights.shape)
    machine.vectors, machine.bias = numbers.normal(size=machine.vectors.shape), 0.3
    described = [(numbers.choice(HASHED, n, replace=False), np.array([0.1, np.nan, 0.9])) for n in (0, 1, 30)]
    held = [machine.features(*one) for one in described]
    for score, (ids, values) in zip(machine.scores(held), held, strict=True):
        total = machine.bias + machine.weights[ids] @ values
        for a in range(len(ids)):
            for b in range(a):
                total += machine.vectors[ids[a]] @ machine.vectors[ids[b]] * values[a] * values[b]
        assert score == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, text, label) for i, (text, label) in enumerate(texts(400, 1))]
    odd = [(None, "x", 1), (1000, None, 1), (1001, "", 1), (1002, "a " * 50_000, 1), (1002, "a", 1)]
    docs = spark.createDataFrame([(i, t, None if i == 5 else 3, "x") for i, t, _ in rows + odd], "doc_id long, text string, n int, label string")
    labels = [(i, label) for i, _, label in rows[:200]] + [(None, 0), (201, None), (7, 0), (9999, 1)]
    out = quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), metadata=("n",)).collect()
    assert len(out) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in out)
    scores = {r.doc_id: r.score for r in out}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[200:]]
    assert sum(right) >= 0.97 * len(right)


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality(docs, none).collect()] == [0.5]
    assert quality(docs.limit(0), none).count() == 0
