"""Importance resampling against a plain computation, over texts made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from rivulet.llm import resampling
from rivulet.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = (" ".join(words[at : at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1))
    return len(words), [crc32(run.encode()) % 50 for run in runs]


@pytest.mark.parametrize("longest,head", [(1, 5), (2, 5), (3, 5), (2, 20_000)])
def test_weights_and_draws_match_a_plain_computation(spark, monkeypatch, longest, head):
    monkeypatch.setattr(resampling, "HEAD", head)
    numbers = random.Random(3)
    texts = [" ".join(numbers.choices("ab bb B-c É1 dd ee ff gg hh".split(), k=numbers.randrange(40))) for _ in range(150)]
    texts += [None, "", "?!", "ab " * 5000, texts[0], texts[0]]
    target = ["ab bb dd", None, "dd DD dd"]
    ids = [*range(len(texts) - 1), 150]  # the last id is repeated
    found = [features(text, longest) for text in texts]
    corpus = Counter(bucket for _, own in found for bucket in own)
    wanted = Counter(bucket for text in target for bucket in features(text, longest)[1])
    sizes = corpus.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(50)]
    expected = []
    for name, (n, own) in zip(ids, found, strict=True):
        weight = sum(gain[b] for b in own) // max(1, len(own))
        number = int(sha256(f"7:{name}".encode()).hexdigest()[:8], 16)
        expected.append([name, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32))), n])
    fits = sorted((row for row in expected if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = {id(row): place for place, row in enumerate(fits[: 30 * len(fits) // 100], 1)}
    docs = spark.createDataFrame(list(zip(ids, texts, [1.5] * len(texts))), "doc_id long, text string, score double")
    out = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest, buckets=50, percent=30, seed=7)
    assert sorted(map(repr, map(list, out.collect()))) == sorted(repr([*row[:4], drawn.get(id(row))]) for row in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs).count() == 0
    one = resample(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), docs, least_words=1, percent=100).first()
    assert one.doc_id is None and one.rank == 1
