"""Choosing documents that look like a target set, by importance resampling.

Texts become counts of hashed features: runs of words, by the CRC-32 of their
bytes. How much more often a bucket occurs in the target than in the corpus is
its gain, and a document's weight is the mean gain of its features. Documents
are then drawn without repeats with odds that follow their weights: each weight
gets Gumbel noise, and the largest sums are taken.

Words are skewed, so a head vocabulary is sent to all tasks: the CRC states of
the most frequent words, and the buckets of the most frequent pairs. A state is
what the CRC of a longer run goes on from. Features outside the head are hashed
where they occur. Both ways give the same bucket, so the totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.ordering import numbered
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

HEAD = 20_000  # words, and pairs, sent to all tasks

# ASCII letters in lower case and digits stay, other ASCII characters part words
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


class Buckets:
    """Buckets of all runs of one to ``longest`` words, joined by a space."""

    def __init__(self, states: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int], longest: int, buckets: int) -> None:
        self.states, self.pairs, self.longest, self.buckets = states, pairs, longest, buckets

    def __call__(self, text: str | None) -> np.ndarray:
        own = words(text)
        known = self.states.get
        states = [crc32(word) if (state := known(word)) is None else state for word in own]
        found = [np.array(states, np.int64) % self.buckets]
        if self.longest > 1 and len(own) > 1:
            known = self.pairs.get
            pairs = zip(own, own[1:], states, strict=False)
            found.append(
                np.array(
                    [crc32(b" " + b, state) % self.buckets if (at := known((a, b))) is None else at for a, b, state in pairs],
                    np.int64,
                )
            )
        if self.longest > 2:
            states = [crc32(b" " + b, state) for b, state in zip(own[1:], states, strict=False)]
            for length in range(3, self.longest + 1):
                states = [crc32(b" " + b, state) for b, state in zip(own[length - 1 :], states, strict=False)]
                found.append(np.array(states, np.int64) % self.buckets)
        return np.concatenate(found)


def head_vocabulary(texts: DataFrame, longest: int, buckets: int, most: int = HEAD) -> tuple[dict, dict]:
    """CRC states of about the ``most`` most frequent words in ``texts(text)``,
    and the buckets of as many pairs. All texts are counted, but each task
    passes on only its own most frequent ones, so a rare word may be missed;
    that costs time and changes no result."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for frame in frames:
            for text in frame["text"]:
                own = words(text)
                seen[0].update(own)
                if longest > 1:
                    seen[1].update(zip(own, own[1:], strict=False))
            for counter in seen:
                if len(counter) > 8 * most:
                    kept = counter.most_common(2 * most)
                    counter.clear()
                    counter.update(dict(kept))
        for length, counter in enumerate(seen, 1):
            kept = [(x, n) for x, n in counter.most_common(most) if n > 1]
            features = [x if length == 1 else b" ".join(x) for x, _ in kept]
            yield pd.DataFrame({"length": length, "feature": features, "n": [n for _, n in kept]})

    counts = texts.mapInPandas(count, "length int, feature binary, n long").groupBy("length", "feature").agg(F.sum("n").alias("n"))
    head = [
        [bytes(row["feature"]) for row in counts.where(F.col("length") == n).orderBy(F.desc("n"), "feature").limit(most).collect()]
        for n in range(1, min(longest, 2) + 1)
    ]
    pairs = {tuple(pair.split(b" ")): crc32(pair) % buckets for pair in (head[1] if longest > 1 else [])}
    return {word: crc32(word) for word in head[0]}, pairs


def bucket_totals(texts: DataFrame, bucketed: Callable[[], Buckets], buckets: int) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, totals = bucketed(), np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                totals += np.bincount(coder(text), minlength=buckets)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "n": totals[held]})

    totals = np.zeros(buckets, np.int64)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the
    target, one added to every count, rounded down."""
    size = float(len(corpus))
    share = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(x)) for x in share], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the texts with ``least_words`` or more, with odds that
    follow their likeness to ``target(text)``. One row per row of ``docs``: id,
    ``n_features``, ``weight``, ``score`` and ``rank``, which counts from 1 and is
    null for rows that were not drawn.

    Features are all runs of one to ``longest`` words; words are ASCII letters in
    lower case, digits and all characters beyond ASCII. ``weight`` is the mean
    gain of a text's features, rounded down, and 0 for null texts and texts
    without words. ``score`` adds noise that depends on ``seed`` and the id alone,
    so a run can be repeated. Ties go to the smaller id, null ids last. Repeated
    rows are drawn like others. Other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "resampling")
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    head = docs.sparkSession.sparkContext.broadcast(head_vocabulary(own.select("text"), longest, buckets))
    bucketed = lambda: Buckets(*head.value, longest, buckets)
    corpus = bucket_totals(own.select("text"), bucketed, buckets)
    gains = bucket_gains(corpus, bucket_totals(target.select(F.col(text).alias("text")), bucketed, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bucketed()
        for batch in batches:
            sizes, features, weights = [], [], []
            for text in batch.column("text").to_pylist():
                found = coder(text)
                features.append(len(found))
                weights.append(int(gains[found].sum()) // max(1, len(found)))
                sizes.append(len(found) if longest == 1 else len(words(text)))
            columns = [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    kind = own.schema["id"].dataType.simpleString()
    weighed = own.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((number + 0.5) / 4294967296.0)))
    weighed = space.keep(
        weighed.withColumn("score", F.col("weight") + noise)
        .withColumn("fits", F.col("n_words") >= least_words)
        .withColumn("row", F.monotonically_increasing_id())
    )
    drawn = percent * weighed.where("fits").count() // 100
    order = [F.desc("fits"), F.desc("score"), F.asc_nulls_last("id"), F.col("row")]
    rank = F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    return numbered(weighed, order, space).select(F.col("id").alias(id), "n_features", "weight", "score", rank)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words are those of the
    benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)
