"""Toxicity of texts by their nearest labelled examples.

Terms are the words whose frequency differs clearly between toxic and other
examples. Every text becomes a TF-IDF vector over these terms, and its nearest
examples by cosine are found exactly in an inverted index whose postings are
cut into blocks of examples: the largest weight of a term in a block bounds
what the block can hold, so blocks are read from the highest bound down until
none can beat the neighbours already found.

The neighbours vote with the square of their similarity against a prior, the
share of toxic examples among those without any term, so that a text far from
all examples gets a score close to that prior.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.annotate import annotated
from rivulet.llm.samples import bounded_sample, is_held_out
from rivulet.sources.tables import read_table

BLOCK = 32
WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class ExampleIndex:
    """A block-max inverted index of labelled examples.

    ``vectors`` holds each example's terms and their counts, ``names`` and
    ``labels`` what belongs to it. Weights are ``(1 + ln tf) * idf``, scaled to
    unit length.
    """

    def __init__(self, vectors: list[dict[str, int]], names: list[int], labels: list[int], total: int) -> None:
        frequency = Counter(term for vector in vectors for term in vector)
        self.terms = {term: k for k, term in enumerate(sorted(frequency))}
        self.idf = np.array([1 + math.log(total / frequency[term]) for term in self.terms])
        weighted = [self.weigh(vector) for vector in vectors]
        strongest = [ids[int(np.argmax(weights))] for ids, weights in weighted]
        order = sorted(range(len(vectors)), key=lambda i: (strongest[i], len(weighted[i][0]), i))  # alike ones share blocks
        self.names = np.array([names[i] for i in order], np.int64)
        self.labels = np.array([labels[i] for i in order], np.int8)
        term = np.concatenate([np.empty(0, np.int64), *(weighted[i][0] for i in order)]).astype(np.int64)
        weight = np.concatenate([np.empty(0), *(weighted[i][1] for i in order)])
        example = np.repeat(np.arange(len(order)), [len(weighted[i][0]) for i in order])
        self.blocks = -(-len(order) // BLOCK)
        cell = term * self.blocks + example // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.example, self.weight = example[by_cell], weight[by_cell]
        self.starts = np.searchsorted(cell[by_cell], np.arange(len(self.terms) * self.blocks + 1))
        self.peaks = np.zeros(len(self.terms) * self.blocks)
        np.maximum.at(self.peaks, cell, weight)
        self.peaks = self.peaks.reshape(len(self.terms), self.blocks)

    @classmethod
    def restored(cls, state: dict) -> ExampleIndex:
        """An index from ``vars`` of another: plain arrays, which executors
        can read without this package."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def weigh(self, vector: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        known = sorted((self.terms[term], count) for term, count in vector.items() if term in self.terms)
        ids = np.array([k for k, _ in known], np.int64)
        weights = np.array([1 + math.log(count) for _, count in known]) * self.idf[ids]
        return ids, weights / max(np.linalg.norm(weights), 1e-300)

    def nearest(self, vector: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above zero, best first; ties go
        to the example that comes first in the index."""
        ids, weights = self.weigh(vector)
        found, scores = np.empty(0, np.int64), np.empty(0)
        if not len(ids) or not self.blocks:
            return found, scores
        bounds = weights @ self.peaks[ids]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(scores) == k and bounds[block] < scores[-1] - 1e-12:
                break
            sums = np.zeros(min(BLOCK, len(self.names) - block * BLOCK))
            for term, weight in zip(ids, weights, strict=True):
                cell = term * self.blocks + block
                part = slice(self.starts[cell], self.starts[cell + 1])
                sums[self.example[part] - block * BLOCK] += weight * self.weight[part]
            hit = np.flatnonzero(sums > 0)
            found, scores = np.concatenate([found, hit + block * BLOCK]), np.concatenate([scores, sums[hit]])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        return found, scores


def distinctive_words(examples: DataFrame, least_score: float = 6.0, most: int = 5000) -> dict[str, int]:
    """Words whose number of toxic examples lies ``least_score`` standard
    deviations or more off what chance gives, at most the ``most`` clearest,
    with the number of examples that hold them. Copies of a text count once."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen, toxic = Counter(), Counter()
            for text, label in zip(frame["text"], frame["label"], strict=True):
                own = {word for word in words(text) if len(word) <= 100}
                seen.update(own)
                if label:
                    toxic.update(own)
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values()), "toxic": [toxic[w] for w in seen]})

    size, share = examples.agg(F.count("*"), F.avg("label")).first()
    if not size or share in (0, 1):
        return {}
    spread = F.sqrt(F.col("n") * share * (1 - share))
    counts = examples.mapInPandas(count, "word string, n long, toxic long").groupBy("word")
    found = (
        counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where("n >= 5")
        .withColumn("score", F.abs(F.col("toxic") - F.col("n") * share) / spread)
        .where(F.col("score") >= least_score)
        .orderBy(F.desc("score"), "word")
        .limit(most)
    )
    return {row["word"]: row["n"] for row in found.collect()}


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    neighbours: int = 15,
) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 for every whole text, and
    ``evidence``, the three nearest examples with their similarity and label.

    ``labels(id, label)`` marks the examples among ``docs``; rows with a null
    label are skipped, and of an id labelled twice the larger label counts.
    About ``max_examples`` of them are learned from if there are more. A text
    without any distinctive word, empty and null ones included, gets the share
    of toxic examples among the examples without such words. Without examples
    every score is 0.5. Each row is scored by its text alone, so ids may be
    null or repeated.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    marked = bounded_sample(marked.groupBy(id).agg(F.max(label).alias("label")), id, max_examples)
    own = docs.select(F.col(id), F.col(text).alias("text"))
    examples = own.join(F.broadcast(marked), id).dropDuplicates(["text"]).cache()  # the sample bounds its size
    chosen = distinctive_words(examples)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = [Counter(w for w in words(x) if w in chosen) for x in frame["text"]]
            yield pd.DataFrame(
                {"name": frame[id], "label": frame["label"], "terms": [list(x) for x in held],
                 "counts": [list(x.values()) for x in held]}
            )

    rows = examples.mapInPandas(vectors, "name long, label int, terms array<string>, counts array<int>")
    without = rows.where("size(terms) = 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    with_terms = rows.where("size(terms) > 0").orderBy("name").collect()
    examples.unpersist()
    size = without["n"] + len(with_terms)
    prior = (without["toxic"] + 0.5) / (without["n"] + 1)
    index = ExampleIndex(
        [dict(zip(r["terms"], r["counts"], strict=True)) for r in with_terms],
        [r["name"] for r in with_terms],
        [r["label"] for r in with_terms],
        max(size, 1),
    )
    shipped = docs.sparkSession.sparkContext.broadcast(vars(index))

    def prepare():
        index = ExampleIndex.restored(shipped.value)

        @lru_cache(maxsize=50_000)
        def judge(vector: tuple) -> tuple[float, list]:
            found, near = index.nearest(dict(vector), neighbours)
            votes, toxic = near**2, index.labels[found]
            evidence = [
                {"example": int(index.names[i]), "similarity": float(s), "label": int(index.labels[i])}
                for i, s in zip(found[:3], near[:3], strict=True)
            ]
            return float((votes @ toxic + 0.5 * prior) / (votes.sum() + 0.5)), evidence

        def score(texts: list) -> list:
            held = (Counter(w for w in words(text) if w in index.terms) for text in texts)
            return list(zip(*(judge(tuple(sorted(x.items()))) for x in held), strict=True))

        return score

    return annotated(
        docs, text, prepare, "score double, evidence array<struct<example: bigint, similarity: double, label: int>>"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that
    are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    scored = toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score is 0.5 or more."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    return toxicity(docs, labels).where("score < 0.5").select(docs.columns)
