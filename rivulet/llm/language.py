"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (one to three letters,
with word ends) in order. A text's own profile is compared with that of each
language by the out-of-place measure: how far each n-gram's rank lies from
its rank in the language, with a full penalty where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.llm.annotate import annotated
from rivulet.llm.samples import bounded_sample, is_held_out
from rivulet.sources.tables import read_table

PROFILE = 300
GAP = 1  # stands between words; no letter has this code


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Codes of all one- to three-letter grams of a text, in lower case. Runs
    of other characters count as one gap, which only stands at a gram's ends."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(letters[codes], codes, GAP)
    codes = np.concatenate(([GAP], codes, [GAP]))
    codes = codes[np.concatenate(([True], (codes[1:] != GAP) | (codes[:-1] != GAP)))]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate((codes[codes != GAP], pairs, triples[codes[1:-1] != GAP]))


def ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent grams, most frequent first, ties by code."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:PROFILE]]


def language_profiles(examples: DataFrame) -> dict[str, list[int]]:
    """The profile of every language in ``examples(text, lang)``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for frame in frames:
            for start in range(0, len(frame), 500):
                for lang, part in frame.iloc[start : start + 500].groupby("lang"):
                    counted = [np.unique(letter_grams(x, letters), return_counts=True) for x in part["text"]]
                    grams = np.concatenate([g for g, _ in counted])
                    values, at = np.unique(grams, return_inverse=True)
                    sums = np.bincount(at, np.concatenate([n for _, n in counted]), len(values))
                    yield pd.DataFrame({"lang": lang, "gram": values, "n": sums.astype(np.int64)})

    counts = examples.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), "gram"]
    share = F.pmod(F.xxhash64("gram"), F.lit(64))  # the first ranks of each share hold the first ranks of all
    counts = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    counts = counts.where(F.col("place") <= PROFILE)
    counts = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    rows = counts.where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def with_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The whole text is profiled. ``score`` is the share of the best language
    when all languages weigh in by the inverse eighth power of their distance.
    Ties go to the language first in the alphabet. Null texts and texts
    without letters are ``und`` with score 0, as is everything if there are no
    profiles. Each row is judged by its text alone, so ids may be null or
    repeated.
    """
    langs = sorted(profiles)
    grams = np.unique(np.concatenate([np.empty(0, np.int64), *(np.array(profiles[x], np.int64) for x in langs)]))
    places = np.full((len(grams) + 1, len(langs)), -1)
    for column, lang in enumerate(langs):
        places[np.searchsorted(grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def prepare():
        letters = letter_table()

        def best(text: str | None) -> tuple[str, float]:
            own = ranked(letter_grams(text, letters))
            if not len(langs) or not len(own) or own[0] == own[-1] == (GAP << 21 | GAP):
                return "und", 0.0
            at = np.searchsorted(grams, own)
            at[at == len(grams)] = 0
            there = np.where((grams[at] == own)[:, None], places[at], -1)
            off = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0) + 1.0
            first = int(np.argmin(off))
            return langs[first], float(1 / ((off[first] / off) ** 8).sum())

        return lambda texts: list(zip(*map(best, texts), strict=True))

    return annotated(docs, text, prepare, "lang_pred string, score double")


def learned_profiles(spark: SparkSession, tables_dir: str, max_examples: int = 20_000) -> dict[str, list[int]]:
    """Profiles from the documents with a known language that are not held
    out, about ``max_examples`` of them if there are more."""
    known = read_table(spark, tables_dir, "documents").where(F.col("lang").isNotNull() & ~is_held_out("doc_id"))
    return language_profiles(bounded_sample(known, "doc_id", max_examples).select("text", "lang"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_language(docs, learned_profiles(spark, tables_dir))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents in no known language: those without letters, and
    those that no language fits better than another. If only one language or
    none is known, all texts with letters stay."""
    profiles = learned_profiles(spark, tables_dir)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    tie = 1.02 / len(profiles) if len(profiles) > 1 else 0
    return with_language(docs, profiles).where(f"lang_pred <> 'und' and score > {tie}").select(docs.columns)
