"""Quality of texts by a factorisation machine.

A text is described by its hashed words, by statistics of its structure (case,
symbols, lines, repeats) and by metadata such as its stated length. Each
feature has a weight and a short vector, and the product of two features'
vectors is the weight of their pair. The sum over all pairs equals half of the
squared sum of the vectors less the sum of their squares, so a text is scored in
time linear in its features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.resampling import words
from rivulet.llm.samples import bounded_sample, is_held_out
from rivulet.sources.tables import read_table

HASHED = 1 << 13
BINS = 8
RANK = 8

# One letter for each kind of byte: upper, lower, digit, white space, punctuation, other symbols, beyond ASCII
KINDS = bytes(
    ord("U" if 65 <= c <= 90 else "l" if 97 <= c <= 122 else "d" if 48 <= c <= 57 else "s" if chr(c) in " \t\r\n"
        else "p" if chr(c) in ".,;:'\"?()-" else "o" if c < 128 else "h")
    for c in range(256)
)


def structure(text: str | None) -> list[float]:
    """Statistics of a whole text; all are 0 for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = data.translate(KINDS)
    size = max(1, len(data))
    parts, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    letters = kinds.count(b"U") + kinds.count(b"l")
    repeated = sum(n - 1 for n in Counter(lines).values())
    return [
        np.log1p(len(data)),
        kinds.count(b"U") / max(1, letters),
        kinds.count(b"d") / size,
        kinds.count(b"s") / size,
        kinds.count(b"p") / size,
        kinds.count(b"o") / size,
        len(data) / max(1, len(parts)),
        len(set(parts)) / max(1, len(parts)),
        len(parts) / max(1, len(lines)),
        repeated / max(1, len(lines)),
    ]


class Machine:
    """Weights of a factorisation machine over hashed words and binned numbers.

    ``borders`` holds for every number the limits between its bins. Words share
    one unit of length, as do the numbers, so long texts weigh no more."""

    def __init__(self, borders: np.ndarray, seed: int = 1) -> None:
        self.borders = borders
        size = HASHED + len(borders) * (BINS + 1)
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    @classmethod
    def restored(cls, state: dict) -> Machine:
        machine = cls.__new__(cls)
        vars(machine).update(state)
        return machine

    def features(self, hashed: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids of a text and their values; nan has a bin of its own."""
        bins = np.where(np.isnan(numbers), BINS, (numbers[:, None] > self.borders).sum(axis=1))
        ids = np.concatenate((hashed, HASHED + np.arange(len(bins)) * (BINS + 1) + bins))
        values = np.repeat([max(1, len(hashed)) ** -0.5, len(bins) ** -0.5], [len(hashed), len(bins)])
        return ids, values.astype(np.float32)

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Scores from 0 to 1 of texts given by their features."""
        ids = np.concatenate([ids for ids, _ in texts])
        values = np.concatenate([values for _, values in texts])
        starts = np.cumsum([0, *(len(ids) for ids, _ in texts[:-1])])
        vectors = self.vectors[ids] * values[:, None]
        pairs = np.add.reduceat(vectors, starts) ** 2 - np.add.reduceat(vectors**2, starts)
        linear = np.add.reduceat(self.weights[ids] * values, starts)
        return 1 / (1 + np.exp(-(self.bias + linear + pairs.sum(axis=1) / 2).astype(np.float64)))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64) -> None:
        """Logistic loss, Adam steps over shuffled batches."""
        order = np.random.default_rng(0)
        held = [np.zeros_like(self.weights), np.zeros_like(self.vectors), np.zeros(1, np.float32)]
        means, squares, step = [x.copy() for x in held], [x.copy() for x in held], 0
        for _ in range(epochs):
            for chosen in np.array_split(order.permutation(len(texts)), -(-len(texts) // batch)):
                x = np.zeros((len(chosen), len(self.weights)), np.float32)
                for row, at in enumerate(chosen):
                    x[row, texts[at][0]] = texts[at][1]
                sums, squared = x @ self.vectors, x * x
                raw = self.bias + x @ self.weights + (sums**2 - squared @ self.vectors**2).sum(axis=1) / 2
                off = ((1 / (1 + np.exp(-raw)) - labels[chosen]) / len(chosen)).astype(np.float32)
                slopes = [
                    off @ x + 1e-5 * self.weights,
                    x.T @ (off[:, None] * sums) - self.vectors * (off @ squared)[:, None] + 1e-5 * self.vectors,
                    off.sum(keepdims=True),
                ]
                step += 1
                moves = []
                for slope, mean, square in zip(slopes, means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    moves.append(0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
                self.weights -= moves[0]
                self.vectors -= moves[1]
                self.bias -= float(moves[2][0])


def described(batch: pa.RecordBatch, metadata: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed words of each text in a batch, and its numbers."""
    stated = [np.log1p(np.maximum(0, batch.column(x).to_numpy(zero_copy_only=False).astype(float))) for x in metadata]
    for row, text in enumerate(batch.column("text").to_pylist()):
        hashed = np.unique(np.fromiter(map(crc32, set(words(text))), np.int64) % HASHED)
        yield hashed, np.array([*structure(text), *(x[row] for x in stated)])


def learned_machine(examples: DataFrame, metadata: list[str]) -> Machine:
    """A machine fitted to ``examples(text, label, ...)``, which the driver reads
    as features: bound their number before."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(described(batch, metadata))
            hashed = pa.array([x.astype("<i4").tobytes() for x, _ in found], pa.binary())
            columns = [batch.column("label"), hashed, pa.array([x for _, x in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "hashed", "numbers"])

    rows = examples.mapInArrow(describe, "label int, hashed binary, numbers array<double>").collect()
    if not rows:
        return Machine(np.zeros((0, BINS - 1)))
    rows.sort(key=lambda row: (row["label"], bytes(row["hashed"])))  # the same model whatever the order of arrival
    numbers = np.array([row["numbers"] for row in rows])
    borders = np.nanquantile(np.where(np.isnan(numbers).all(axis=0), 0, numbers), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    machine = Machine(borders)
    texts = [machine.features(np.frombuffer(row["hashed"], "<i4").astype(np.int64), own) for row, own in zip(rows, numbers, strict=True)]
    machine.fit(texts, np.array([row["label"] for row in rows], np.float32))
    return machine


def quality(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: tuple[str, ...] = (),
    max_examples: int = 6_000,
) -> DataFrame:
    """Score every whole text: one row per row of ``docs`` with its id and
    ``score``, from 0 to 1 and higher where label 1 is likelier.

    ``labels(id, label)`` marks the examples among ``docs``; rows with a null id
    or label are skipped, and of an id labelled twice the larger label counts.
    About ``max_examples`` of them are learned from if there are more.
    ``metadata`` names numeric columns that count as features; a null there is a
    feature of its own. Null and empty texts are scored by their structure.
    Without examples every score is 0.5. Other columns are ignored.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    marked = bounded_sample(marked.groupBy(id).agg(F.max(label).cast("int").alias("label")), id, max_examples)
    stated = [f"stated {n}" for n in range(len(metadata))]
    own = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"),
        *(F.col(name).cast("double").alias(x) for name, x in zip(metadata, stated, strict=True)),
    )
    examples = own.join(F.broadcast(marked.withColumnRenamed(id, "id")), "id")  # the sample bounds its size
    shipped = docs.sparkSession.sparkContext.broadcast(vars(learned_machine(examples, stated)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine.restored(shipped.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                if len(machine.borders):
                    scores = machine.scores([machine.features(*own) for own in described(batch, stated)])
                else:
                    scores = np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are
    not held out."""
    held_out = is_held_out("doc_id", 3, 1)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality(read_table(spark, tables_dir, "documents"), labels, metadata=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
