"""Packing tokenised documents into sequences of fixed length.

Items are packed best-fit, largest first, in cells of bounded size. Nearly
full bins leave at once. What is left of neighbouring cells meets in the next
round, where underfull bins are themselves the items, up a tree until one cell
remains. After a best-fit pass all bins of a cell but one are more than half
full, and two such bins never fit together; so only the emptiest bins of each
cell go up, a fixed number, and the top of the tree stays small at any size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.grouped import bounds, map_groups
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

CELL = 50_000
FAN = 8
NEARLY_FULL = 0.98

# How the byte-level BPE vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Token ids of words that follow a space, as little-endian bytes. Words
    repeat, so most are looked up; the memory it takes is bounded."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], most: int = 300_000) -> None:
        import tiktoken

        self.coder = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.most = most

    def encode(self, text: str) -> bytes:
        return np.array(self.coder.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) >= self.most:
            self.clear()
        if len(word) < 40:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """A space before a word always starts a new token, so words can be
        encoded one by one unless white space meets white space."""
        first, *rest = text.split(" ")
        if not all(rest) or first[-1:].isspace() or any(w[0].isspace() or w[-1].isspace() for w in rest):
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(id) for token, id in map(bytes.split, lines)}


def token_pieces(
    docs: DataFrame,
    ranks: dict[bytes, int],
    special: dict[str, int],
    end: int,
    length: int = 1024,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``length``.

    Every text ends with the token ``end``; null counts as empty. All pieces
    of a long text but the first have the full length. Returns ``id``,
    ``piece`` from 0, ``start`` and ``length`` in tokens, and ``ids``, the
    piece's tokens as little-endian 32-bit numbers.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(vocabulary.value, special)
        stop = np.array([end], "<u4").tobytes()
        for frame in frames:
            for begin in range(0, len(frame), 500):
                rows = []
                for name, text in zip(frame[id][begin : begin + 500], frame["text"][begin : begin + 500], strict=True):
                    ids = words.text(text or "") + stop
                    at, to = 0, (len(ids) // 4 - 1) % length + 1
                    piece = 0
                    while at < to:
                        rows.append((name, piece, at, to - at, ids[4 * at : 4 * to]))
                        at, to, piece = to, min(to + length, len(ids) // 4), piece + 1
                yield pd.DataFrame(rows, columns=[id, "piece", "start", "length", "ids"])

    own = docs.select(F.col(id), F.col(text).alias("text"))
    return own.mapInPandas(cut, f"`{id}` {kind}, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items, largest first, where they leave the least room. Returns each
    item's bin and offset, and how full each bin is."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, n = capacity, n, n + 1
        bins[item], offsets[item] = own, capacity - room
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    used = np.zeros(n, np.int64)
    np.add.at(used, bins, sizes)
    return bins, offsets, used


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, rows of ``length``
    tokens from 1 to ``capacity``, so that few sequences hold them all.

    Sequences are filled without gaps from offset 0. Other columns pass
    through; columns of the added names are replaced. An empty table stays
    empty.
    """
    space = Workspace(pieces.sparkSession, "packing")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    spread = F.floor(F.rand(7) * F.lit(1 << 40)).cast("long")
    items = space.keep(pieces.select(*columns, spread.alias("cell")))
    cells = max(1, -(-items.count() // CELL))
    items = items.withColumn("cell", F.pmod("cell", F.lit(cells)))
    items = items.withColumn("sequence_id", F.lit(None).cast("long")).withColumn("offset", F.lit(0).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + ", up boolean"
    done, level = [], 0
    while True:
        placed = space.keep(map_groups(items, "cell", _packer(length, capacity, level, last=cells == 1), schema))
        done.append(placed.where("not up").drop("up", "cell"))
        if cells == 1:
            break
        items = placed.where("up").drop("up").withColumn("cell", F.expr(f"cell div {FAN}"))
        cells, level = -(-cells // FAN), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _packer(length: str, capacity: int, level: int, last: bool):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = bounds(frame["cell"].to_numpy())
        return pd.concat([one(frame.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows[length].to_numpy()
        if level:
            _, item = np.unique(rows["sequence_id"].to_numpy(np.int64), return_inverse=True)
        else:
            item = np.arange(len(rows))
        whole = np.bincount(item, sizes).astype(np.int64)
        bins, shifts, used = best_fit(whole, capacity)
        up = np.zeros(len(used), bool)
        if not last:
            emptiest = np.argsort(used, kind="stable")[: FAN + 1]
            up[emptiest[used[emptiest] < NEARLY_FULL * capacity]] = True
        cell = int(rows["cell"].iloc[0])
        return rows.assign(
            sequence_id=(level << 58 | cell << 24) + bins[item],
            offset=rows["offset"].to_numpy() + shifts[item],
            up=up[bins[item]],
        )

    return run


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1024 tokens of the byte-level BPE
    vocabulary in ``tokenizer_dir`` (by default what ``TOKENIZER_DIR`` names),
    with a checksum of every piece's tokens."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = token_pieces(docs, ranks, {"<|endoftext|>": len(ranks)}, end=2)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))


def packed_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what earlier steps kept of the documents."""
    return packed(docs)
