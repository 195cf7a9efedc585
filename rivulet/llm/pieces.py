"""Encoding texts into vocabulary pieces and back, with long texts in parallel.

The vocabulary is that of a byte-pair model, whose scores rank its merges: a
text starts as single characters, and of all neighbours that form a piece the
best-ranked pair is joined first, until no pair is left.

Long texts are cut into chunks of equal length and encoded by a parallel
max-plus scan. Two neighbouring pieces weigh 0 if their joined text is encoded
as just these two, else minus infinity; exactly one way to split a text then
weighs more than minus infinity, and it is the encoding. The state at a cut is
the piece that crosses it. Every chunk finds which states at its start lead to
which at its end, these matrices are multiplied in order, and each chunk traces
its own part of the one way that is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

CHUNK = 1 << 16
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LITERAL = "\uffff"  # not a character; stands for a space mark that is in the text itself


def read_vocabulary(path: str) -> dict:
    """Pieces with their ids and scores, and the ids of single bytes, from a
    SentencePiece model of type BPE."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {
        "pieces": {model.id_to_piece(i): (i, model.get_score(i)) for i in plain},
        "bytes": {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)},
    }


class PieceCoder:
    """Byte-pair segmentation with a vocabulary from ``read_vocabulary``.

    Spaces are written as a mark, and a text gets one in front. Characters
    without a piece are spelled in UTF-8 bytes, and so is a space mark that is
    in the text itself, so that it comes back.
    """

    def __init__(self, vocabulary: dict, most: int = 300_000) -> None:
        self.pieces, self.bytes = vocabulary["pieces"], vocabulary["bytes"]
        self.scores = {piece: score for piece, (_, score) in self.pieces.items()}
        self.spelled = {i: piece for piece, (i, _) in self.pieces.items()}
        self.values = {i: byte for byte, i in self.bytes.items()}
        self.encoded = {i: piece.encode("utf-8") for i, piece in self.spelled.items()}
        self.encoded |= {i: bytes([byte]) for i, byte in self.values.items()}
        self.mark = self.bytes.get(SPACE.encode("utf-8")[0])
        self.joined = {piece[n : n + 2] for piece in self.pieces for n in range(len(piece) - 1)}
        # No piece joins a mark to what stands before it, so words are independent.
        self.free = not any(pair[0] != SPACE and pair[1] == SPACE for pair in self.joined)
        self.longest = max(map(len, self.pieces), default=1)
        self.starts = {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.most = most

    @staticmethod
    def marked(text: str) -> str:
        return text.replace(SPACE, LITERAL).replace(" ", SPACE)

    def merged(self, text: str) -> list[str]:
        """The pieces of marked text: the best-scored pair of neighbours is
        joined first, of equal ones the leftmost."""
        return self._merged_short(text) if len(text) < 100 else self._merged_long(text)

    def _merged_short(self, text: str) -> list[str]:
        """Looks through all pairs for each merge."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(text, text[1:])]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _merged_long(self, text: str) -> list[str]:
        """Keeps the pairs in a heap, so that time hardly grows faster than
        the text."""
        parts, end = list(text), len(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = []
        for at in range(end - 1):
            found = self.pieces.get(text[at : at + 2])
            if found is not None:
                pairs.append((-found[1], at, text[at : at + 2]))
        heapify(pairs)
        while pairs:
            _, at, piece = heappop(pairs)
            right = after[at]
            if not parts[at] or right == end or parts[at] + parts[right] != piece:
                continue  # one of the two has been joined to another part
            parts[at], parts[right] = piece, ""
            after[at] = right = after[right]
            if right < end:
                before[right] = at
            for left, right in ((before[at], at), (at, right)):
                if left >= 0 and right < end:
                    both = parts[left] + parts[right]
                    found = self.pieces.get(both)
                    if found is not None:
                        heappush(pairs, (-found[1], left, both))
        return [part for part in parts if part]

    def ids(self, text: str) -> bytes:
        return self.spell(self.merged(text))

    def spell(self, parts: list[str]) -> bytes:
        ids: list[int] = []
        for piece in parts:
            found = self.pieces.get(piece)
            if found is None:
                ids.extend(self.bytes[b] for b in piece.replace(LITERAL, SPACE).encode("utf-8"))
            else:
                ids.append(found[0])
        return np.array(ids, "<u4").tobytes()

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """Cut marked text after ``size`` characters or at the next place that
        no piece can cross."""
        start = 0
        while start < len(text):
            end = start + size
            while end < len(text) and text[end - 1 : end + 1] in self.joined:
                end += 1
            yield text[start:end]
            start = end

    def fits(self, left: str, right: str) -> bool:
        """Whether the joined text of two pieces is encoded as these two; with
        nothing on the left, whether a piece is its own encoding."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= self.most:
                self.fitting.clear()
            known = self.fitting[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def following(self, text: str, at: int) -> Iterator[int]:
        """Where the pieces that start at a place end; single characters always count."""
        yield at + 1
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            part = text[at:end]
            if part not in self.starts:
                return
            if part in self.pieces and self.fits("", part):
                yield end

    def crossing(self, text: str, cut: int) -> list[tuple[int, int]]:
        """All pieces ``start, end`` that hold the character before a cut."""
        if not cut:
            return [(0, 0)]
        return [(at, end) for at in range(max(0, cut - self.longest), cut) for end in self.following(text, at) if end >= cut]

    def ways(self, text: str, first: list[tuple[int, int]], cut: int) -> list[dict[int, int]]:
        """For every end, the starts of the last pieces that lead there from the
        pieces ``first``, up to those that cross ``cut``. Bit ``n`` of a value
        tells that the way starts with the ``n``-th of them."""
        ends: list[dict[int, int]] = [{} for _ in range(len(text) + 1)]
        for n, (at, end) in enumerate(first):
            ends[end][at] = ends[end].get(at, 0) | 1 << n
        for at in range(min((end for _, end in first), default=cut), cut):
            if not ends[at]:
                continue
            for end in self.following(text, at):
                piece, bits = text[at:end], 0
                for start, own in ends[at].items():
                    if start == at or self.fits(text[start:at], piece):
                        bits |= own
                if bits:
                    ends[end][at] = ends[end].get(at, 0) | bits
        return ends

    def trace(self, text: str, first: tuple[int, int], last: tuple[int, int], cut: int) -> list[str]:
        """The pieces after ``first`` up to ``last``."""
        ends, parts, (start, end) = self.ways(text, [first], cut), [], last
        while end > first[1]:
            parts.append(text[start:end])
            before = (x for x in ends[start] if x == start or self.fits(text[x:start], parts[-1]))
            start, end = next(before, first[0]), start
        return parts[::-1]

    def encode_marked(self, text: str) -> bytes:
        found = []
        for word in WORD.findall(text) if self.free else [text]:
            ids = self.known.get(word)
            if ids is None:
                ids = b"".join(map(self._remembered, self.chunks(word, 1)))
                self._remember(word, ids)
            found.append(ids)
        return b"".join(found)

    def _remembered(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self.ids(part)
            self._remember(part, ids)
        return ids

    def _remember(self, part: str, ids: bytes) -> None:
        if len(part) < 40:
            if len(self.known) >= self.most:
                self.known.clear()
            self.known[part] = ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit numbers."""
        return self.encode_marked(SPACE + self.marked(text)) if text else b""

    def decode(self, ids: bytes) -> str:
        """The marked text that ids spell."""
        out, run = [], bytearray()
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.mark not in numbers:  # no space mark is spelled in bytes
            return b"".join(map(self.encoded.__getitem__, numbers)).decode("utf-8", "replace")
        for i in numbers:
            if i in self.values:
                run.append(self.values[i])
                continue
            if run:
                out.append(run.decode("utf-8", "replace").replace(SPACE, LITERAL))
                run.clear()
            out.append(self.spelled[i])
        return "".join(out) + run.decode("utf-8", "replace").replace(SPACE, LITERAL)

    @staticmethod
    def unmarked(text: str) -> str:
        return text.replace(SPACE, " ").replace(LITERAL, SPACE)


def _product(left: dict[tuple, set[tuple]], right: dict[tuple, set[tuple]]) -> dict[tuple, set[tuple]]:
    """Max-plus product of two matrices whose weights are 0, for the pairs they
    hold, and minus infinity."""
    found = {state: set().union(*(right.get(x, ()) for x in ends)) for state, ends in left.items()}
    return {state: ends for state, ends in found.items() if ends}


def crossed_states(matrices: list[dict[tuple, set[tuple]]]) -> list[tuple]:
    """The states of the one way through all chunks, at every cut from the
    start to the end."""
    start = {(0, 0): {(0, 0)}}
    reached = [next(iter(x.values())) for x in accumulate(matrices, _product, initial=start)]
    states = [min(reached[-1])]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        states.append(next(x for x in sorted(before) if states[-1] in matrix.get(x, ())))
    return states[::-1]


def encode_texts(
    docs: DataFrame, vocabulary: dict, id: str = "doc_id", text: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``id, row, chunk, ids`` with the piece ids of each text, little-endian
    32-bit numbers, the marked ``text`` they spell, and ``restored``: whether
    decoding them gives that text.

    A text of less than ``chunk`` characters gives one row. A longer one gives a
    row per chunk, worked on by different tasks; their ids in order are those
    of the whole text. ``row`` is the same for all chunks of one text and null
    for texts in one row, so texts whose id is null or repeated stay apart.
    Null and empty texts have no ids. Other columns are ignored. Chunks are at
    least as long as the longest piece.
    """
    space = Workspace(docs.sparkSession, "pieces")
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    own = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    out = f"id {kind}, row long, chunk int, text string, ids binary, restored boolean"
    longest = max(map(len, vocabulary["pieces"]), default=1)
    size = max(chunk, longest)

    def short(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(shipped.value)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at : at + 1000]
                ids = [coder.encode(x) for x in part["text"]]
                spelled = [SPACE + coder.marked(x) if x else "" for x in part["text"]]
                restored = [coder.decode(x) == y for x, y in zip(ids, spelled, strict=True)]
                yield pd.DataFrame(
                    {"id": part["id"], "row": None, "chunk": 0, "text": spelled, "ids": ids, "restored": restored}
                )

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Chunks with the characters around them that a crossing piece may hold."""
        for frame in frames:
            for name, row, text in zip(frame["id"], frame["row"], frame["text"], strict=True):
                marked = SPACE + PieceCoder.marked(text)
                cuts = range(0, len(marked), size)
                parts = [marked[max(0, cut - longest) : cut + size + longest] for cut in cuts]
                ends = [min(cut + size, len(marked)) - max(0, cut - longest) for cut in cuts]
                yield pd.DataFrame({"id": name, "row": row, "chunk": range(len(parts)), "text": parts, "cut": ends})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Which pieces across the start of a chunk lead to which across its
        end, as places relative to these two cuts."""
        coder = PieceCoder(shipped.value)
        for frame in frames:
            for row, number, text, end in zip(frame["row"], frame["chunk"], frame["text"], frame["cut"], strict=True):
                start = longest if number else 0
                first = coder.crossing(text, start)
                ways = coder.ways(text, first, end)
                pairs = [
                    (*first[n], at, to)
                    for to in range(end, len(text) + 1)
                    for at, bits in ways[to].items()
                    for n in range(len(first))
                    if at < end and bits >> n & 1
                ]
                moved = np.array(pairs, np.int32).reshape(-1, 4) - np.array([start, start, end, end], np.int32)
                yield pd.DataFrame({"row": [row], "chunk": [number], "pairs": [moved.tobytes()]})

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        """The states around each chunk of a text, from its small matrices."""
        frame, matrices = frame.sort_values("chunk"), []
        for pairs in frame["pairs"]:
            matrix: dict[tuple, set[tuple]] = {}
            for a, b, c, d in np.frombuffer(pairs, np.int32).reshape(-1, 4).tolist():
                matrix.setdefault((a, b), set()).add((c, d))
            matrices.append(matrix)
        states = crossed_states(matrices)
        around = [[*a, *b] for a, b in zip(states, states[1:], strict=False)]
        return pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "around": around})

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(shipped.value)
        for frame in frames:
            texts, ids = [], []
            for number, text, end, around in zip(frame["chunk"], frame["text"], frame["cut"], frame["around"], strict=True):
                start = longest if number else 0
                first, last = (around[0] + start, around[1] + start), (around[2] + end, around[3] + end)
                ids.append(coder.spell(coder.trace(text, first, last, end)))
                texts.append(text[first[1] : last[1]])
            restored = [coder.decode(x) == y for x, y in zip(ids, texts, strict=True)]
            yield frame[["id", "row", "chunk"]].assign(text=texts, ids=ids, restored=restored)

    is_long = F.length("text") >= chunk
    # Written first, as a task that runs again may number its rows differently
    long = space.keep(own.where(is_long).select("id", F.monotonically_increasing_id().alias("row"), "text"))
    long = long.mapInPandas(split, f"id {kind}, row long, chunk int, text string, cut int")
    long = space.keep(long.repartition("row", "chunk"))
    linked = long.select("row", "chunk", "text", "cut").mapInPandas(link, "row long, chunk int, pairs binary")
    around = linked.groupBy("row").applyInPandas(choose, "row long, chunk int, around array<int>")
    both = own.where(~is_long).mapInPandas(short, out)
    return both.unionByName(long.join(around, ["row", "chunk"]).mapInPandas(trace, out)).withColumnRenamed("id", id)


def decode_texts(encoded: DataFrame, vocabulary: dict) -> DataFrame:
    """Add ``decoded``, the marked text that each row's ``ids`` spell."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(shipped.value)
        for frame in frames:
            yield frame.assign(decoded=[coder.decode(x or b"") for x in frame["ids"]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInPandas(run, f"{schema}, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the piece vocabulary in ``tokenizer_dir`` (by
    default what ``TOKENIZER_DIR`` names) and decode it again: number and
    checksum of the ids, and whether the text came back."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(read_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id",
        "row",
        "chunk",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        "restored",
    )
