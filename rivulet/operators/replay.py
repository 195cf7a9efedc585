"""Parallel replay of an ordered Misra-Gries summary.

An ordered summary is a deterministic state machine over each key's rows,
so a key holding a large share of the stream would otherwise run on one
task. The replay cuts the rows of such keys into blocks of similar row counts,
deals all rows once by key and block, and runs in three passes:

1. **Speculate** (parallel over key and block): run each block from guessed
   starts; keep the end state of each guess and the block's first ``prefix``
   items.
2. **Chain** (an ordered scan over the block summaries, one key at a time,
   state carried across Arrow batches): the true start of a key's first
   block is empty; for each next block, run its prefix from both the true
   start and a guess. Once the two summaries coincide they stay equal, so
   the block's true end is that of the guess. A block that no guess fits
   within the prefix starts a *tail*: it and all later blocks of the key are
   replayed as one sequential segment, so the result stays exact.
3. **Replay** (parallel over key and segment): run every block (or tail)
   from its true start, emitting the trace or the final summary.

Two things make guesses fit. Over many different items a summary of ``k - 1``
counters fills up and empties again every ``k`` rows, so guesses start at the
block's first row that has a multiple of ``k`` of its key's rows before it, and
an empty start is in phase. An item that makes up more than a ``k``-th of a
block never loses its counter there, so a guess holds it at a count of which
only the changes matter; the other counters start empty, or taken by an item
that does not occur. The true count is added afterwards, if its lowest point in
the block stays above zero.

Passes 1 and 3 read the same dealt rows, and only tails are shuffled again.
Pass 1 skips keys that are a single block. Pass 2 touches ``prefix`` items per
block, a small fraction of the rows. What is known of each block is broadcast,
so callers choose ``block_rows`` such that the number of blocks stays bounded.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.frequent import _summary_scan, _type_of, misra_gries_update, summary_advance
from rivulet.operators.joins import join_group_facts
from rivulet.operators.running import BLOCK, running_aggregates, suggest_block_span, with_block
from rivulet.operators.scan import deal_by_key, ordered_scan

SEGMENT = "_seg"
PIECES_PER_TASK = 1 << 10
_IN_TAIL = "_in_tail"
_FIRST = "_first"
_START_ITEMS = "_start_items"
_START_COUNTS = "_start_counts"
_SEED = "_seed"
_ONE = "_one"


HELD = 1 << 40  # more than any block has rows


NOTHING = ("no item",)  # items are single values, so none equals this


def _guesses(items: list, k: int) -> list[tuple[dict, dict, dict]]:
    """What a block does from each guessed start: the start, the end and the
    lowest count of every held item on the way."""
    often = [x for x, n in Counter(items).most_common(k - 1) if n * k > len(items)]
    starts = [{}]
    for size in range(1, len(often) + 1):
        for held in combinations(often, size):
            starts.append({x: HELD for x in held})
            if size < k - 1:
                starts.append({**starts[-1], NOTHING: 1})
    found = []
    found.append(({}, summary_advance(items, {}, k - 1, False)[0], {}))
    for start in starts[1:]:
        counters, lowest = dict(start), {x: n for x, n in start.items() if n == HELD}
        for x in items:
            misra_gries_update(counters, x, k - 1)
            if x not in lowest:
                for held in lowest:
                    if counters[held] < lowest[held]:
                        lowest[held] = counters[held]
        if NOTHING not in counters:
            found.append((start, counters, lowest))
    return found


def _speculate(keys: list[str], item: str, order: str, k: int, prefix: int):
    sentinel = object()

    def process(runs):
        current, first, rows = sentinel, None, []
        out = []

        def done():
            lead = -current[-1] % k  # rows up to the next multiple of k
            led = rows[lead:]
            # A key's first block starts empty
            guesses = _guesses(led, k) if current[-1] else [({}, summary_advance(led, {}, k - 1, False)[0], {})]
            out.append((*current, first, pickle.dumps((rows[:lead], led[:prefix], len(led), guesses))))

        for key, pdf, start, end in runs:
            if key != current:
                if current is not sentinel:
                    done()
                current, first, rows = key, pdf[order].iloc[start], []
            rows.extend(pdf[item].iloc[start:end].tolist())
        if current is not sentinel:
            done()
        if out:
            yield pd.DataFrame(out, columns=[*keys, BLOCK, _FIRST, "_spec"])

    return process


def block_end(state: dict, head: list, rows: int, guesses: list[tuple[dict, dict, dict]], capacity: int) -> dict | None:
    """The summary after a block that starts with ``state``, from the first
    guess that meets the true run within ``head``; None if none does."""
    for start, end, lowest in guesses:
        if not lowest.keys() <= state.keys():
            continue
        true, guess = dict(state), dict(start)
        for x in [*head, None]:
            same = true.keys() == guess.keys() and all(true[y] == n for y, n in guess.items() if y not in lowest)
            if same:
                apart = {y: true[y] - guess[y] for y in lowest}
                if all(lowest[y] + apart[y] > 0 for y in lowest):
                    return {y: n + apart.get(y, 0) for y, n in end.items()}
                break
            if x is None:
                break
            misra_gries_update(true, x, capacity)
            misra_gries_update(guess, x, capacity)
    if len(head) >= rows:
        return summary_advance(head, dict(state), capacity, False)[0]
    return None


def _chain(keys: list[str], capacity: int):
    """Scan process over block summaries sorted by key and block: carries the
    key's true state from block to block, so no key's blocks are ever held
    together in memory."""
    sentinel = object()

    def process(runs):
        current, state, tail = sentinel, {}, None
        out = []
        for key, pdf, start, end in runs:
            if key != current:
                current, state, tail = key, {}, None
            part = pdf.iloc[start:end]
            for blk, first, spec in zip(part[BLOCK].tolist(), part[_FIRST].tolist(), part["_spec"], strict=True):
                if tail is not None:
                    out.append((*key, blk, tail, True, first, [], []))
                    continue
                lead, *led = pickle.loads(spec)
                after = block_end(summary_advance(lead, dict(state), capacity, False)[0], *led, capacity)
                out.append((*key, blk, blk, after is None, first, list(state), [int(c) for c in state.values()]))
                if after is None:
                    tail = blk
                else:
                    state = after
        if out:
            yield pd.DataFrame(out, columns=[*keys, BLOCK, SEGMENT, _IN_TAIL, _FIRST, _START_ITEMS, _START_COUNTS])

    return process


def block_starts(
    src: DataFrame, item: str, order: str, k: int, keys: list[str], prefix: int, borders: DataFrame | None = None
) -> DataFrame:
    """For each block of ``src``, the segment it belongs to, its first place in
    the order and the true summary at its start. Given the ``borders`` of
    :func:`block_borders`, keys that are a single block are left out."""
    item_type, order_type = _type_of(src, item), _type_of(src, order)
    key_fields = [f"`{c}` {_type_of(src, c)}" for c in keys]
    rows = deal_by_key(src, [*keys, BLOCK])
    if borders is not None:
        # By the size, which needs the same columns as other uses of the borders
        rows = join_group_facts(rows, F.broadcast(borders), keys).where(F.size("_at") > 0).drop("_at", "_before")
    schema = [*key_fields, f"`{BLOCK}` BIGINT", f"{_FIRST} {order_type}", "_spec BINARY"]
    specs = ordered_scan(rows, [*keys, BLOCK], order, _speculate(keys, item, order, k, prefix), ", ".join(schema), dealt=True)
    schema = [*key_fields, f"`{BLOCK}` BIGINT", f"`{SEGMENT}` BIGINT", f"{_IN_TAIL} BOOLEAN", f"{_FIRST} {order_type}"]
    schema += [f"{_START_ITEMS} ARRAY<{item_type}>", f"{_START_COUNTS} ARRAY<BIGINT>"]
    return ordered_scan(specs, keys, BLOCK, _chain(keys, k - 1), ", ".join(schema))


def block_borders(
    src: DataFrame, keys: list[str], order: str, k: int, block_rows: int, places: DataFrame | None = None
) -> DataFrame:
    """Where to cut the keys that have more rows than a block: for each, the
    places in ``order`` at which its blocks start, and how many of its rows
    come before each. The first block, before all of them, is not listed.

    Rows are counted in pieces of the order, and blocks are whole pieces. How
    rows lie along the order is seen from ``places``, if given."""
    piece_rows = max(k, block_rows // 4)
    span = suggest_block_span((src if places is None else places).select(order), order, piece_rows)
    pieces = with_block(src.select(*keys, order), order, span).groupBy(*keys, F.col(BLOCK).alias("_piece"))
    pieces = pieces.agg(F.count("*").alias("_rows"), F.min(order).alias("_first"))
    # The greatest start so far is the piece's own. Taken as a running maximum,
    # it is needed wherever the counts are, so all uses share one shuffle.
    upto = {"_upto": ("sum", F.col("_rows")), "_at": ("max", F.col("_first"))}
    pieces = running_aggregates(pieces, keys, "_piece", upto, PIECES_PER_TASK)
    before = F.col("_upto") - F.col("_rows")
    blocks = pieces.groupBy(*keys, F.floor(before / max(k, block_rows - piece_rows)).alias(BLOCK))
    starts = blocks.agg(F.min(F.struct("_at", before.alias("_before"))).alias("_start")).where(F.col(BLOCK) > 0)
    starts = starts.groupBy(*keys).agg(F.array_sort(F.collect_list("_start")).alias("_starts"))
    return starts.select(*keys, "_starts._at", "_starts._before")


def numbered_blocks(
    src: DataFrame, keys: list[str], order: str, k: int, block_rows: int, borders: DataFrame | None = None
) -> DataFrame:
    """Add the block of each row, named by how many of its key's rows come
    before the block. ``borders`` are those of :func:`block_borders`."""
    if borders is None:
        borders = block_borders(src, keys, order, k, block_rows)
    rows = with_block(join_group_facts(src, F.broadcast(borders), keys), order, F.col("_at"))
    before = F.coalesce(F.get("_before", (F.col(BLOCK) - 1).cast("int")), F.lit(0).cast("bigint"))
    return rows.withColumn(BLOCK, before).drop("_at", "_before")


def replay_summaries(
    df: DataFrame,
    item: str,
    order: str,
    k: int,
    keys: Sequence[str],
    block_rows: int,
    carry: Sequence[str] = (),
    final_only: bool = False,
    prefix: int = 512,
    places: DataFrame | None = None,
) -> DataFrame:
    """The ordered Misra-Gries trace (or final summary) per key, computed in
    parallel over blocks of about ``block_rows`` rows; identical to one
    sequential pass per key. ``places`` is any table that holds the order values
    of ``df``, such as the files it comes from, and is cheaper to read."""
    keys, carry = list(keys), list(carry)
    src = df.where(F.col(item).isNotNull()).select(*keys, order, *carry, item)
    if not keys:
        src = src.withColumn(_ONE, F.lit(0))
    group_keys = keys or [_ONE]
    borders = block_borders(src, group_keys, order, k, block_rows, places)
    src = numbered_blocks(src, group_keys, order, k, block_rows, borders)
    starts = block_starts(src, item, order, k, group_keys, prefix, borders)

    # Rows learn their segment from one small row for each block
    if final_only:
        starts = starts.withColumn("_last", F.max(SEGMENT).over(Window.partitionBy(*group_keys)))
    rows = join_group_facts(deal_by_key(src, [*group_keys, BLOCK]), F.broadcast(starts), [*group_keys, BLOCK])
    if final_only:
        rows = rows.where(F.coalesce(F.col(SEGMENT) == F.col("_last"), F.lit(True)))
    seeds = F.arrays_zip(F.col(_START_ITEMS).alias(item), F.col(_START_COUNTS).alias(_SEED))
    itself = F.array(F.struct(item, F.lit(None).cast("bigint").alias(_SEED)))
    seeded = F.when(F.col(order) == F.col(_FIRST), F.concat(seeds, itself)).otherwise(itself)

    def replay(rows: DataFrame, unit: str, dealt: bool) -> DataFrame:
        """The scan of each ``unit``, in which a row for each counter of the
        summary at its start comes before the data."""
        rows = rows.select(*group_keys, unit, order, *carry, F.inline(seeded))
        rows = rows.withColumn("_is_data", F.col(_SEED).isNull().cast("int"))
        emitted = group_keys if final_only else [*group_keys, order, *carry]
        schema = ", ".join([*[f"`{c}` {_type_of(src, c)}" for c in [*emitted, item]], "count BIGINT"])
        scan = _summary_scan(group_keys, item, order, carry, k - 1, final_only, True)
        return ordered_scan(rows, [*group_keys, unit], ["_is_data", order], scan, schema, dealt)

    in_tail = F.coalesce(_IN_TAIL, F.lit(False))
    out = replay(rows.where(~in_tail), BLOCK, True).union(replay(rows.where(in_tail), SEGMENT, False))
    return out if keys else out.drop(_ONE)
