"""Stateful per-key processors for ``applyInPandasWithState``.

Each factory returns ``(func, output_schema, state_schema)``. ``func``
gathers all of a key's rows in the micro-batch, drops rows whose order value
is not beyond the key's last processed one (re-deliveries; with
``on_late="fail"`` a strictly older row raises instead), sorts the rest by
order, applies the operator, and stores the new state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from rivulet.operators.frequent import misra_gries_update, summary_advance


def _fresh_rows(pdfs: Iterator[pd.DataFrame], order: str, last, on_late: str) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    pdf = pdf.drop_duplicates(order).sort_values(order, kind="mergesort").reset_index(drop=True)
    if last is not None:
        if on_late == "fail" and bool((pdf[order] < last).any()):
            raise ValueError(f"row older than the key's last processed {order} {last}")
        pdf = pdf[pdf[order] > last].reset_index(drop=True)
    return pdf


def _key_frame(key: tuple, names: Sequence[str], n: int) -> dict:
    return {name: [value] * n for name, value in zip(names, key)}


def frequent_items_processor(
    keys: Sequence[str],
    order: str,
    item: str,
    k: int,
    key_types: Sequence[str],
    item_type: str,
    carry: Sequence[tuple[str, str]] = (),
    emit: str = "trace",
    on_late: str = "drop",
):
    """Misra-Gries summary per key. ``emit="trace"`` yields every live
    counter after each row (``keys..., order, carry..., item, count``);
    ``emit="summary"`` yields the whole summary as a map after each row
    (``keys..., order, counts``)."""
    keys, carry = list(keys), list(carry)
    cap = k - 1
    key_fields = [f"`{n}` {t}" for n, t in zip(keys, key_types)]
    carry_names = [c for c, _ in carry]
    if emit == "trace":
        fields = [*key_fields, f"`{order}` BIGINT", *[f"`{c}` {t}" for c, t in carry], f"`{item}` {item_type}", "count BIGINT"]
    elif emit == "summary":
        fields = [*key_fields, f"`{order}` BIGINT", f"counts MAP<{item_type}, BIGINT>"]
    else:
        raise ValueError(emit)
    output_schema = ", ".join(fields)
    state_schema = f"last BIGINT, items ARRAY<{item_type}>, counts ARRAY<BIGINT>"

    def func(key, pdfs, state):
        if state.exists:
            last, st_items, st_counts = state.get
            counters = dict(zip(st_items, st_counts))
        else:
            last, counters = None, {}
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        items = pdf[item].tolist()
        if emit == "trace":
            counters, idx, out_items, out_counts = summary_advance(items, counters, cap, True)
            out = pdf[[order, *carry_names]].iloc[idx].reset_index(drop=True)
            for name, value in zip(keys, key):
                out[name] = value
            out[item] = out_items
            out["count"] = np.asarray(out_counts, dtype=np.int64)
            out = out[[*keys, order, *carry_names, item, "count"]]
        else:
            maps = []
            for x in items:
                misra_gries_update(counters, x, cap)
                maps.append(dict(counters))
            out = pd.DataFrame({**_key_frame(key, keys, len(pdf)), order: pdf[order].to_numpy(), "counts": maps})
        state.update((int(pdf[order].iloc[-1]), list(counters.keys()), [int(c) for c in counters.values()]))
        if len(out):
            yield out

    return func, output_schema, state_schema


def probe_processor(
    key: str,
    key_type: str,
    order: str,
    kind: str,
    reading: str,
    reading_kind: int = 0,
    max_kind: int = 1,
    count_kind: int = 2,
    on_late: str = "drop",
):
    """Readings update ``(count, max)`` silently; probes are answered from
    the state before them: ``key, order, kind, answer``."""
    output_schema = f"`{key}` {key_type}, `{order}` BIGINT, `{kind}` INT, answer BIGINT"
    state_schema = "last BIGINT, count BIGINT, max BIGINT"

    def func(key_value, pdfs, state):
        last, count, top = state.get if state.exists else (None, 0, None)
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        kinds = pd.to_numeric(pdf[kind]).to_numpy(dtype=float)
        values = pd.to_numeric(pdf[reading]).to_numpy(dtype=float)
        is_r = (kinds == reading_kind) & ~np.isnan(values)
        counts = count + np.cumsum(is_r.astype(np.int64))
        seeded = np.where(is_r, values, -np.inf)
        running_max = np.maximum.accumulate(seeded)
        if top is not None:
            running_max = np.maximum(running_max, float(top))
        probes = (kinds == max_kind) | (kinds == count_kind)
        answers = np.where(kinds == max_kind, running_max, counts.astype(float))
        answers = [None if np.isinf(a) else int(a) for a in answers[probes]]
        out = pd.DataFrame(
            {
                key: [key_value[0]] * int(probes.sum()),
                order: pdf[order].to_numpy()[probes],
                kind: kinds[probes].astype(np.int32),
                "answer": pd.array(answers, dtype="Int64"),
            }
        )
        new_max = running_max[-1]
        state.update((int(pdf[order].iloc[-1]), int(counts[-1]), None if np.isinf(new_max) else int(new_max)))
        if len(out):
            yield out

    return func, output_schema, state_schema


def histogram_processor(
    key: str, key_type: str, order: str, value: str, value_type: str, max_entries: int, on_late: str = "drop"
):
    """Exact value-to-count map per key, emitted after every row:
    ``key, order, counts``. A map beyond ``max_entries`` entries fails the
    query instead of growing without bound."""
    output_schema = f"`{key}` {key_type}, `{order}` BIGINT, counts MAP<{value_type}, BIGINT>"
    state_schema = f"last BIGINT, values ARRAY<{value_type}>, counts ARRAY<BIGINT>"

    def func(key_value, pdfs, state):
        if state.exists:
            last, st_values, st_counts = state.get
            counts = dict(zip(st_values, st_counts))
        else:
            last, counts = None, {}
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        maps = []
        for v in pdf[value].tolist():
            counts[v] = counts.get(v, 0) + 1
            if len(counts) > max_entries:
                raise ValueError(f"histogram of {key}={key_value[0]} exceeds {max_entries} entries")
            maps.append(dict(counts))
        out = pd.DataFrame({key: [key_value[0]] * len(pdf), order: pdf[order].to_numpy(), "counts": maps})
        state.update((int(pdf[order].iloc[-1]), list(counts.keys()), [int(c) for c in counts.values()]))
        yield out

    return func, output_schema, state_schema


def segment_processor(
    key: str, key_type: str, order: str, value: str, delimiter: int = 1, carry: Sequence[tuple[str, str]] = (), on_late: str = "drop"
):
    """Buffer values until ``delimiter``; a delimiter closes a non-empty
    buffer into ``key, order, carry..., segment`` (each value followed by a
    space). Open buffers live in state across micro-batches."""
    carry = list(carry)
    carry_names = [c for c, _ in carry]
    output_schema = ", ".join(
        [f"`{key}` {key_type}", f"`{order}` BIGINT", *[f"`{c}` {t}" for c, t in carry], "segment STRING"]
    )
    state_schema = "last BIGINT, buffer ARRAY<BIGINT>"

    def func(key_value, pdfs, state):
        if state.exists:
            last, buffer = state.get
            buffer = list(buffer)
        else:
            last, buffer = None, []
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        idx, texts = [], []
        for i, v in enumerate(pdf[value].tolist()):
            if v == delimiter:
                if buffer:
                    idx.append(i)
                    texts.append("".join(f"{b} " for b in buffer))
                    buffer = []
            else:
                buffer.append(int(v))
        out = pdf[[order, *carry_names]].iloc[idx].reset_index(drop=True)
        out.insert(0, key, [key_value[0]] * len(out))
        out["segment"] = texts
        state.update((int(pdf[order].iloc[-1]), buffer))
        if len(out):
            yield out

    return func, output_schema, state_schema


def redelivery_filter(keys: Sequence[str], order: str, schema: str, on_late: str = "drop"):
    """Pass rows through once: per key, only rows beyond the last processed
    order value (for example per topic partition, beyond the last offset)."""
    keys = list(keys)
    state_schema = "last BIGINT"

    def func(key, pdfs, state):
        last = state.get[0] if state.exists else None
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        state.update((int(pdf[order].iloc[-1]),))
        yield pdf

    return func, schema, state_schema


def running_aggregates_processor(
    keys: Sequence[str],
    order: str,
    key_types: Sequence[str],
    aggs: Sequence[tuple[str, str, str]],
    passthrough: Sequence[tuple[str, str]] = (),
    on_late: str = "drop",
):
    """Running ``sum``, ``max`` or ``min`` of integer columns per key, one
    output row per new input row: ``keys..., order, passthrough..., names``.
    ``aggs`` lists ``(name, kind, column)``; NULL values are ignored, and a
    running value over only NULLs is NULL, as in the batch operator."""
    keys, passthrough, aggs = list(keys), list(passthrough), list(aggs)
    pass_names = [c for c, _ in passthrough]
    output_schema = ", ".join(
        [*[f"`{n}` {t}" for n, t in zip(keys, key_types)], f"`{order}` BIGINT",
         *[f"`{c}` {t}" for c, t in passthrough], *[f"`{name}` BIGINT" for name, _, _ in aggs]]
    )
    state_schema = "last BIGINT, " + ", ".join(f"a{i} BIGINT" for i in range(len(aggs)))

    def func(key, pdfs, state):
        if state.exists:
            last, *acc = state.get
        else:
            last, acc = None, [None] * len(aggs)
        pdf = _fresh_rows(pdfs, order, last, on_late)
        if pdf.empty:
            return
        out = pd.DataFrame({**_key_frame(key, keys, len(pdf)), order: pdf[order].to_numpy()})
        for c in pass_names:
            out[c] = pdf[c].to_numpy()
        new_acc = []
        for (name, kind, column), start in zip(aggs, acc):
            values = pd.to_numeric(pdf[column]).to_numpy(dtype=float)
            if kind == "sum":
                run = np.cumsum(np.nan_to_num(values, nan=0.0))
                seen = np.cumsum(~np.isnan(values)) > 0
                if start is not None:
                    run, seen = run + start, np.ones(len(run), dtype=bool)
                result = np.where(seen, run, np.nan)
            elif kind in ("max", "min"):
                fill = -np.inf if kind == "max" else np.inf
                acc_fn = np.maximum if kind == "max" else np.minimum
                result = acc_fn.accumulate(np.where(np.isnan(values), fill, values))
                if start is not None:
                    result = acc_fn(result, float(start))
                result = np.where(np.isinf(result), np.nan, result)
            else:
                raise ValueError(f"unsupported running aggregate {kind!r}")
            out[name] = pd.array([None if np.isnan(v) else int(v) for v in result], dtype="Int64")
            new_acc.append(None if np.isnan(result[-1]) else int(result[-1]))
        state.update((int(pdf[order].iloc[-1]), *new_acc))
        yield out

    return func, output_schema, state_schema
