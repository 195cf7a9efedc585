"""Plain-Python versions of the order-dependent jobs, used as the yardstick
where SQL cannot state the result. They read the tables with pandas and
loop row by row."""

from __future__ import annotations

import os
import re

import pandas as pd

PLAIN = re.compile(r"[+-]?[0-9]+")


def parse(line):
    if line is None or not PLAIN.fullmatch(line):
        return None
    v = int(line)
    return v if -(2**63) <= v < 2**63 else None


def valid_items(tables: str, name: str = "item_lines") -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    df = df.drop_duplicates("seq").copy()
    df["item"] = pd.array([parse(x) for x in df["line"]], dtype="Int64")
    df = df[df["item"].notna()].copy()
    df["item"] = df["item"].astype("int64")
    df["ts"] = df["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df.sort_values("seq", kind="mergesort")


def mg_update(c: dict, x, cap: int):
    if x in c:
        c[x] += 1
    elif len(c) < cap:
        c[x] = 1
    else:
        for key in list(c):
            c[key] -= 1
            if c[key] == 0:
                del c[key]


def trace(rows, k):
    """rows: iterable of (seq, ts, item) in order -> list of (seq, ts, item, count)."""
    c: dict = {}
    out = []
    for seq, ts, item in rows:
        mg_update(c, item, k - 1)
        for it, n in c.items():
            out.append((seq, ts, it, n))
    return out


def final(items, k):
    c: dict = {}
    for x in items:
        mg_update(c, x, k - 1)
    return c


def window_start(ts: pd.Timestamp, seconds: int) -> pd.Timestamp:
    us = ts.value // 1000
    return pd.Timestamp((us // (seconds * 10**6)) * seconds * 10**6, unit="us")
