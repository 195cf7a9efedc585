"""Tables kept from message-queue records that land as files in any order,
over several runs of the stream."""

import json
import math
import os
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rivulet.plans import streams
from tests.helpers import normalise, spark_rows, tables_dir

SCALES = ["sf0.001", "odd"]


def records(scale):
    return pq.read_table(os.path.join(tables_dir(scale), "kafka_records.parquet"))


def land(table, folder, seed, parts=5):
    """Deal the rows to files in random order; return their hidden names."""
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    names = []
    for n in range(parts):
        names.append(folder / f"{seed}-{n}.parquet")
        pq.write_table(table.take(pa.array(order[n::parts], pa.int64())), names[-1].with_name(f".{names[-1].name}"))
    return names


def publish(names):
    for name in names:
        os.rename(name.with_name(f".{name.name}"), name)


def in_two_runs(job, spark, table, folder, seed, **options):
    (folder / "in").mkdir()
    names = land(table, folder / "in", seed)
    for part in (names[:2], names[2:], []):  # the last run finds nothing new
        publish(part)
        out = job(spark, str(folder / "in"), str(folder / "work"), glob="*.parquet", max_files=1, **options)
        options = {name: value for name, value in options.items() if name != "start"}  # counts on the first run only
    return spark_rows(out)


def text(value):
    return None if value is None else value.decode("utf-8", "replace")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("merge_every", [2, 50])
def test_latest_value_of_every_key(spark, tmp_path, scale, merge_every):
    table, latest = records(scale), {}
    for r in table.to_pylist():
        if r["key"] is not None:
            name, place = (r["topic"], text(r["key"])), (r["ts"], r["partition"], r["offset"])
            if name not in latest or latest[name][1:] < place:
                latest[name] = (text(r["value"]), *place)
    expected = [(*name, *row) for name, row in latest.items() if row[0] is not None]
    for seed in range(2):
        (tmp_path / str(seed)).mkdir()
        got = in_two_runs(streams.topic_latest_by_key, spark, table, tmp_path / str(seed), seed, merge_every=merge_every)
        assert got == normalise(expected)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("start", ["2026-03-05T00:00:00Z", {0: 40, 3: 0}, None])
def test_replay_from_a_starting_point(spark, tmp_path, scale, start):
    table = records(scale)
    own = {(r["partition"], r["offset"]): r for r in table.to_pylist() if r["topic"] == "clickstream"}
    moment = datetime(2026, 3, 5, tzinfo=UTC)
    utc = lambda ts: ts if ts.tzinfo else ts.replace(tzinfo=UTC)
    first = start if isinstance(start, dict) else {p: 0 for p, _ in own}
    if isinstance(start, str):
        first = {p: min((o for q, o in own if q == p and utc(own[q, o]["ts"]) >= moment), default=math.inf) for p in first}
    expected = [(p, o, r["ts"], text(r["value"])) for (p, o), r in own.items() if o >= first.get(p, math.inf)]
    assert in_two_runs(streams.topic_replay_stream, spark, table, tmp_path, 1, start=start) == normalise(expected)


def test_edit_messages_land_once_and_others_are_set_aside(spark, tmp_path):
    # Made-up edits and messages
    day = datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=UTC)
    flags = {"is_minor": True, "is_new": False, "is_bot": None, "is_anonymous": False}
    edits = [
        {"edit_id": i, "ts": (day + timedelta(seconds=i)).isoformat(), "channel": "#é", "title": "x" * (i * 50), "user": None,
         "byte_diff": -i, "summary": "" if i % 2 else 'a "b"\n', **flags}
        for i in range(40)
    ]
    others = [b"plain", b"", b"[]", b'{"edit_id": 5}', b'{"edit_id": "x", "ts": "2026-03-02"}', b"\xff\xfe", b"null", b'{"edit_id": 1, "ts"']
    values = [json.dumps(e).encode() for e in edits + edits[:9]] + others + [None]
    folder = tmp_path / "in"
    folder.mkdir()
    names = land(pa.table({"value": pa.array(values, pa.binary())}), folder, 3)
    for part in (names[:3], names[3:], []):
        publish(part)
        stream = spark.readStream.schema("value BINARY").option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet")
        landed, aside = streams.land_edit_messages(stream.parquet(str(folder)), str(tmp_path / "work"))
    expected = [tuple({**e, "ts": datetime.fromisoformat(e["ts"])}.values()) for e in edits]
    assert spark_rows(landed) == normalise(expected)
    assert sorted(bytes(r.value) for r in aside.collect()) == sorted(others)
