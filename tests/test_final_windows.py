"""Windows that are published once closed, with late edits set aside, and
different editors counted from stored sketches."""

import datetime as dt

import pytest

from rivulet.plans import edits, streams
from rivulet.sources.tables import SCHEMAS
from tests.helpers import duck, normalise, spark_rows, tables_dir
from tests.test_streams import run_in_two_halves


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closed_windows_do_not_depend_on_batches(spark, scale):
    want = normalise(duck(tables_dir(scale), edits.FINAL_USER_VOLUME_SQL))
    assert spark_rows(streams.edit_volume_final_windows(spark, tables_dir(scale))) == want
    assert spark_rows(run_in_two_halves(spark, streams.edit_volume_final_windows, "edit_events", scale)) == want


def test_every_edit_is_closed_open_or_late(spark, tmp_path):
    seconds = [0, 1, 604, 605, 2, 700, 1205, 1204, 603]
    changes = [1, 2, 4, 8, 16, 32, None, 64, 128]
    rows = [(i, dt.datetime.fromtimestamp(at), "a", change) for i, (at, change) in enumerate(zip(seconds, changes, strict=True))]
    frame = spark.createDataFrame(rows, "edit_id BIGINT, ts TIMESTAMP, user STRING, byte_diff INT")
    frame.coalesce(1).write.parquet(str(tmp_path / "in" / "edit_events.parquet"))
    out = streams.edit_volume_final_windows(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    assert [(r.window_start.timestamp() % 86400, r.bytes) for r in out.collect()] == [(0, 3), (600, 4)]
    late = spark.read.schema(SCHEMAS["edit_events"]).parquet(str(tmp_path / "work" / "late" / "batch-*"))
    assert sorted(r.edit_id for r in late.collect()) == [4, 8]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_editors_stay_within_five_percent(spark, scale):
    exact = {row[:3]: row[3] for row in normalise(duck(tables_dir(scale), edits.EXACT_UNIQUE_EDITORS_SQL))}
    found = {row[:3]: row[3] for row in spark_rows(edits.unique_editors(spark, tables_dir(scale)))}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= (0.05 * n if n >= 20 else 0) for key, n in exact.items())
