"""Tables and folders that jobs write besides their result."""

import pyarrow.parquet as pq

from rivulet.plans import items, movies
from tests.helpers import tables_dir


def test_tag_filter_writes_one_text_line_per_movie(spark, tmp_path):
    kept = movies.movie_tag_filter(spark, tables_dir("sf0.01"), out_dir=str(tmp_path / "tagged"))
    lines = spark.read.text(str(tmp_path / "tagged" / "text")).collect()
    assert len(lines) == kept.count() > 0
    assert all("Action" in r.value.split(",")[-1].split("|") for r in lines)


def test_catalogue_validation_splits_valid_rows_and_quarantine(spark, tmp_path):
    out = movies.movie_csv_validation(spark, tables_dir("odd"), out_dir=str(tmp_path / "catalogue"))
    valid = spark.read.parquet(str(tmp_path / "catalogue" / "valid"))
    bad = spark.read.parquet(str(tmp_path / "catalogue" / "quarantine"))
    assert valid.count() == out.where("valid").count()
    assert bad.count() == out.where("NOT valid").count() > 0
    assert set(bad.columns) == {"line_id", "file", "line_no", "line"}


def test_rejects_go_to_the_given_quarantine(spark, tmp_path):
    path = str(tmp_path / "rejects")
    out = items.item_parse_rejects(spark, tables_dir("odd"), quarantine_path=path)
    assert out.count() == pq.read_table(path).num_rows > 0


def test_written_catalogue_lines_parse_back(spark, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.functions import csv_fields

    kept = movies.movie_tag_filter(spark, tables_dir("sf0.01"), out_dir=str(tmp_path / "tagged"))
    text = spark.read.text(str(tmp_path / "tagged" / "text")).select(csv_fields("value").alias("f"))
    back = sorted((int(r.f[0]), r.f[1]) for r in text.collect())
    assert back == sorted((r.movie_id, r.title) for r in kept.select("movie_id", "title").collect())
    assert text.where(F.size("f") != 3).count() == 0
