"""Sources and sinks: text round trips, literal rows in order, stream
folders with a fixed schema."""

from pyspark.sql import functions as F

from rivulet.sources import from_values, read_lines, stream_table, write_text
from tests.helpers import tables_dir


def test_text_lines_round_trip(spark, tmp_path):
    # Made-up lines for the test, including an empty one and non-ASCII text.
    lines = ["first line", "", "café, naïve — ok", "x" * 5000]
    df = spark.createDataFrame([(s,) for s in lines], "line STRING")
    write_text(df, str(tmp_path / "out"), "line")
    back = sorted(r.line for r in read_lines(spark, str(tmp_path / "out")).collect())
    assert back == sorted(lines)


def test_literal_rows_keep_their_order(spark):
    df = from_values(spark, [("b",), ("a",), ("c",)], "v STRING")
    assert [(r.seq, r.v) for r in df.orderBy("seq").collect()] == [(0, "b"), (1, "a"), (2, "c")]


def test_table_stream_reads_one_table_of_a_shared_folder(spark, tmp_path):
    stream = stream_table(spark, tables_dir("sf0.001"), "sensor_log")
    assert stream.isStreaming
    query = stream.groupBy().agg(F.count(F.lit(1)).alias("n")).writeStream.format("memory").queryName("sensor_rows")
    q = query.outputMode("complete").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    n = spark.sql("SELECT n FROM sensor_rows").first().n
    assert n == spark.read.parquet(f"{tables_dir('sf0.001')}/sensor_log.parquet").count()


def test_console_shows_rows(spark, capsys):
    from rivulet.sources import write_console

    write_console(spark.createDataFrame([("hello", 1)], "word STRING, n INT"))
    assert "hello" in capsys.readouterr().out


def test_catalogue_files_drop_headers(spark, tmp_path):
    from rivulet.plans.movies import catalogue_lines_from_files, parse_catalogue

    # Made-up catalogue files for the test.
    (tmp_path / "a.csv").write_text('movieId,title,genres\n1,"Heat, The",Action\n')
    (tmp_path / "b.csv").write_text("movieId,title,genres\n2,Blue,Drama|Action\nbad\n")
    parsed = parse_catalogue(catalogue_lines_from_files(spark, str(tmp_path))).collect()
    assert sorted((r.movie_id, r.title) for r in parsed if r.valid) == [(1, "Heat, The"), (2, "Blue")]
    assert [r.line for r in parsed if not r.valid] == ["bad"]
