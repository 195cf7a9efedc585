"""Jobs over movie catalogue CSV lines (``movie_lines``), ``movieId,title,
genres``. Line 1 of every file is a header. A line is valid when it has at
least three CSV fields and the first is a plain 64-bit integer; extra fields
are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import csv_quote, split_set
from rivulet.session import work_path
from rivulet.sources.files import parse_csv_lines, write_text
from rivulet.sources.tables import materialize, read_table

TABLE = "movie_lines"
HEADER = "movieId,title,genres"


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse body lines: ``valid``, ``movie_id``, ``title`` and the raw
    ``genres`` field, the last three NULL when the line is invalid. Checking
    the shape explicitly, rather than dropping malformed rows at the scan,
    makes validity independent of which columns a job selects."""
    return parse_csv_lines(lines, [("movie_id", "bigint"), ("title", "string"), ("genres", "string")])


def body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE).where(F.col("line_no") != 1)


def valid_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid catalogue lines with ``genres`` as a sorted set."""
    parsed = parse_catalogue(body_lines(spark, tables_dir)).where("valid")
    return parsed.withColumn("genres", split_set("genres", "|"))


def movie_csv_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark every body line valid (typed) or invalid; store valid rows as a
    table and invalid lines, with file and line number, in a quarantine."""
    base = out_dir or work_path(spark, "movie_csv_validation")
    parsed = materialize(parse_catalogue(body_lines(spark, tables_dir)), f"{base}/parsed")
    parsed.where("valid").select("line_id", "movie_id", "title", "genres").write.mode("overwrite").parquet(
        f"{base}/valid"
    )
    parsed.where(~F.col("valid")).select("line_id", "file", "line_no", "line").write.mode("overwrite").parquet(
        f"{base}/quarantine"
    )
    return parsed.select("line_id", "valid", "movie_id", "title", "genres")


def movie_genre_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's title and sorted, de-duplicated genre set."""
    return valid_movies(spark, tables_dir).select("line_id", "title", "genres")


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct movies carrying each genre element."""
    movies = valid_movies(spark, tables_dir).select("movie_id", F.explode("genres").alias("genre"))
    return movies.groupBy("genre").agg(F.count_distinct("movie_id").alias("movies"))


def movie_tag_filter(
    spark: SparkSession, tables_dir: str, tag: str = "Action", out_dir: str | None = None
) -> DataFrame:
    """Keep movies whose genre set holds ``tag`` (whole element, case
    sensitive) and write one CSV text line per movie into a folder
    (``movie_id,title,genres``, genres joined by ``|``)."""
    kept = valid_movies(spark, tables_dir).where(F.array_contains("genres", tag))
    kept = kept.select("line_id", "movie_id", "title", "genres")
    path = out_dir or work_path(spark, "movie_tag_filter")
    kept = materialize(kept, f"{path}/table")
    line = F.concat_ws(",", F.col("movie_id").cast("string"), csv_quote("title"), csv_quote(F.array_join("genres", "|")))
    write_text(kept, f"{path}/text", line)
    return kept


def catalogue_lines_from_files(spark: SparkSession, path: str, header: str = HEADER) -> DataFrame:
    """Catalogue CSV files read as raw lines, header lines dropped, ready for
    :func:`parse_catalogue`. Quoted fields may hold commas, so lines are
    parsed by :func:`rivulet.functions.csv_fields` rather than by splitting."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.where(F.col("line") != header).withColumn("file", F.input_file_name())


# Reference SQL (DuckDB dialect) for the jobs above.

_PARSED_CATALOGUE_SQL = """
WITH b AS (SELECT line_id, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
           FROM movie_lines WHERE line_no <> 1),
     f AS (SELECT *, list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"')
                                                           AND ends_with(x, '"')
                                                      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fl
           FROM b),
     p AS (SELECT *, coalesce(len(fl) >= 3 AND regexp_full_match(fl[1], '[+-]?[0-9]+')
                              AND TRY_CAST(fl[1] AS BIGINT) IS NOT NULL, false) AS valid FROM f)
SELECT line_id, valid,
       CASE WHEN valid THEN TRY_CAST(fl[1] AS BIGINT) END AS movie_id,
       CASE WHEN valid THEN fl[2] END AS title,
       CASE WHEN valid THEN fl[3] END AS genres
FROM p
"""

CATALOGUE_VALIDATION_SQL = _PARSED_CATALOGUE_SQL

_GENRE_SETS_SQL = f"""
SELECT line_id, movie_id, title,
       CASE WHEN regexp_replace(genres, '[|]+$', '') = '' THEN []::VARCHAR[]
            ELSE list_sort(list_distinct(string_split(regexp_replace(genres, '[|]+$', ''), '|'))) END AS genres
FROM ({_PARSED_CATALOGUE_SQL}) WHERE valid
"""

GENRE_SETS_SQL = f"SELECT line_id, title, genres FROM ({_GENRE_SETS_SQL})"

GENRE_MOVIE_COUNTS_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, UNNEST(genres) AS genre FROM ({_GENRE_SETS_SQL})) GROUP BY genre
"""

ACTION_MOVIES_SQL = f"""
SELECT line_id, movie_id, title, genres FROM ({_GENRE_SETS_SQL}) WHERE list_contains(genres, 'Action')
"""
