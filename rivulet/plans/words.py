"""Word jobs over text lines (``text_lines``): tokenize, count, rank and
summarise words. Rows sharing a ``line_id`` are copies of one line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import tokens
from rivulet.operators.dedup import drop_redelivered
from rivulet.operators.frequent import frequent_items
from rivulet.session import work_path
from rivulet.sources.files import read_lines
from rivulet.sources.tables import materialize, read_table

TABLE = "text_lines"


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_redelivered(read_table(spark, tables_dir, TABLE).select("line_id", "line"))


def words_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per word token of every line, in column ``word``."""
    return lines.select(F.explode(tokens(line)).alias("word"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each word: a partial count per task, then one shuffle
    of (word, partial count) pairs."""
    return words_of(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position in the line."""
    lines = distinct_lines(spark, tables_dir)
    return lines.select("line_id", F.posexplode(tokens("line")).alias("pos", "token")).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Count every word of the text lines and store the counts as a table."""
    counts = count_words(distinct_lines(spark, tables_dir))
    return materialize(counts, out_path or work_path(spark, "word_count"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word count straight from text files (every line counts, in any order)."""
    return count_words(read_lines(spark, path))


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words with exact counts, ties broken by word.
    The limit is a distributed top-n: each task keeps its best ``n``."""
    counts = count_words(distinct_lines(spark, tables_dir))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int")
    return top.select(rank.alias("rank"), "word", "count")


def word_frequent_items(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate frequent words with at most ``k - 1`` counters."""
    return frequent_items(words_of(distinct_lines(spark, tables_dir)), "word", k).select("word", "count")


def word_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Where each word occurs: per word and file its occurrences and lines.

    The table is stored in ranges of words, so that a search for a word reads
    only the files that can hold it.
    """
    lines = drop_redelivered(read_table(spark, tables_dir, TABLE).select("line_id", "doc", "line_no", "line"))
    words = lines.select("doc", "line_no", F.explode(tokens("line")).alias("word"))
    places = words.groupBy("word", "doc", "line_no").agg(F.count("*").alias("count"))
    index = places.groupBy("word", "doc").agg(
        F.sum("count").alias("count"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )
    index = index.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc")
    return materialize(index, out_path or work_path(spark, "word_index"))


# Reference SQL (DuckDB dialect) for the exact jobs above.

_LINE_TOKENS_SQL = """
SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda w: w <> '') AS toks
FROM (SELECT DISTINCT line_id, line FROM text_lines)
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(UNNEST(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, UNNEST(toks) AS token
FROM ({_LINE_TOKENS_SQL})
"""

WORD_PLACES_SQL = """
SELECT word, doc, count(*) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT doc, line_no, UNNEST(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word
      FROM (SELECT DISTINCT line_id, doc, line_no, line FROM text_lines))
WHERE word <> '' GROUP BY word, doc
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT UNNEST(toks) AS word FROM ({_LINE_TOKENS_SQL})) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 20
"""
