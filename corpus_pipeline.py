"""From raw documents to training sequences.

Toxic documents go, then those in no known language, then all but one of each
group of near copies; the rest is packed into sequences of fixed length. Each
stage writes its result, and the next one starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.language import with_known_language
from rivulet.llm.packing import packed_corpus
from rivulet.llm.shingle_join import without_copies
from rivulet.llm.storage import Workspace
from rivulet.llm.toxicity import without_toxic
from rivulet.sources.tables import read_table

STAGES = [
    ("toxicity", without_toxic),
    ("language", with_known_language),
    ("near_copies", without_copies),
    ("packing", packed_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents in ``tables_dir`` through all stages."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = space.keep(stage(spark, docs, tables_dir))
    return docs
