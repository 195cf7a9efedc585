"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or set on the context."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


class Workspace:
    """A folder of one run below the shared folder.

    ``keep`` writes a table there and reads it back, so that what follows
    depends on files instead of on the tasks that made them: an executor may
    be lost without earlier work being done again.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self._numbers = count()

    def keep(self, frame: DataFrame) -> DataFrame:
        path = f"{self.path}/{next(self._numbers):03d}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
