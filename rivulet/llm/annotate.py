"""New columns computed from texts, with all other columns left as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 1000


def annotated(docs: DataFrame, text: str, prepare: Callable[[], Callable[[list], list[list]]], fields: str) -> DataFrame:
    """Add the columns ``fields`` to every row of ``docs``.

    ``prepare`` is called once for each task and returns a function that takes a
    list of texts and gives one list of values for each new column. Rows keep
    their values whatever their ids are, null and repeated ones included.
    """
    new = StructType.fromDDL(fields)
    types = [field.type for field in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = prepare()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                found = judge(batch.column(text).to_pylist())
                columns = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new.names])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *new.fields]))
