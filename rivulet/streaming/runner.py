"""Running streams to completion."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> None:
    """Process everything available now, checkpointing to ``checkpoint``, and
    stop. Started again with the same checkpoint, the query resumes after the
    last committed micro-batch with its state intact."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
