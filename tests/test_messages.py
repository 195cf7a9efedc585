"""Message decoding against Python's UTF-8 decoder with replacement."""

import pyarrow.parquet as pq
import pytest

from rivulet.plans import messages
from tests.helpers import tables_dir


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _python_decoded(scale):
    table = pq.read_table(f"{tables_dir(scale)}/kafka_records.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): (_decode(r["key"]), _decode(r["value"])) for r in table}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_records_match_python(spark, scale):
    want = _python_decoded(scale)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in messages.kafka_decode(spark, tables_dir(scale)).collect()}
    assert got == want
