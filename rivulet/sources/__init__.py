"""Sources and sinks: Parquet tables, text and CSV files, message queues,
literal rows, and the streaming forms of each."""

from rivulet.sources.tables import SCHEMAS, read_table, stream_table, table_path
from rivulet.sources.files import parse_csv_lines, read_csv_typed, read_lines, write_console, write_text
from rivulet.sources.kafka import decode_records, parse_json_values, read_kafka
from rivulet.sources.values import from_values

__all__ = [
    "SCHEMAS",
    "parse_csv_lines",
    "parse_json_values",
    "read_csv_typed",
    "write_console",
    "decode_records",
    "from_values",
    "read_kafka",
    "read_lines",
    "read_table",
    "stream_table",
    "table_path",
    "write_text",
]
