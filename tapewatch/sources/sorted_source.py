"""A streaming source over a sorted Parquet table, with row-position offsets and bounded micro-batches.

Spark's file source only reads whole files, in modification-time order. This source reads the next
``batchRows`` rows regardless of file boundaries, and each task reads only its slice of one row group.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.sources.task_files import resolve_arrow_location

_ARROW_BATCH_ROWS = 2_048

# Without buffering, Arrow loads entire column chunks into memory, and row groups grow with the table.
_READ_OPTIONS = {
    "buffer_size": 256 << 10,
    "pre_buffer": False,
    "coerce_int96_timestamp_unit": "us",
}

# Spark part file names contain the partition id and the file's index within that partition.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*\bc(\d+)\..*parquet")


class SortedTableSource(DataSource):
    """Requires a schema and the options ``path`` (fully qualified) and ``batchRows``.

    Each table supports only one streaming checkpoint.
    """

    @classmethod
    def name(cls) -> str:
        return "sorted_table"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return SortedTableReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options["batchRows"]),
        )


@dataclass
class _SlicePartition(InputPartition):
    file: str
    row_group: int
    start: int
    stop: int


class SortedTableReader(DataSourceStreamReader):
    """Stream reader whose offsets are the 0-based ``file`` and ``row`` indexes of the next row to read.

    Spark does not pass the current offset to ``latestOffset``. The end offset of the last planned batch, already
    checkpointed by then, is therefore also saved in a sidecar file so the first batch after a restart stays bounded.
    """

    def __init__(self, path: str, schema: pa.Schema, batch_rows: int):
        self._system, self._folder = resolve_arrow_location(path)
        self._schema = schema
        self._batch_rows = batch_rows
        self._note = f"{self._folder}/_reached.json"
        self._reached: dict | None = None
        self._listing: list[str] | None = None

    def initialOffset(self) -> dict:
        return {"file": 0, "row": 0}

    def latestOffset(self) -> dict:
        self._reached = self._reached or self._noted() or self.initialOffset()
        file_index = self._reached["file"]
        row_index = self._reached["row"] + self._batch_rows
        files = self._files()
        while file_index < len(files) and row_index >= (
            num_rows := sum(self._row_groups(files[file_index]))
        ):
            file_index = file_index + 1
            row_index = row_index - num_rows
        return {"file": file_index, "row": row_index if file_index < len(files) else 0}

    def partitions(self, start: dict, end: dict) -> list[_SlicePartition]:
        if end != self._reached:
            with self._system.open_output_stream(f"{self._note}.new") as offset_file:
                offset_file.write(json.dumps(end).encode())
            self._system.move(f"{self._note}.new", self._note)
            self._reached = end
        slices = []
        for file_index, file in enumerate(
            self._files()[start["file"] : end["file"] + 1], start["file"]
        ):
            row_group_sizes = self._row_groups(file)
            start_row = start["row"] if file_index == start["file"] else 0
            stop_row = end["row"] if file_index == end["file"] else sum(row_group_sizes)
            for row_group, num_rows in enumerate(row_group_sizes):
                slices.append(
                    _SlicePartition(
                        file, row_group, max(start_row, 0), min(stop_row, num_rows)
                    )
                )
                start_row = start_row - num_rows
                stop_row = stop_row - num_rows
        return [partition for partition in slices if partition.start < partition.stop]

    def read(self, partition: _SlicePartition) -> Iterator[pa.RecordBatch]:
        start, stop = partition.start, partition.stop
        with pq.ParquetFile(
            partition.file, filesystem=self._system, **_READ_OPTIONS
        ) as file:
            for batch in file.iter_batches(
                _ARROW_BATCH_ROWS, [partition.row_group], use_threads=False
            ):
                if start < len(batch):
                    yield batch[max(start, 0) : stop].cast(self._schema)
                start, stop = start - len(batch), stop - len(batch)
                if stop <= 0:
                    break

    def _noted(self) -> dict | None:
        if self._system.get_file_info(self._note).type == FileType.NotFound:
            return None
        with self._system.open_input_stream(self._note) as offset_file:
            return json.loads(offset_file.read())

    def _files(self) -> list[str]:
        if self._listing is None:
            entries = self._system.get_file_info(FileSelector(self._folder))
            matches = filter(
                None,
                (_PART_FILE_PATTERN.fullmatch(entry.base_name) for entry in entries),
            )
            sorted_matches = sorted(
                matches, key=lambda match: (int(match[1]), int(match[2]))
            )
            self._listing = [f"{self._folder}/{match[0]}" for match in sorted_matches]
        return self._listing

    def _row_groups(self, file: str) -> list[int]:
        footer = pq.read_metadata(file, filesystem=self._system)
        return [
            footer.row_group(index).num_rows for index in range(footer.num_row_groups)
        ]
