"""Arrow file system access for Python tasks, which do not use Hadoop, and a sink that writes named files."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.sources.storage import Location, ManagedFolder, checkpoint

_FILE_NAMES_PER_BATCH = 10_000


def resolve_arrow_location(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a ``Location.qualified`` on a shared mount, HDFS or an object store."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(path, safe='/:@')}"
    )


def write_named_files(chunks: DataFrame, folder: str) -> None:
    """Write one file per ``name``, containing only its ``content`` chunks concatenated in ``place`` order.

    Executors stream the files to a hidden staging folder, using unique names for each task attempt. Once all files
    are staged, executors commit those from successful attempts, overwriting existing files of the same name. A failed
    write therefore leaves no visible output, task retries are safe, and no file passes through the driver.
    """
    spark = chunks.sparkSession
    target = Location(spark, folder)
    staging = ManagedFolder(spark, folder, "_staging")
    chunks = chunks.select(
        "name",
        "place",
        F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content"),
    )
    sorted_chunks = chunks.repartition("name").sortWithinPartitions("name", "place")
    staging.make_folder()
    try:
        staged = checkpoint(
            sorted_chunks.mapInArrow(
                partial(_stage_files, staging=staging.qualified),
                "name string, staged string",
            )
        )
        committed = staged.mapInArrow(
            partial(_commit_files, folder=target.qualified), staged.schema
        )
        committed.write.format("noop").mode("append").save()
    finally:
        staging.remove()


def _stage_files(
    batches: Iterator[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_location(staging)

    def concat_chunks_by_name(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["name"]).run_ends.to_pylist()]
        ):
            yield batch["name"][start].as_py(), b"".join(
                batch["content"][start:stop].to_pylist()
            )

    def write_files() -> Iterator[dict[str, str]]:
        for name, chunks in groupby(
            chain.from_iterable(map(concat_chunks_by_name, batches)), itemgetter(0)
        ):
            if not re.fullmatch("[^/._][^/]*", name or ""):
                raise ValueError(f"a file needs a plain, visible name, not {name!r}")
            with fs.open_output_stream(
                staged_path := f"{folder}/{uuid.uuid4().hex}"
            ) as file:
                for _, content in chunks:
                    file.write(content)
            yield {"name": name, "staged": staged_path}

    return (
        pa.RecordBatch.from_pylist(list(files))
        for files in batched(write_files(), _FILE_NAMES_PER_BATCH)
    )


def _commit_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_location(folder)
    for batch in batches:
        for file in batch.to_pylist():
            # A previous task attempt may have already moved this file.
            if fs.get_file_info(file["staged"]).type != FileType.NotFound:
                fs.move(file["staged"], f"{folder}/{file['name']}")
        yield batch
