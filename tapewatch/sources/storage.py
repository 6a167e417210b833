"""Shared storage: scratch space, reliable checkpoints and small files on any Hadoop file system."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Materializes a DataFrame to shared storage and returns a DataFrame backed by the stored data.
Materializer = Callable[[DataFrame], DataFrame]


class Location:
    """A file or directory on a file system accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return str(self._system.makeQualified(self._path))

    def contains(self, qualified_path: str) -> bool:
        return qualified_path.startswith(f"{self.qualified}/")

    def names(self) -> list[str]:
        """List the entry names visible to Spark readers. Returns an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write_json(self, document: dict) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(json.dumps(document, indent=2) + "\n", "utf-8"))
        finally:
            stream.close()

    def publish_json(self, document: dict) -> None:
        """Create a JSON file by writing a hidden temp file and renaming it, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_{uuid.uuid4().hex}"
        )
        temp_file.write_json(document)
        temp_file.move_to(self)

    def read_json(self) -> dict:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of location the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and Location(spark, configured_dir).contains(current_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="tapewatch-"))
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def observed_checkpoint(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Checkpoint a DataFrame and collect its row count (``rows``) and any small ``aggregates`` in the same pass.

    Metrics are observed in the final stage, where Spark counts a retried task once, and returned as JSON values.
    """
    observation = Observation()
    metrics = F.struct(
        F.count("*").alias("rows"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    checkpointed = checkpoint(
        rows.observe(
            observation,
            F.to_json(metrics, {"ignoreNullFields": "false"}).alias("figures"),
        )
    )
    return checkpointed, SimpleNamespace(**json.loads(observation.get["figures"]))


def stored_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch space by default, and read it back."""
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path in scratch space and delete it on exit."""
    folder = ManagedFolder(spark, _checkpoint_root(spark), prefix)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, deleted on exit.

    Iterative joins use this instead of ``checkpoint``, which preserves the optimizer's size
    estimates. Those multiply with every join, whereas a written table reports its actual size.
    """
    with temporary_folder(spark, "loop") as folder:
        yield lambda rows: stored_table(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config for actions run inside the block, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's Parquet output, overwriting any previous output, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_json(rows: DataFrame, path: str) -> None:
    """Overwrite a job's output as JSON Lines, including null fields."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)


def replace_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a job's output as CSV with a header, preserving leading and trailing whitespace."""
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
