"""Shared helpers for corpus operators: row keys, joining results back to the input, and scratch tables."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.settings import estimate_task_count
from tapewatch.sources.storage import (
    Materializer,
    scratch_tables,
    session_settings,
    stored_table,
    temporary_folder,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, a compact key for text that is too expensive to shuffle."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that is never null and distinguishes duplicate texts by their ids."""
    return digest(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit("\0"),
            text_or_empty(),
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it collides with no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    The optimizer would otherwise inline the whole expression into every filter and projection that uses a field.
    Exploding a single-element array acts as an optimization barrier.
    """
    temp_name = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = with_struct.schema[temp_name].dataType.fieldNames()
    return with_struct.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``df`` by ``key``. The first column of ``results`` is its join key and must be unique."""
    key_name, *result_columns = results.columns
    join_key = unique_column_name(df, key_name)
    keyed_df = df.withColumn(join_key, key).drop(*result_columns)
    return keyed_df.join(
        results.withColumnRenamed(key_name, join_key), join_key, "left"
    ).drop(join_key)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few input files to use every core; otherwise return it without a shuffle."""
    if 0 < len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(estimate_task_count(df))
    return df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes intermediate results to scratch tables in shared storage, deleted on exit.

    Materialized results survive executor loss, and adaptive query execution can split skewed keys
    in a join between two materialized tables.
    """
    static_threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_threshold_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    settings = {
        # Repetitive text compresses so well that file size is misleading, so broadcast on runtime statistics only.
        static_threshold_key: "-1",
        adaptive_threshold_key: spark.conf.get(adaptive_threshold_key, None)
        or spark.conf.get(static_threshold_key),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A step's shuffle files are never read again once it is materialized.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
        # Bloom filters are read inside higher-order functions. The restriction guards against correlated
        # subqueries, and these are uncorrelated.
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    }
    with session_settings(spark, settings), scratch_tables(spark) as materialize:
        yield materialize


@contextmanager
def latest_table(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that deletes each scratch table once the next is written, and the last one on exit."""
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stored_table(
                    df, stack.enter_context(temporary_folder(spark, "step"))
                )

        yield materialize
