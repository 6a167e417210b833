"""Read and write labelled feature rows as CSV files with a header."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapewatch.functions.numbers import parse_number
from tapewatch.operators.books import FEATURES
from tapewatch.operators.execution import (
    with_columns_evaluated_once,
    prepare_lookup_table,
)
from tapewatch.sources.storage import checkpoint, replace_csv

CSV_COLUMNS = (*FEATURES, "label")

# Maximum distinct headers in one directory. Each requires a separate scan.
MAX_LAYOUTS = 1_000


def write_feature_csv(df: DataFrame, path: str) -> None:
    replace_csv(df.select(*CSV_COLUMNS), path)


def read_feature_cells(
    spark: SparkSession, path: str, extra: Sequence[str] = (), multi_line: bool = False
) -> DataFrame:
    """Read the ``extra`` columns and the six required columns as strings from a CSV file or directory.

    Spark would apply one file's header to all files, so each distinct header gets its own scan, with columns
    selected by name. ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    columns, layout_dfs = [*extra, *CSV_COLUMNS], []
    file_headers = checkpoint(_read_file_headers(spark, path))
    headers = file_headers.groupBy("header").agg(F.min("_file")).take(MAX_LAYOUTS + 1)
    if len(headers) > MAX_LAYOUTS:
        raise ValueError(
            f"the files in {path} have over {MAX_LAYOUTS} different first lines; do they lack a header?"
        )
    for header, sample_file in headers:
        header_columns = [name.strip() for name in next(csv.reader([header]))]
        missing = [name for name in columns if name not in header_columns]
        if missing:
            raise ValueError(f"{sample_file} lacks the columns: {', '.join(missing)}")
        schema = StructType(
            [StructField(name, StringType()) for name in header_columns]
        )
        raw_df = spark.read.csv(
            path, schema, header=True, escape='"', multiLine=multi_line
        )
        if len(headers) > 1:
            matching_files = prepare_lookup_table(
                file_headers.filter(F.col("header") == header).select("_file")
            )
            raw_df = raw_df.join(
                matching_files,
                raw_df["_metadata.file_path"] == matching_files["_file"],
                "left_semi",
            )
        layout_dfs.append(raw_df.select(*columns))
    if not layout_dfs:
        raise ValueError(
            f"{path} has no header and lacks the columns: {', '.join(columns)}"
        )
    return reduce(DataFrame.union, layout_dfs)


def _read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 and trim(value) != ''"
    )
    lines = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    return lines.groupBy(F.col("file_path").alias("_file")).agg(
        F.min_by("value", "place").alias("header")
    )


def cast_features(raw_df: DataFrame) -> DataFrame:
    """Cast string columns. Non-numeric or non-finite features, and labels other than 0 or 1, become null."""
    label = F.trim("label")
    return with_columns_evaluated_once(
        raw_df,
        **{name: parse_number(F.col(name)) for name in FEATURES},
        label=F.when(label.isin("0", "1"), label.cast("int")),
    )


def has_features() -> Column:
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in FEATURES)
    )


def is_valid_row() -> Column:
    return has_features() & F.col("label").isNotNull()


def valid_label() -> Column:
    """Return the label for valid rows, and null otherwise."""
    return F.when(has_features(), F.col("label"))


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Cast the columns and keep the rows with five numeric features and a valid label."""
    return cast_features(raw_df).filter(is_valid_row())
