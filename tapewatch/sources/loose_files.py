"""Byte-for-byte import and export between plain files and the tables used by jobs.

``file_id`` is derived only from the file's ``name``: the number in a name such as ``17.json``, or a hash of
any other name. The id, and therefore the file's episodes and hold-out assignment, is independent of the other
files in the directory. Exports use the file's ``name`` if present and fall back to its id.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.operators.ranges import with_preceding_sums
from tapewatch.sources.storage import Location, checkpoint, session_settings
from tapewatch.sources.task_files import write_named_files

_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 32 << 10


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so scans pack files by size, unless the session already sets it.

    With Spark's default of 4 MB, each task would read at most 32 replays and write its own tiny output file.
    """
    return session_settings(
        spark, {_OPEN_COST: spark.conf.get(_OPEN_COST, None) or str(_OPEN_COST_BYTES)}
    )


def read_replay_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``tables.REPLAY_FILES`` row with its ``name``, including malformed and empty files."""
    documents, files = _read_text_and_listing(spark, path, wholetext=True)
    # Scans skip zero-byte files, so those can only be found in the file listing.
    non_empty_files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).select(*_file_id_and_name("_metadata.file_path"))
    empty_files = files.join(non_empty_files, "file_id", "left_anti").withColumn(
        "body", F.lit("")
    )
    file_contents = documents.select(
        *_file_id_and_name("_metadata.file_path"), F.col("value").alias("body")
    )
    return file_contents.union(empty_files).withColumn(
        "first_event_no", F.lit(0).cast("long")
    )


def read_matrix_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``tables.MATRIX_LINES`` rows with their ``name``. Large files are split across tasks.

    Lines end at LF, CRLF or a lone CR, and a leading byte order mark is dropped. ``line_no`` is 0-based and
    contiguous: the line's index within its input split plus the line count of all preceding splits.
    """
    split_key = ["file_id", "offset"]
    text_df, _ = _read_text_and_listing(spark, path)
    lines = text_df.select(
        *_file_id_and_name("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = checkpoint(lines)
    split_stats = checkpoint(
        lines.groupBy(*split_key).agg(
            F.count("*").alias("lines"), F.min("place").alias("first_place")
        )
    )
    lines_with_offsets = lines.join(
        prepare_lookup_table(
            with_preceding_sums(
                split_stats, ["file_id"], ["offset"], {"before": F.col("lines")}
            )
        ),
        split_key,
    )
    return lines_with_offsets.selectExpr(
        "file_id", "name", "place - first_place + before as line_no", "line"
    )


def write_replay_files(documents: DataFrame, path: str) -> None:
    """Write each replay in ``tables.REPLAY_FILES`` as one file. A null body produces an empty file.

    Multi-document replays are streamed into one JSON array, with a comma replacing the brackets at each boundary.
    """
    file_window = Window.partitionBy("name").orderBy("first_event_no")
    body = F.col("body")
    body = F.when(F.lag("name").over(file_window).isNull(), body).otherwise(
        F.regexp_replace(body, r"\A\s*\[", "")
    )
    body = F.when(F.lead("name").over(file_window).isNull(), body).otherwise(
        F.regexp_replace(body, r"]\s*\z", ",")
    )
    write_named_files(
        _with_file_name(documents, "json").withColumns(
            {"place": F.col("first_event_no"), "content": body}
        ),
        path,
    )


def write_matrix_files(lines: DataFrame, path: str) -> None:
    """Write each matrix in ``tables.MATRIX_LINES`` as one file of LF-terminated lines."""
    output_columns = {
        "place": F.col("line_no"),
        "content": F.concat("line", F.lit("\n")),
    }
    write_named_files(_with_file_name(lines, "txt").withColumns(output_columns), path)


def _with_file_name(df: DataFrame, extension: str) -> DataFrame:
    default_name = F.concat(F.col("file_id").cast("string"), F.lit(f".{extension}"))
    return df.withColumn(
        "name",
        F.coalesce("name", default_name) if "name" in df.columns else default_name,
    )


def _file_id_and_name(uri_column: str) -> tuple[Column, Column]:
    name = F.url_decode(
        F.replace(F.substring_index(uri_column, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    parsed_id = F.regexp_extract(name, r"\A(-?\d+)(\.[A-Za-z]\w*)*\z", 1).try_cast(
        "long"
    )
    return F.coalesce(parsed_id, F.shiftrightunsigned(F.xxhash64(name), 1)).alias(
        "file_id"
    ), name.alias("name")


def _read_text_and_listing(
    spark: SparkSession, path: str, wholetext: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return a directory's text and the (file_id, name) of each file, reusing the scan's file listing."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no folder of files to import at {path}")
    text_df = spark.read.text(path, wholetext=wholetext, recursiveFileLookup=True)
    files = checkpoint(
        spark.createDataFrame(text_df.inputFiles(), "string").select(
            *_file_id_and_name("value")
        )
    )
    duplicate_ids = (
        files.groupBy("file_id")
        .agg(F.min("name"), F.max("name"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    if collision := duplicate_ids.first():
        raise ValueError(
            f"the files {collision[1]} and {collision[2]} in {path} would both get the id {collision.file_id}"
        )
    return text_df, files
