"""Parsing of order book samples stored as headerless numeric matrices, as in the FI-2010 benchmark.

Files are read as *lines* of ``(file_id, line_no, line)``, so no task has to hold a whole file in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.functions.numbers import PRICE_TYPE, parse_number, six_decimals, to_price
from tapewatch.operators.execution import (
    with_columns_evaluated_once,
    prepare_lookup_table,
)
from tapewatch.operators.ranges import with_row_number
from tapewatch.settings import estimate_task_count
from tapewatch.sources.replays import REPLAY_START_MS, REPLAY_STEP_MS
from tapewatch.sources.wire import DELTA

# A sample starts with ten levels of ask price, ask quantity, bid price and bid quantity, with
# prices and quantities divided by these scale factors.
LEVELS = 10
BOOK_FEATURES = 4 * LEVELS
PRICE_SCALE = 1e3
QUANTITY_SCALE = 1e6

# Line counts that identify a wide file as transposed (one feature per line).
FEATURE_COUNTS = (40, 144, 145, 149)

# Number of samples per block when transposing a file.
_TRANSPOSE_BLOCK_WIDTH = 128


def _is_non_blank_line() -> Column:
    return F.col("line").rlike(r"\S")


def _split_on_whitespace() -> Column:
    return F.array_remove(F.split(F.replace("line", F.lit("\t"), F.lit(" ")), " "), "")


def infer_file_shapes(lines: DataFrame) -> DataFrame:
    """Infer each file's delimiter and ``status``, plus the orientation and dimensions of ``ok`` files."""
    line = F.when(_is_non_blank_line(), F.col("line"))
    comma_count = F.col("commas")
    line_stats = lines.select("file_id", line.alias("line")).withColumn(
        "commas", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    )
    cell_count = F.when(comma_count > 0, comma_count + 1).otherwise(
        F.array_size(_split_on_whitespace())
    )
    file_stats = line_stats.withColumn("cells", cell_count).groupBy("file_id")
    file_stats = file_stats.agg(
        F.count("commas").alias("line_count"),
        F.count_if(comma_count > 0).alias("comma_lines"),
        F.min("cells").alias("fewest"),
        F.max("cells").cast("long").alias("width"),
    )
    height = F.col("line_count")
    width = F.col("width")
    has_commas = F.col("comma_lines") > 0
    status = (
        F.when(
            (F.col("fewest") != width) | (has_commas & (F.col("comma_lines") < height)),
            "ragged",
        )
        .when((height < 2) | (width < 2), "not_matrix")
        .when(width < BOOK_FEATURES, "too_narrow")
        .otherwise("ok")
    )
    is_transposed = F.when(
        status == "ok", height.isin(*FEATURE_COUNTS) & (width > height)
    )
    return file_stats.select(
        "file_id",
        F.when(has_commas, "comma").otherwise("whitespace").alias("delimiter"),
        "line_count",
        status.alias("status"),
        is_transposed.alias("transposed"),
        F.when(is_transposed, width).when(~is_transposed, height).alias("sample_count"),
        F.when(is_transposed, height)
        .when(~is_transposed, width)
        .alias("feature_count"),
    )


def _parse_numeric_cells(max_cells: int | None) -> Column:
    """Parse a line's cells as doubles, optionally only the first ``max_cells``. Non-numeric cells become null."""
    cells = F.when(F.col("delimiter") == "comma", F.split("line", ",")).otherwise(
        _split_on_whitespace()
    )
    if max_cells is not None:
        cells = F.slice(cells, 1, max_cells)
    # Fast path: if a line only has the characters matched below, any cell that casts to a finite value is a plain number.
    cast_values = F.transform(
        cells.try_cast("array<double>"),
        lambda value: F.when(F.abs(value) < float("inf"), value),
    )
    validated_values = F.transform(cells, lambda cell: parse_number(cell, r"\s"))
    return F.when(F.col("line").rlike(r"\A[\t\r -9Eaen]*\z"), cast_values).otherwise(
        validated_values
    )


def extract_samples(
    lines: DataFrame, shapes: DataFrame, feature_count: int | None = None
) -> DataFrame:
    """Return one row of ``features`` per sample in each valid file, with a zero-based ``sample_no``.

    If ``feature_count`` is set, any further features are dropped before parsing.
    """
    valid_files = prepare_lookup_table(
        shapes.filter("status = 'ok'").select("file_id", "delimiter", "transposed")
    )
    lines = lines.filter(_is_non_blank_line()).join(valid_files, "file_id")
    sample_rows = lines.filter("not transposed").select(
        "file_id", "line_no", _parse_numeric_cells(feature_count).alias("features")
    )
    sample_rows = with_row_number(
        sample_rows, ["file_id"], ["line_no"], "sample_no", first=0
    ).drop("line_no")

    feature_lines = lines.filter("transposed")
    if feature_count is not None:
        row_number = F.row_number().over(
            Window.partitionBy("file_id").orderBy("line_no")
        )
        selected_lines = feature_lines.select(
            "file_id", "line_no", row_number.alias("place")
        ).filter(F.col("place") <= feature_count)
        feature_lines = feature_lines.join(
            selected_lines, ["file_id", "line_no"], "left_semi"
        )
    return _transpose_lines(feature_lines).unionByName(sample_rows)


def _transpose_lines(lines: DataFrame) -> DataFrame:
    """Transpose feature lines into sample rows, in blocks of bounded width."""

    def split_into_chunks(cells: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.size(cells), F.lit(_TRANSPOSE_BLOCK_WIDTH)
        )
        return F.transform(
            chunk_starts, lambda start: F.slice(cells, start, _TRANSPOSE_BLOCK_WIDTH)
        )

    chunks = lines.select(
        "file_id",
        "line_no",
        F.posexplode(bind_once(_parse_numeric_cells(None), split_into_chunks)).alias(
            "strip", "cells"
        ),
    )
    chunks = chunks.repartition(estimate_task_count(lines), "file_id", "strip")
    blocks = chunks.groupBy("file_id", "strip").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "cells")))["cells"].alias(
            "block"
        )
    )
    samples = bind_once(
        F.col("block"),
        lambda block: F.transform(
            block[0], lambda _, index: F.transform(block, lambda cells: cells[index])
        ),
    )
    return blocks.select(
        "file_id", "strip", F.posexplode(samples).alias("pos", "features")
    ).select(
        "file_id",
        (F.col("strip").cast("long") * _TRANSPOSE_BLOCK_WIDTH + F.col("pos")).alias(
            "sample_no"
        ),
        "features",
    )


def samples_to_depth(
    samples: DataFrame,
    start: int = 0,
    max_rows: int | None = None,
    price_scale: float = PRICE_SCALE,
    quantity_scale: float = QUANTITY_SCALE,
) -> DataFrame:
    """Convert a range of samples to depth deltas, timestamped relative to ``start``. Samples with an empty side are dropped."""

    def build_side(first_feature: int) -> Column:
        def build_level(index: Column) -> Column:
            return F.array(
                F.col("features")[index] * price_scale,
                F.col("features")[index + 1] * quantity_scale,
            )

        def is_valid_level(level: Column) -> Column:
            return F.forall(level, lambda value: (value > 0) & (value < float("inf")))

        levels = F.transform(
            F.sequence(F.lit(first_feature), F.lit(BOOK_FEATURES - 1), F.lit(4)),
            build_level,
        )
        return F.transform(
            F.filter(levels, is_valid_level),
            lambda level: F.transform(level, six_decimals),
        )

    offset = F.col("sample_no") - start
    samples_in_range = (
        samples.filter(offset >= 0)
        if max_rows is None
        else samples.filter(offset.between(0, max_rows - 1))
    )
    return (
        with_columns_evaluated_once(
            samples_in_range, bids=build_side(2), asks=build_side(0)
        )
        .filter((F.size("bids") > 0) & (F.size("asks") > 0))
        .select(
            "file_id",
            "sample_no",
            F.lit(DELTA).alias("event_type"),
            (REPLAY_START_MS + REPLAY_STEP_MS * offset).alias("event_ms"),
            "bids",
            "asks",
        )
    )


def with_listed_quotes(events: DataFrame) -> DataFrame:
    """Add the best bid and ask from each event's own entries, and their ``spread``, which may be negative."""

    def extract_prices(side: str) -> Column:
        return F.transform(side, lambda entry: to_price(F.get(entry, 0)))

    quotes = events.withColumns(
        {
            "best_bid": F.array_max(extract_prices("bids")),
            "best_ask": F.array_min(extract_prices("asks")),
        }
    )
    return quotes.withColumn(
        "spread", (F.col("best_ask") - F.col("best_bid")).cast(PRICE_TYPE)
    )
