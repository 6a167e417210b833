"""Maintain live books from an out-of-order depth stream and reconcile them against the complete archive.

An event is *late* if its symbol had a higher ``seq`` in an earlier five-second window. Out-of-order events within a
window are not late, so the newest window is buffered until a later row or a heartbeat shows that it is complete.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.kernels.books import LevelBook
from tapewatch.operators.depth import EVENT_KEY, window_start
from tapewatch.operators.depth_replay import BOOK_MEASURES, describe_books, replay_depth
from tapewatch.operators.execution import run_concurrently, prepare_lookup_table
from tapewatch.operators.ranges import with_preceding_max
from tapewatch.sources.storage import checkpoint, observed_checkpoint, overwrite_table
from tapewatch.sources.stores import IdempotentBatchSink, KeyedTable
from tapewatch.sources.tables import DEPTH_EVENTS
from tapewatch.streaming.runtime import Drain, Source, for_each_batch, open_stream
from tapewatch.streaming.sequenced import (
    BatchCounts,
    OpeningBooks,
    RowCountMismatchError,
)

_EVENT_STATUSES = _WAITING, _REPEATED, _SET_ASIDE, _APPLIED = (
    "waiting",
    "repeated",
    "set_aside",
    "applied",
)


def record_live_books(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    checkpoint_dir: str,
    drain: Drain = False,
) -> StreamingQuery:
    """Maintain live books from a stream ordered by ``logged_at``, accounting for every input row.

    The book after each applied event is written to ``books``. Late events never update a book and are written in full
    to ``set_aside``. ``ledger`` holds row and duplicate counts per symbol. A batch fails on a row count mismatch.
    """
    books_sink, late_sink, ledger_sink = (
        IdempotentBatchSink(spark, f"{output_dir}/{name}")
        for name in ("books", "set_aside", "ledger")
    )
    window_buffer = KeyedTable(
        spark, f"{checkpoint_dir}/newest_window", [], DEPTH_EVENTS.schema
    )
    status, is_new = F.col("fate"), F.col("is_new")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        books = OpeningBooks(spark, LevelBook, checkpoint_dir, batch_id)
        buffered = window_buffer.before(batch_id)
        rows = batch.withColumn("is_new", F.lit(True))
        if buffered is not None:
            rows = rows.unionByName(buffered.withColumn("is_new", F.lit(False)))
        classified, pending, ready_count = _classify_events(
            books.with_last_seq(rows), output_dir, batch_id
        )
        classified, metrics = observed_checkpoint(
            classified, unapplied=F.count_if(status.isin(_REPEATED, _SET_ASIDE))
        )
        replayed, applied_count = books.advance(classified.filter(status == _APPLIED))
        BatchCounts(batch_id, ready_count, applied_count, metrics.unapplied).record(
            spark, output_dir
        )

        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        counts = classified.groupBy("symbol", batch_id_col).agg(
            F.count_if(is_new).alias("received"),
            F.count_if(status == _REPEATED).alias(_REPEATED),
            (F.count_if(status == _WAITING) - F.count_if(~is_new)).alias(_WAITING),
        )
        run_concurrently(
            spark,
            lambda: books_sink.append(
                describe_books(replayed).select(
                    *EVENT_KEY, *BOOK_MEASURES, batch_id_col
                ),
                batch_id,
            ),
            lambda: late_sink.append(
                classified.filter(status == _SET_ASIDE).select(
                    *batch.columns, batch_id_col
                ),
                batch_id,
            ),
            lambda: ledger_sink.append(counts, batch_id),
            lambda: window_buffer.upsert(pending.select(*batch.columns), batch_id),
            lambda: books.save(replayed),
        )

    return for_each_batch(
        open_stream(spark, source, DEPTH_EVENTS.schema),
        process_batch,
        checkpoint_dir,
        drain,
    )


def _classify_events(
    rows: DataFrame, output_dir: str, batch_id: int
) -> tuple[DataFrame, DataFrame, int]:
    """Assign each event a status in the ``fate`` column.

    Returns the classified events, the newest window's rows including heartbeats, and the event count of closed windows.
    """
    window, seq = F.col("window"), F.col("seq")
    rows = rows.withColumn("window", F.unix_millis(window_start(F.col("logged_at"))))
    rows, metrics = observed_checkpoint(
        rows.withColumn("_row", F.monotonically_increasing_id()),
        oldest=F.min(window),
        newest=F.max(window),
        newest_before=F.max(F.when(~F.col("is_new"), window)),
    )
    events = rows.filter(F.col("symbol").isNotNull())
    position = F.struct("window", "seq")
    classified = with_preceding_max(
        events,
        ["symbol"],
        ["window", "seq", "_row"],
        {"previous": position, "highest": seq},
    )
    is_duplicate = F.col("previous") == position
    if metrics.newest_before is not None and metrics.oldest < metrics.newest_before:
        # Only a row from an already closed window can duplicate one that an earlier batch has written.
        late_keys = prepare_lookup_table(
            events.filter(window < metrics.newest_before).select(*EVENT_KEY).distinct()
        )
        processed = rows.sparkSession.read.schema(
            "symbol string, seq bigint, batch_id bigint"
        )
        processed = processed.parquet(
            f"{output_dir}/books", f"{output_dir}/set_aside"
        ).filter(F.col("batch_id") < batch_id)
        known_keys = processed.join(late_keys, EVENT_KEY, "left_semi").select(
            *EVENT_KEY, F.lit(True).alias("known")
        )
        classified = classified.join(
            prepare_lookup_table(known_keys.distinct()), EVENT_KEY, "left"
        )
        is_duplicate = is_duplicate | F.col("known")
    status = (
        F.when(window == metrics.newest, _WAITING)
        .when(is_duplicate, _REPEATED)
        .when(seq <= F.greatest("highest", "last_seq"), _SET_ASIDE)
        .otherwise(_APPLIED)
    )
    return (
        classified.withColumn("fate", status),
        rows.filter(window == metrics.newest),
        events.filter(window < metrics.newest).count(),
    )


def reconcile_live_books(
    spark: SparkSession, archive_path: str, output_dir: str
) -> DataFrame:
    """Compare the output of ``record_live_books`` with the archive's books, which also apply late events.

    Writes and returns the ``reconciliation`` table. It breaks down each symbol's ``received`` rows into ``repeated``,
    ``set_aside``, ``applied`` and still ``waiting``, and fails if these do not sum to ``received``. ``diverged``
    counts the applied events after which the two books differ, starting at ``first_diverged_seq``.
    """
    archived = replay_depth(DEPTH_EVENTS.read(spark, archive_path))
    archived = archived.select(*EVENT_KEY, F.struct(*BOOK_MEASURES).alias("archived"))
    has_diverged = reduce(
        or_,
        (~F.col(name).eqNullSafe(F.col("archived")[name]) for name in BOOK_MEASURES),
    )
    live = spark.read.parquet(f"{output_dir}/books").join(archived, EVENT_KEY, "left")
    entries = (
        spark.read.parquet(f"{output_dir}/ledger"),
        spark.read.parquet(f"{output_dir}/set_aside").select(
            "symbol", F.lit(1).alias(_SET_ASIDE)
        ),
        live.select(
            "symbol",
            F.lit(1).alias(_APPLIED),
            F.when(has_diverged, F.col("seq")).alias("diverged_seq"),
        ),
    )
    by_symbol = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entries
    ).groupBy("symbol")
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("received", *_EVENT_STATUSES)
    )
    divergence = F.count("diverged_seq").alias("diverged"), F.min("diverged_seq").alias(
        "first_diverged_seq"
    )
    report = checkpoint(by_symbol.agg(*totals, *divergence))
    if mismatched_row := report.filter(
        F.col("received") != sum(map(F.col, _EVENT_STATUSES))
    ).first():
        raise RowCountMismatchError(
            f"the stored rows do not add up to the input: {mismatched_row}"
        )
    return overwrite_table(report, f"{output_dir}/reconciliation")
