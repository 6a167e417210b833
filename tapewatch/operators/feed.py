"""Raw venue message processing: classification, depth event extraction and feed statistics.

A *message* has ``message_id``, ``received_at``, ``channel_symbol`` and a JSON ``payload``, optionally
wrapped in a ``{stream, data}`` envelope. Everything here except the timeline also supports streaming.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.documents import (
    allow_duplicate_json_keys,
    has_key,
    integer_member,
    is_object,
    member,
    parse_wrapped_json,
    get_string_field,
    unwrap_json,
)
from tapewatch.functions.numbers import safe_divide
from tapewatch.operators.execution import with_columns_evaluated_once
from tapewatch.operators.ranges import with_row_number, with_preceding_sums
from tapewatch.sources.storage import checkpoint
from tapewatch.sources.tables import DEPTH_SIDE_TYPE
from tapewatch.sources.wire import DELTA, SNAPSHOT, STREAM_FIELDS, serialize_event

# Quote assets of the monitored markets.
QUOTE_ASSETS = ("usdt", "usdc", "fdusd", "btc", "eth", "bnb")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``kind`` (snapshot, delta, other or malformed), ``wrapped`` and ``payload_bytes``."""
    return _parse_and_classify(messages).drop("_document", "_body")


def _parse_and_classify(messages: DataFrame) -> DataFrame:
    document = F.col("_document")
    body = F.col("_body")
    parsed = (
        with_columns_evaluated_once(
            allow_duplicate_json_keys(messages),
            _document=parse_wrapped_json(F.col("payload")),
        )
        .withColumn("_document", unwrap_json(document, F.col("payload")))
        .withColumn(
            "_body", F.when(has_key(document, "stream"), member(document, "data"))
        )
        .withColumns({"wrapped": body.isNotNull(), "_body": F.coalesce(body, document)})
    )
    kind = (
        F.when(~is_object(body), "malformed")
        .when(has_key(body, "bids") & has_key(body, "asks"), "snapshot")
        .when(member(body, "e", "string") == DELTA, "delta")
        .otherwise("other")
    )
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    return with_columns_evaluated_once(parsed, kind=kind).withColumn(
        "payload_bytes", payload_bytes
    )


def is_depth_message() -> Column:
    return F.col("kind").isin("snapshot", "delta")


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Add the ``classify_messages`` columns, plus depth event columns that are only meaningful for depth messages."""
    body = F.col("_body")
    is_snapshot = F.col("kind") == "snapshot"

    def extract_side(snapshot_key: str, delta_key: str) -> Column:
        entries = F.when(is_snapshot, member(body, snapshot_key, DEPTH_SIDE_TYPE))
        entries = entries.otherwise(member(body, delta_key, DEPTH_SIDE_TYPE))
        return F.transform(
            F.filter(entries, lambda entry: F.size(entry) >= 2),
            lambda entry: F.slice(entry, 1, 2),
        )

    stream_name = F.when(
        F.col("wrapped"), get_string_field(F.col("_document"), "stream")
    )
    event_cols = {
        "symbol": F.lower(
            F.trim(F.coalesce(F.substring_index(stream_name, "@", 1), "channel_symbol"))
        ),
        "seq": F.when(is_snapshot, integer_member(body, "lastUpdateId")).otherwise(
            integer_member(body, "u")
        ),
        "event_type": F.when(is_snapshot, SNAPSHOT).otherwise(DELTA),
        "event_ms": F.when(is_snapshot, F.unix_millis("received_at")).otherwise(
            integer_member(body, "E")
        ),
        "bids": extract_side("bids", "b"),
        "asks": extract_side("asks", "a"),
        "is_snapshot": is_snapshot,
    }
    return (
        _parse_and_classify(messages).withColumns(event_cols).drop("_document", "_body")
    )


def extract_depth_events(messages: DataFrame) -> DataFrame:
    """Extract the depth events from a feed. Snapshots have no event time, so their arrival time is used."""
    events = normalize_messages(messages).filter(is_depth_message())
    return events.select(
        "message_id",
        "received_at",
        "symbol",
        *(field.column for field in STREAM_FIELDS)
    )


def get_tradable_symbols(
    instruments: DataFrame, quote_assets: Sequence[str] = QUOTE_ASSETS
) -> DataFrame:
    """Return the distinct, lowercased symbols that are trading against one of the quote assets."""
    symbol = F.lower("symbol")
    has_quote_asset = reduce(
        lambda left, right: left | right,
        (symbol.endswith(asset) for asset in quote_assets),
    )
    return (
        instruments.filter((F.col("status") == "TRADING") & has_quote_asset)
        .select(symbol.alias("symbol"))
        .distinct()
    )


def build_subscription_list(
    instruments: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the tradable symbols with their ``position`` in sort order, optionally only the first ``limit``."""
    symbols = with_row_number(
        get_tradable_symbols(instruments), [], ["symbol"], "position"
    )
    symbols = symbols.withColumn("position", F.col("position").cast("int"))
    return symbols if limit is None else symbols.filter(F.col("position") <= limit)


def _with_rates(totals: DataFrame, elapsed_micros: Column) -> DataFrame:
    seconds = F.greatest(elapsed_micros / 1e6, F.lit(1e-9))
    return totals.withColumns(
        {
            "avg_message_bytes": safe_divide(F.col("input_bytes"), F.col("messages")),
            "messages_per_second": F.col("messages") / seconds,
            "bytes_per_second": F.col("input_bytes") / seconds,
        }
    )


def compute_feed_totals(messages: DataFrame) -> DataFrame:
    """Return a single row with message and depth update counts, bytes received and published, and throughput."""
    totals = normalize_messages(messages).agg(
        F.count("*").alias("messages"),
        F.count_if(is_depth_message()).alias("depth_updates"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("input_bytes"),
        F.coalesce(
            F.sum(F.when(is_depth_message(), F.octet_length(serialize_event()))),
            F.lit(0),
        ).alias("output_bytes"),
        (
            F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))
        ).alias("elapsed"),
    )
    return _with_rates(totals, F.col("elapsed")).drop("elapsed")


def compute_feed_timeline(messages: DataFrame, report_interval: int = 100) -> DataFrame:
    """Return running totals and throughput every ``report_interval`` messages in arrival order, and at the end."""
    order_cols = ["received_at", "message_id"]
    message_stats = checkpoint(
        classify_messages(messages).select(
            *order_cols, is_depth_message().cast("int").alias("depth"), "payload_bytes"
        )
    )
    message_count, start_micros = message_stats.agg(
        F.count("*"), F.unix_micros(F.min("received_at"))
    ).first()
    increments = {
        "messages": F.lit(1),
        "depth_updates": F.col("depth"),
        "input_bytes": F.col("payload_bytes"),
    }
    running_totals = with_preceding_sums(
        message_stats, [], order_cols, increments
    ).withColumns({name: F.col(name) + increments[name] for name in increments})
    timeline = running_totals.filter(
        (F.col("messages") % report_interval == 0)
        | (F.col("messages") == message_count)
    )
    timeline = timeline.select(
        "messages", "message_id", "received_at", "depth_updates", "input_bytes"
    )
    return _with_rates(timeline, F.unix_micros("received_at") - F.lit(start_micros))
