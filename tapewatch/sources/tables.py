"""Schemas and readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapewatch.settings import estimate_task_count

# One side of a depth event: an array of [price, quantity] string pairs.
DEPTH_SIDE_TYPE = "array<array<string>>"


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as ``<name>.parquet`` in a data directory."""

    name: str
    identity: tuple[str, ...]
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path(data_dir), spread)

    def read(self, spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
        """Read the table from ``path``.

        Set ``spread`` when parsing every row: a table with fewer files than the default parallelism
        is then repartitioned across all cores. A table with enough files is never shuffled.
        """
        df = spark.read.schema(self.schema).parquet(path)
        if spread and len(df.inputFiles()) < spark.sparkContext.defaultParallelism:
            return df.repartition(estimate_task_count(df), *self.identity)
        return df


DEPTH_EVENTS = Table(
    "depth_events",
    ("symbol", "seq"),
    "symbol string, seq bigint, logged_at timestamp, event_type string, event_ms bigint, "
    f"bids {DEPTH_SIDE_TYPE}, asks {DEPTH_SIDE_TYPE}, is_snapshot boolean, label int",
)
DEPTH_PROBES = Table(
    "depth_probes",
    ("probe_id",),
    "probe_id bigint, symbol string, seq bigint, side string, price double",
)
FEED_MESSAGES = Table(
    "feed_messages",
    ("message_id",),
    "message_id bigint, received_at timestamp, channel_symbol string, payload string",
)
# A long replay is stored as several documents, each with the index of its first event in first_event_no.
# That column may be omitted if every row holds a whole file.
REPLAY_FILES = Table(
    "replay_files",
    ("file_id", "first_event_no"),
    "file_id bigint, first_event_no bigint, body string",
)
MATRIX_LINES = Table(
    "matrix_lines",
    ("file_id", "line_no"),
    "file_id bigint, line_no bigint, line string",
)
ORDER_EVENTS = Table(
    "order_events",
    ("symbol", "seq"),
    "symbol string, seq bigint, ts timestamp, action string, order_id bigint, side string, "
    "price double, volume bigint",
)
BOOK_STATES = Table(
    "book_states",
    ("book_id",),
    "book_id bigint, symbol string, captured_at timestamp, "
    "resting array<struct<order_id:bigint,side:string,price:double,volume:bigint,placed_ms:bigint>>, "
    "suspect_order_id bigint, market_order_volume bigint, orders_added bigint, orders_removed bigint",
)
SCENARIOS = Table(
    "scenarios",
    ("scenario_id",),
    "scenario_id bigint, market_volume bigint, noise array<struct<side:string,u:double,volume:bigint>>",
)
TRADES = Table(
    "trades",
    ("trade_id",),
    "trade_id bigint, symbol string, traded_at timestamp, buyer string, seller string, volume bigint",
)
COALITIONS = Table(
    "coalitions",
    ("coalition_id", "account"),
    "coalition_id bigint, account string",
)
FEATURE_ROWS = Table(
    "feature_rows",
    ("row_id",),
    "row_id bigint, dataset string, spread string, bid_vol string, ask_vol string, "
    "imbalance string, cancel_rate string, label string",
)
INSTRUMENTS = Table(
    "instruments",
    ("symbol", "status"),
    "symbol string, status string, base_asset string, quote_asset string",
)
