"""Full-history and daily wash-trading reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import MICROS_PER_DAY
from tapewatch.operators import wash
from tapewatch.operators.execution import run_concurrently
from tapewatch.settings import PAGE_ITEMS
from tapewatch.sources.storage import (
    checkpoint,
    replace_csv,
    replace_json,
    overwrite_table,
)
from tapewatch.sources.stores import PartitionedTable
from tapewatch.sources.tables import TRADES

_DAILY_MEMBERS_SCHEMA = "account string, community_id string, community_size bigint, shapley_value double, is_ringleader boolean, day date"


def report_wash_trading(
    spark: SparkSession, trades_path: str, output_dir: str
) -> DataFrame:
    """Find and rank communities across all symbols, and attribute their volume to members by Shapley value.

    Writes ``communities.json``, ``shapley_values.json``, ``shapley_values.csv`` and
    ``trade_counts.json`` under ``output_dir``. Returns one row per member account.
    """
    trades = TRADES.read(spark, trades_path)
    shares, _ = run_concurrently(
        spark,
        lambda: wash.member_shares(wash.build_trade_graph(trades)),
        lambda: replace_json(_trade_counts(trades), f"{output_dir}/trade_counts.json"),
    )
    members = checkpoint(
        wash.with_community(
            shares, wash.rank_communities(wash.summarize_communities(shares))
        )
    )
    shapley_df = members.select(
        "account",
        "community_id",
        "community_rank",
        "community_volume",
        "shapley_value",
        "is_ringleader",
    )
    run_concurrently(
        spark,
        lambda: replace_json(
            _paginate_communities(members), f"{output_dir}/communities.json"
        ),
        lambda: replace_json(shapley_df, f"{output_dir}/shapley_values.json"),
        lambda: replace_csv(shapley_df, f"{output_dir}/shapley_values.csv"),
    )
    return shapley_df


def report_daily_circles(
    spark: SparkSession,
    trades_path: str,
    output_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Find trading cycles completed within a single UTC day and update each account's history.

    Reads only the trades from ``first_day`` to ``last_day`` (inclusive ISO dates, unbounded by default) and overwrites
    only those partitions of ``daily_members``. A nightly run therefore searches one day's graph, and a day with late
    or corrected trades can be rerun. ``account_records`` is then rebuilt from all stored days and returned.
    """
    start, end = (day and date.fromisoformat(day) for day in (first_day, last_day))
    if start and end and start > end:
        raise ValueError(f"{start} comes after {end}")
    table = PartitionedTable(
        spark, f"{output_dir}/daily_members", _DAILY_MEMBERS_SCHEMA, "day", ["account"]
    )
    trades, stored = TRADES.read(spark, trades_path), table.read_for_update()
    if start:
        trades, stored = trades.filter(
            F.col("traded_at") >= _utc_day_start(start)
        ), stored.filter(F.col("day") >= start)
    if end:
        trades, stored = trades.filter(
            F.col("traded_at") < _utc_day_start(end, 1)
        ), stored.filter(F.col("day") <= end)
    table.replace(
        wash.find_daily_members(trades),
        [str(day) for (day,) in stored.select("day").distinct().collect()],
    )
    return overwrite_table(
        wash.summarize_account_history(table.read()), f"{output_dir}/account_records"
    )


def _utc_day_start(day: date, offset_days: int = 0) -> Column:
    """Return the start of a UTC day as a constant expression, which allows Parquet predicate pushdown."""
    return F.timestamp_micros(
        (F.unix_date(F.lit(day)) + offset_days) * F.lit(MICROS_PER_DAY)
    )


def _trade_counts(trades: DataFrame) -> DataFrame:
    rows_per_trade = trades.groupBy(
        "trade_id", wash.is_complete_trade().alias("complete")
    ).count()
    return rows_per_trade.agg(
        F.count_if("complete").alias("used"),
        F.count_if(~F.col("complete")).alias("skipped"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated"),
    )


def _paginate_communities(members: DataFrame) -> DataFrame:
    """Collect each community's accounts into one record, splitting very large communities into several pages."""
    num_pages = F.ceil(F.col("community_size") / PAGE_ITEMS.of(members.sparkSession))
    community_cols = [
        "community_rank",
        "community_id",
        "community_size",
        "community_volume",
        "ringleader",
    ]
    return (
        members.groupBy(
            *community_cols, F.pmod(F.xxhash64("account"), num_pages).alias("page")
        )
        .agg(F.sort_array(F.collect_list("account")).alias("accounts"))
        .withColumn("is_suspect_group", F.col("community_rank") == 1)
        .orderBy("community_rank", "page")
    )
