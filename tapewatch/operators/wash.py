"""Wash trading detection: find accounts that trade in a cycle, and the ringleader of each group.

A *community* is a strongly connected component of the buyer-to-seller graph that has two or more
accounts, or one account that trades with itself. Its id is its smallest account id. ``scope`` lists
the columns, such as ``["symbol"]``, that partition the trades into independent graphs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import utc_day
from tapewatch.operators.components import (
    find_components_through_edges,
    find_strongly_connected_components,
)
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.operators.ranges import with_rank
from tapewatch.operators.shapley import compute_shapley_values
from tapewatch.sources.storage import checkpoint

_PARTY_COLUMNS = ["buyer", "seller"]
_BY_DAY = ["day"]


def is_complete_trade() -> Column:
    return (
        F.col("buyer").isNotNull()
        & F.col("seller").isNotNull()
        & F.col("volume").isNotNull()
    )


def deduplicate_trades(trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete trades and deduplicate the rest. Rows sharing a ``trade_id`` are assumed identical."""
    return (
        trades.filter(is_complete_trade())
        .select("trade_id", *scope, *_PARTY_COLUMNS, "volume")
        .distinct()
    )


def sum_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum ``volume`` and ``trade_count`` over edges that have the same buyer and seller."""
    grouped = edges.groupBy(*scope, *_PARTY_COLUMNS)
    return grouped.agg(
        F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count")
    )


def build_trade_graph(trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate trades into one edge per buyer-seller pair, with its ``volume`` and ``trade_count``."""
    return sum_edges(
        deduplicate_trades(trades, scope).withColumn("trade_count", F.lit(1)), scope
    )


def _to_src_dst_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.select(
        *scope, F.col("buyer").alias("src"), F.col("seller").alias("dst")
    )


def _assign_community_ids(
    components: DataFrame, graph_edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    candidates = components.union(graph_edges.filter("src = dst"))
    return candidates.groupBy(*scope, F.col("vertex").alias("account")).agg(
        F.min("root").alias("community_id")
    )


def find_community_members(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each ``account`` in a community, with its ``community_id``. ``edges`` should be materialized."""
    graph_edges = _to_src_dst_edges(edges, scope)
    return _assign_community_ids(
        find_strongly_connected_components(graph_edges, scope), graph_edges, scope
    )


def _update_community_members(
    edges: DataFrame, previous_members: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Incrementally update ``previous_members`` for a graph that has gained ``new_edges``.

    The result matches ``find_community_members``. Communities can merge but never split, so each existing
    one is contracted to a single vertex, its id. Every remaining cycle then passes through a new edge.
    """
    previous_members = prepare_lookup_table(
        previous_members.select("account", F.col("community_id").alias("stand_in"))
    )

    def contract_communities(pairs: DataFrame) -> DataFrame:
        for party in _PARTY_COLUMNS:
            pairs = pairs.join(
                previous_members.withColumnRenamed("account", party), party, "left"
            )
            pairs = pairs.withColumn(party, F.coalesce("stand_in", party)).drop(
                "stand_in"
            )
        return _to_src_dst_edges(pairs, []).distinct()

    contracted_edges = checkpoint(contract_communities(edges))
    contracted_members = prepare_lookup_table(
        _assign_community_ids(
            find_components_through_edges(
                contracted_edges, contract_communities(new_edges)
            ),
            contracted_edges,
            [],
        )
    )
    remaining_members = previous_members.filter("account != stand_in").join(
        contracted_members.withColumnRenamed("account", "stand_in"), "stand_in"
    )
    return contracted_members.unionByName(remaining_members.drop("stand_in"))


def _filter_intra_community_edges(
    edges: DataFrame, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    with_buyer_community = edges.join(
        members.withColumnRenamed("account", "buyer"), [*scope, "buyer"]
    )
    return with_buyer_community.join(
        members.withColumnRenamed("account", "seller"),
        [*scope, "seller", "community_id"],
        "left_semi",
    )


def find_community_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the edges whose buyer and seller are in the same community, with its ``community_id``."""
    edges = checkpoint(edges)
    return _filter_intra_community_edges(
        edges, prepare_lookup_table(find_community_members(edges, scope)), scope
    )


def member_shares(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute and checkpoint the Shapley value of every community member."""
    return checkpoint(
        compute_shapley_values(
            find_community_edges(edges, scope), [*scope, "community_id"]
        )
    )


def recompute_changed_shares(
    edges: DataFrame,
    previous_members: DataFrame,
    new_edges: DataFrame,
    updated_edges: DataFrame,
) -> DataFrame:
    """Recompute ``member_shares`` for only the communities that changed since ``previous_members`` was computed.

    ``updated_edges`` holds the edges that have gained a trade since then; ``new_edges`` is the subset with no earlier trades.
    """
    edges = checkpoint(edges)
    members = prepare_lookup_table(
        _update_community_members(edges, previous_members, new_edges)
    )
    changed_ids = prepare_lookup_table(
        _filter_intra_community_edges(updated_edges, members)
        .select("community_id")
        .distinct()
    )
    community_edges = _filter_intra_community_edges(
        edges,
        prepare_lookup_table(members.join(changed_ids, "community_id", "left_semi")),
    )
    return checkpoint(compute_shapley_values(community_edges, ["community_id"]))


def summarize_communities(shares: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each community's size, volume and trade count, and its ``ringleader`` with their ``shapley_value``.

    The ringleader has the highest Shapley value, with ties broken by the smallest account id.
    """
    leader = F.min(
        F.struct((-F.col("shapley_value")).alias("order"), "account", "shapley_value")
    )
    return shares.groupBy(*scope, "community_id").agg(
        F.count("*").alias("community_size"),
        F.sum("volume_bought").alias("community_volume"),
        F.sum("trades_bought").alias("trade_count"),
        leader["account"].alias("ringleader"),
        leader["shapley_value"].alias("shapley_value"),
    )


def rank_communities(communities: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``community_rank`` within each scope, ordering by descending volume and breaking ties by id."""
    return with_rank(
        communities, scope, F.col("community_volume"), "community_id", "community_rank"
    )


def find_suspect_groups(communities: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the top community of each scope in ``rank_communities`` order, without a full sort."""
    sort_keys = F.desc("community_volume"), "community_id"
    if not scope:
        return communities.orderBy(*sort_keys).limit(1)
    rank = F.row_number().over(Window.partitionBy(*scope).orderBy(*sort_keys))
    return communities.withColumn("_place", rank).filter("_place = 1").drop("_place")


def find_ringleaders(trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find each scope's top community, if any, and its ringleader from raw trades."""
    return find_suspect_groups(
        summarize_communities(
            member_shares(build_trade_graph(trades, scope), scope), scope
        ),
        scope,
    )


def with_community(
    shares: DataFrame, communities: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each member to its community's columns and add ``is_ringleader``."""
    joined = shares.join(
        prepare_lookup_table(communities.drop("shapley_value")),
        [*scope, "community_id"],
    )
    return joined.withColumn("is_ringleader", F.col("account") == F.col("ringleader"))


def find_daily_members(trades: DataFrame) -> DataFrame:
    """Find the community members in each UTC ``day``'s trade graph, with their share of that day's volume.

    Over weeks, ordinary trading connects most active accounts into one large component. Within a day it seldom does.
    """
    shares = member_shares(
        build_trade_graph(
            trades.withColumn("day", utc_day(F.col("traded_at"))), _BY_DAY
        ),
        _BY_DAY,
    )
    members = with_community(shares, summarize_communities(shares, _BY_DAY), _BY_DAY)
    return members.select(
        "day",
        "account",
        "community_id",
        "community_size",
        "shapley_value",
        "is_ringleader",
    )


def summarize_account_history(members: DataFrame) -> DataFrame:
    """Aggregate ``find_daily_members`` per account: days as a member, days as ringleader and longest membership streak.

    An account has at most one row per day, so even a dealer's window partition is bounded by the number of days.
    """
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("account").orderBy("day"))
    )
    streak_days = F.count("*").over(Window.partitionBy("account", "_streak"))
    with_streaks = members.withColumn("_streak", streak_key).withColumn(
        "_streak_days", streak_days
    )
    return with_streaks.groupBy("account").agg(
        F.count("*").alias("days_in_circle"),
        F.count_if("is_ringleader").alias("days_as_ringleader"),
        F.max("_streak_days").alias("longest_streak"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("shapley_value").alias("shapley_value"),
    )
