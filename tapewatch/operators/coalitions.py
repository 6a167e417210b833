"""Trading volume within coalitions (account watchlists). Unlike communities, coalitions may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.operators.ranges import with_rank
from tapewatch.operators.shapley import compute_shapley_values


def _get_distinct_members(coalitions: DataFrame) -> DataFrame:
    return (
        coalitions.filter(F.col("account").isNotNull())
        .select("coalition_id", "account")
        .distinct()
    )


def get_coalition_edges(edges: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Return each edge once for every coalition that contains both its buyer and its seller.

    A dealer has many coalitions and many edges, so joining on it would cause a row explosion. Instead, each edge
    is joined on the party with fewer coalitions, and the other party's membership is checked with a semi join.
    """
    members = _get_distinct_members(coalitions)
    membership_counts = prepare_lookup_table(members.groupBy("account").count())
    for party in ("buyer", "seller"):
        edges = edges.join(membership_counts.toDF(party, f"{party}_lists"), party)
    parties = F.when(
        F.col("buyer_lists") <= F.col("seller_lists"), F.array("buyer", "seller")
    )
    parties = parties.otherwise(F.array("seller", "buyer"))
    members = prepare_lookup_table(members)
    return (
        edges.withColumns({"rarer": parties[0], "other": parties[1]})
        .join(members.toDF("coalition_id", "rarer"), "rarer")
        .join(
            members.toDF("coalition_id", "other"),
            ["coalition_id", "other"],
            "left_semi",
        )
        .select("coalition_id", "buyer", "seller", "volume", "trade_count")
    )


def compute_coalition_totals(edges: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Compute each coalition's ``members`` count, ``internal_volume`` and ``trade_count``."""
    sizes = coalitions.groupBy("coalition_id").agg(
        F.count_distinct("account").alias("members")
    )
    totals = get_coalition_edges(edges, coalitions).groupBy("coalition_id")
    totals = totals.agg(
        F.sum("volume").alias("internal_volume"),
        F.sum("trade_count").alias("trade_count"),
    )
    return sizes.join(totals, "coalition_id", "left").fillna(0)


def compute_coalition_shares(edges: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Compute each member's exact ``shapley_value`` within its coalition, and its ``member_rank`` by that value."""
    shapley_values = compute_shapley_values(
        get_coalition_edges(edges, coalitions), ["coalition_id"]
    )
    shares = _get_distinct_members(coalitions).join(
        shapley_values, ["coalition_id", "account"], "left"
    )
    shares = shares.select(
        "coalition_id",
        "account",
        F.coalesce("shapley_value", F.lit(0.0)).alias("shapley_value"),
    )
    return with_rank(
        shares, ["coalition_id"], F.col("shapley_value"), "account", "member_rank"
    )
