"""Shapley value attribution of a group's internal trading volume.

The value of a coalition of accounts is the volume traded within it. As the accounts join one by
one, each edge is credited to the endpoint that joins later, and each endpoint is later in half of
the permutations. So the exact value is half an account's volume with other members plus all its
self-trades (Deng and Papadimitriou, 1994), and no coalition has to be enumerated.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.settings import estimate_task_count

_ORDERINGS_PER_ROW = 20


def compute_shapley_values(
    internal_edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the exact ``shapley_value`` of each ``account`` from a group's internal edges.

    ``volume_bought`` and ``trades_bought`` count every edge once, so they sum to the group totals.
    """
    endpoints = internal_edges.select(
        *group_keys,
        "volume",
        "trade_count",
        F.posexplode(F.array("seller", "buyer")).alias("is_buyer", "account"),
    )
    return endpoints.groupBy(*group_keys, "account").agg(
        (F.sum("volume") / 2).alias("shapley_value"),
        F.sum(F.col("volume") * F.col("is_buyer")).alias("volume_bought"),
        F.sum(F.col("trade_count") * F.col("is_buyer")).alias("trades_bought"),
    )


def estimate_shapley_values(
    internal_edges: DataFrame,
    group_keys: Sequence[str],
    permutation_count: int = 3000,
    seed: int = 42,
) -> DataFrame:
    """Estimate each account's Shapley value from random permutations, and report its member and self volume.

    Permutation ``k`` orders the accounts by a hash of the account and ``k``. Permutations are never materialized:
    each edge compares the hashes of its two endpoints, so even a very large group is distributed over all tasks.
    """
    edge_columns = [*group_keys, "buyer", "seller", "volume"]
    edges = internal_edges.select(*edge_columns).repartition(
        estimate_task_count(internal_edges), "buyer", "seller"
    )
    hashed_edges = edges.withColumns(
        {
            f"{party}_key": F.xxhash64(F.lit(seed), party)
            for party in ("buyer", "seller")
        }
    )
    # Each exploded row covers a batch of permutations, so that hashing rather than aggregation dominates the cost.
    batch_size = gcd(permutation_count, _ORDERINGS_PER_ROW)
    buyer_is_later = [
        f"int(xxhash64(buyer_key, k + {offset}) > xxhash64(seller_key, k + {offset}))"
        for offset in range(batch_size)
    ]
    credit_counts = (
        hashed_edges.withColumn(
            "k",
            F.explode(
                F.sequence(F.lit(0), F.lit(permutation_count - 1), F.lit(batch_size))
            ),
        )
        .groupBy(*edge_columns)
        .agg(F.sum(F.expr(" + ".join(buyer_is_later))).alias("later"))
    )
    endpoints = credit_counts.select(
        *group_keys,
        "volume",
        (F.col("buyer") == F.col("seller")).alias("is_self"),
        F.stack(
            F.lit(2), "buyer", "later", "seller", permutation_count - F.col("later")
        ).alias("account", "credited"),
    )
    volume = F.col("volume")
    return endpoints.groupBy(*group_keys, "account").agg(
        F.sum(F.when(F.col("is_self"), 0).otherwise(volume)).alias("member_volume"),
        F.shiftright(F.sum(F.when(F.col("is_self"), volume).otherwise(0)), 1).alias(
            "self_volume"
        ),
        F.round(
            F.sum(volume.cast("decimal(19,0)") * F.col("credited")) / permutation_count,
            6,
        )
        .cast("double")
        .alias("shapley_value"),
    )
