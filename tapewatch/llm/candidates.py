"""Generates candidate pairs of sets from the members of inverted lists and verifies their similarity.

A candidate pairs a set that probes a list with a smaller set indexed in it. It is pruned if the two are already
connected, if their sizes differ too much, or by the pigeonring principle (Qin and Xiao, 2018): two similar sets have
a segment from which every chain of segments has fewer differences than probes, and that segment's probe finds the pair.
A cell whose parity differs contains a difference, so eight parity words give a lower bound on a chain's differences.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum
from tapewatch.llm.segments import CHAIN_WORDS
from tapewatch.settings import estimate_task_count
from tapewatch.sources.storage import Materializer

MEMBER_COLUMNS = ("list_id", "set_id", "is_guest", "segment", "probing", "allowed")

_CHAIN_COLUMNS = [f"chain_{index}" for index in range(CHAIN_WORDS)]

# Differences in the same cell cancel out. A pair within this fraction of its bound is probably similar.
_PROMISING_SHARE = 0.85


def find_unresolved_members(
    members: DataFrame, roots: DataFrame, block_members: int, materialize: Materializer
) -> DataFrame:
    """Return the members of lists in which a probe can still match another component, each with its ``root``.

    ``is_major`` flags members of a list's largest component, and ``blocks`` is the number of join blocks for the list.
    """
    weights = roots.groupBy("root").agg(F.count("*").alias("weight"))
    nodes = roots.join(weights, "root").unionByName(
        weights.withColumn("node", F.col("root"))
    )
    labelled = members.select(*MEMBER_COLUMNS).join(
        materialize(nodes.withColumnRenamed("node", "set_id")), "set_id", "left"
    )
    labelled = materialize(
        labelled.withColumns(
            {
                "root": F.coalesce("root", "set_id"),
                "weight": F.coalesce("weight", F.lit(0)),
            }
        )
    )
    list_stats = labelled.groupBy("list_id").agg(
        ((F.min("root") < F.max("root")) & (F.min("probing") < F.max("probing"))).alias(
            "is_contested"
        ),
        F.max_by("root", "weight").alias("major"),
        F.ceil(F.count("*") / block_members).alias("blocks"),
    )
    unresolved = labelled.join(
        materialize(list_stats.filter("is_contested")), "list_id"
    )
    return unresolved.select(
        *MEMBER_COLUMNS,
        "root",
        "blocks",
        (F.col("root") == F.col("major")).alias("is_major"),
    )


def _max_distance(total_size: Column, threshold: Fraction) -> Column:
    ratio = (1 - threshold) / (1 + threshold)
    return total_size * ratio.numerator / ratio.denominator


def with_chain_parities(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's ``size`` and the parities of the chain starting at its segment. Small sets use their whole ring."""
    joined = members.join(sets.select("set_id", "size", "parities"), "set_id")
    parities = F.col("parities")[F.col("is_guest").cast("int")]
    ring_size = F.size(parities)
    first_segment = F.when(ring_size > CHAIN_WORDS, F.col("segment")).otherwise(0)
    first_word = F.shiftright(first_segment, 3)
    words = [
        F.when(ring_size > i, parities[(first_word + i) % ring_size]).otherwise(0)
        for i in range(CHAIN_WORDS)
    ]
    words[0] = F.call_function("shiftrightunsigned", words[0], first_segment % 8 * 8)
    return joined.select(
        *members.columns,
        "size",
        *(word.alias(name) for name, word in zip(_CHAIN_COLUMNS, words)),
    )


def generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs (one, other) from the output of ``with_chain_parities``, once per matching list.

    Each pair has the ``root`` of ``other``, the observed ``differences`` and an ``is_doubtful`` flag. Only members outside
    a list's largest component are replicated across its blocks, so pairs within that component are never generated.
    """
    blocks = F.col("blocks")
    join_keys = ["list_id", "host_probes", "block"]
    salted = members.filter("is_major OR NOT probing").withColumns(
        {"host_probes": F.col("probing"), "block": F.pmod(F.xxhash64("set_id"), blocks)}
    )
    replicated = members.filter("NOT is_major").withColumns(
        {
            "host_probes": ~F.col("probing"),
            "block": F.explode(F.sequence(F.lit(0), blocks - 1)),
        }
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"visitor.{name}"), F.col(f"host.{name}")

    (size, other_size), (set_id, other_id), (root, other_root) = map(
        get_column_pair, ("size", "set_id", "root")
    )
    larger_is_probing = (
        (other_size > size) | ((other_size == size) & (other_id > set_id))
    ) == F.col("host_probes")
    size_filter = (
        F.least(size, other_size) * threshold.denominator
        >= F.greatest(size, other_size) * threshold.numerator
    )
    max_differences = F.least(
        _max_distance(size + other_size, threshold), *get_column_pair("allowed")
    )
    differences = reduce(
        add,
        (
            F.bit_count(left.bitwiseXOR(right))
            for left, right in map(get_column_pair, _CHAIN_COLUMNS)
        ),
    )

    replicated, salted = (
        side.repartition(estimate_task_count(members), *join_keys)
        for side in (replicated, salted)
    )
    joined = replicated.alias("visitor").join(
        salted.hint("merge").alias("host"), join_keys
    )
    candidates = joined.filter(
        (root != other_root)
        & larger_is_probing
        & size_filter
        & (differences <= max_differences)
    )
    columns = {
        "one": set_id,
        "other": other_id,
        "root": other_root,
        "differences": differences,
    }
    columns |= zip(("one_is_guest", "other_is_guest"), get_column_pair("is_guest"))
    is_borderline = (differences > _PROMISING_SHARE * max_differences).alias(
        "is_doubtful"
    )
    return candidates.select(
        *(value.alias(name) for name, value in columns.items()), is_borderline
    )


def select_best_pairs(pairs: DataFrame, seed: int) -> DataFrame:
    """Select one pair per set from ``generate_candidate_pairs``, with its approximate candidate count as ``others``.

    All sets rank components in the same order, so a cluster of similar sets merges in one or two passes.
    """
    component_rank = F.pmod(F.xxhash64("root", F.lit(seed)), F.lit(1 << 30))
    priority = F.shiftleft(F.col("is_doubtful").cast("long"), 60) + F.shiftleft(
        component_rank, 30
    )
    return pairs.groupBy("one").agg(
        F.min_by("other", priority + F.col("differences")).alias("other"),
        F.approx_count_distinct("other", 0.3).alias("others"),
    )


def filter_remaining_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Deduplicate the pairs from ``generate_candidate_pairs`` and drop those ruled out by their full ring parities."""
    pairs = pairs.select("one", "other", "one_is_guest", "other_is_guest").distinct()
    for side in ("one", "other"):
        joined = pairs.join(sets.withColumnRenamed("set_id", side), side)
        ring = F.col("fine_parities")[F.col(f"{side}_is_guest").cast("int")].alias(
            f"{side}_ring"
        )
        pairs = joined.select(*pairs.columns, F.col("size").alias(f"{side}_size"), ring)
    differences = F.zip_with(
        "one_ring",
        "other_ring",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    return pairs.filter(
        array_sum(differences)
        <= _max_distance(F.col("one_size") + F.col("other_size"), threshold)
    )


def verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pair (one, other) with an ``is_similar`` flag, based on the exact Jaccard similarity of its stored shingles."""
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.select(
                F.col("set_id").alias(side), F.col("shingles").alias(f"{side}_shingles")
            ),
            side,
        )
    intersection_size = F.size(
        F.array_intersect("one_shingles", "other_shingles")
    ).cast("long")
    total_size = F.size("one_shingles").cast("long") + F.size("other_shingles")
    is_similar = (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs.select("one", "other", is_similar.alias("is_similar"))
