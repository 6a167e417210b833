"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Two similar sets differ in few shingles, so in at least one segment they are equal or differ by a single shingle.

1. Deduplicate identical texts and count all segment subsets. A set with more unshared subsets than the
   maximum allowed distance cannot have a match. This prunes most of a corpus.
2. Index the remaining sets by their subsets and one-deletion neighbourhoods. Each set allocates its
   required probes to the segments with the shortest inverted lists.
3. Verify each set against its *hub*, the set with the highest typicality in any of its inverted lists. Sets that
   pass are connected through the hub and are never compared pairwise, however many there are.
4. Filter cross-component candidates by size and parities. While many remain, verify only the best candidate
   for each set and merge components. Then verify all remaining candidates.

No pair is verified twice or after it is known to be connected. Only verification shuffles a set's shingles.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm import candidates, segments
from tapewatch.llm.bloom_cascade import BloomFilter
from tapewatch.llm.frames import (
    join_results,
    digest,
    row_key,
    spread,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from tapewatch.operators.islands import find_component_roots
from tapewatch.sources.storage import Materializer, scratch_tables, stored_table

# Number of inverted list members that a task holds in memory at a time.
BLOCK_MEMBERS = 1024

# Verify all remaining candidates in one final pass once there are at most this many per indexed set.
_LAST_PAIRS_PER_SET = 2


def _build_distinct_sets(
    docs: DataFrame,
    keys: DataFrame,
    partitioner: segments.SetPartitioner,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per distinct text. Duplicates are detected from ``keys``, so only likely duplicates are shuffled."""
    duplicate_keys = materialize(
        keys.groupBy(F.col("text_key").alias("key")).count().filter("count > 1")
    )
    may_be_duplicate = BloomFilter.of(
        duplicate_keys, duplicate_keys.count(), materialize
    ).admits(F.col("text_key"))
    texts = docs.select(
        F.col("doc_id").alias("first_id"), text_or_empty().alias("text")
    )
    texts = with_struct_fields(texts, F.struct(digest(F.col("text")).alias("text_key")))
    duplicate_groups = texts.filter(may_be_duplicate).groupBy("text_key")
    deduplicated = duplicate_groups.agg(
        F.min("first_id").alias("first_id"), F.first("text").alias("text")
    )
    distinct_texts = (
        texts.filter(~may_be_duplicate)
        .unionByName(deduplicated)
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    measure_udf = F.arrow_udf(partitioner.measure, segments.MEASURE_SCHEMA)
    return distinct_texts.withColumn("measure", measure_udf("text")).select(
        *distinct_texts.columns, "measure.*"
    )


def _find_candidate_sets(
    sets: DataFrame, partitioner: segments.SetPartitioner
) -> DataFrame:
    """Return the sets that may have a match, flagging the partitionings (own, guest) under which one is possible."""
    subsets = spread(sets.select("set_id", "text")).mapInArrow(
        partitioner.subset_signatures, segments.SUBSET_SCHEMA
    )
    signature_counts = subsets.groupBy("signature").agg(
        F.count("*").alias("holders"), F.max("seat").alias("seat")
    )
    is_guest = F.col("seat") % 2 == 1
    unshared_counts = (
        signature_counts.filter(F.col("holders") == 1)
        .groupBy(F.shiftright("seat", 1).alias("set_id"))
        .agg(F.count_if(~is_guest).alias("own"), F.count_if(is_guest).alias("guest"))
    )
    candidate_flags = {
        f"{role}_open": F.coalesce(role, F.lit(0)) <= F.col(f"{role}_distance")
        for role in ("own", "guest")
    }
    flagged_sets = sets.join(unshared_counts, "set_id", "left").withColumns(
        candidate_flags
    )
    return flagged_sets.select("set_id", *candidate_flags).filter(
        "own_open OR guest_open"
    )


def _build_inverted_lists(entries: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute inverted list lengths and use them to allocate probes for each set and partitioning (``seat``)."""
    list_lengths = entries.groupBy("signature").agg(
        F.count("share").alias("wholes"),
        F.count_if(F.col("share").isNull()).alias("deletions"),
    )
    matched = entries.join(
        materialize(list_lengths.filter("wholes > 0 AND wholes + deletions > 1")),
        "signature",
    )
    entry = F.struct("segment", "signature", "share", "wholes", "deletions")
    grouped = matched.repartition("seat").groupBy("seat", "segments", "spare")
    entry_lists = grouped.agg(F.collect_list(entry).alias("entries"))
    return entry_lists.mapInArrow(segments.allocate_probes, segments.MEMBER_SCHEMA)


def _find_colliding_members(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of inverted lists where a probe hits another set, each with its list's most typical member."""
    list_stats = members.groupBy("list_id").agg(
        F.struct(
            F.max("typicality").alias("typicality"),
            F.max_by("set_id", "typicality").alias("id"),
        ).alias("leader"),
        (
            (F.min("probing") < F.max("probing")) & (F.min("set_id") < F.max("set_id"))
        ).alias("met"),
    )
    return members.drop("typicality").join(
        materialize(list_stats.filter("met").drop("met")), "list_id"
    )


def _connect_similar_sets(
    collisions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_members: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``find_component_roots`` of the similarity graph, verifying as few pairs as needed."""
    pairs = collisions.groupBy(F.col("set_id").alias("one")).agg(
        F.max("leader")["id"].alias("other")
    )
    checked_pairs = roots = pairs.limit(0)
    members = collisions
    final_pass_limit = _LAST_PAIRS_PER_SET * sets.count()
    remaining = math.inf
    is_final_pass = False
    for pass_no in count():
        canonical_pairs = pairs.select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        results = materialize(
            candidates.verified(
                materialize(
                    canonical_pairs.filter("one > other").subtract(checked_pairs)
                ),
                sets,
                threshold,
            )
        )
        checked_pairs = checked_pairs.union(results.select("one", "other"))
        roots = find_component_roots(
            results.filter("is_similar").select("one", "other").union(roots),
            materialize,
        )
        if is_final_pass:
            break
        with scratch_tables(sets.sparkSession) as materialize_temp:
            unresolved = candidates.find_unresolved_members(
                members, roots, block_members, materialize_temp
            )
            members = materialize(candidates.with_chain_parities(unresolved, sets))
        candidate_pairs = candidates.generate_candidate_pairs(members, threshold)
        best_pairs = materialize(candidates.select_best_pairs(candidate_pairs, pass_no))
        prev_remaining = remaining
        remaining = best_pairs.agg(F.sum("others")).first()[0]
        if remaining is None:
            break
        # Candidates that survive a pass are mostly near misses, which merging components will not eliminate.
        is_final_pass = (
            remaining <= final_pass_limit or remaining > 0.8 * prev_remaining
        )
        pairs = (
            candidates.filter_remaining_pairs(candidate_pairs, sets, threshold)
            if is_final_pass
            else best_pairs
        )
    return roots


def _find_component_roots(
    sets: DataFrame,
    partitioner: segments.SetPartitioner,
    block_members: int,
    materialize: Materializer,
) -> DataFrame:
    """Index the candidate sets and find the connected components of similar ones."""
    sketch = F.arrow_udf(partitioner.sketch, segments.SKETCH_SCHEMA)("text").alias(
        "sketch"
    )
    texts = sets.select("set_id", "size", "text").join(
        materialize(_find_candidate_sets(sets, partitioner)), "set_id"
    )
    candidate_sets = materialize(
        texts.select("*", sketch).select(
            "set_id", "size", "own_open", "guest_open", "sketch.*"
        )
    )
    with scratch_tables(sets.sparkSession) as materialize_temp:
        entries = materialize_temp(
            spread(candidate_sets).mapInArrow(
                partitioner.index_entries, segments.ENTRY_SCHEMA
            )
        )
        collisions = materialize(
            _find_colliding_members(
                materialize_temp(_build_inverted_lists(entries, materialize_temp)),
                materialize_temp,
            )
        )
    return _connect_similar_sets(
        collisions, candidate_sets, partitioner.threshold, block_members, materialize
    )


def _labels(sets: DataFrame, roots: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each text with its shingle count, the smallest id in its component, and whether it has that id."""
    with_roots = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    with_roots = materialize(
        with_roots.select(
            "text_key", "size", "first_id", F.coalesce("root", "set_id").alias("root")
        )
    )
    representative = F.min(
        F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "text_key")
    )
    return with_roots.join(
        materialize(with_roots.groupBy("root").agg(representative.alias("first"))),
        "root",
    ).select(
        "text_key",
        F.col("size").alias("n_shingles"),
        F.col("first.first_id").alias("component_id"),
        (F.col("first.text_key") == F.col("text_key")).alias("is_first"),
    )


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``is_first``
    (whether this is that document), replacing existing columns with those names. ASCII letters are lowercased,
    and a text shorter than ``width`` words is a single shingle. The threshold is inclusive.
    ``block_members`` does not affect the result.

    Null, empty and blank texts have no shingles and match nothing. Documents with a null id match as usual, but
    ``component_id`` is null only if the component has no other id. Among different texts that share an id in a
    component, only one is first, while duplicate rows get identical results. Long texts are not truncated, and
    empty input gives empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    partitioner = segments.SetPartitioner(
        width, Fraction(threshold).limit_denominator(10_000)
    )
    with workspace(docs.sparkSession) as materialize:
        keys = materialize(
            docs.select(
                row_key().alias("row_key"), digest(text_or_empty()).alias("text_key")
            )
        )
        sets = materialize(_build_distinct_sets(docs, keys, partitioner, materialize))
        labels = materialize(
            _labels(
                sets,
                _find_component_roots(sets, partitioner, block_members, materialize),
                materialize,
            )
        )
        # Duplicate texts share a text key but not a row key, so joining the wide input rows on the row key avoids skew.
        labelled = join_results(
            docs,
            row_key(),
            stored_table(keys.distinct().join(labels, "text_key").drop("text_key")),
        )
    is_blank = F.col("n_shingles") == 0
    component_id = F.when(is_blank, F.col("doc_id")).otherwise(F.col("component_id"))
    is_first = is_blank | (F.col("is_first") & F.col("doc_id").eqNullSafe(component_id))
    return labelled.withColumns({"component_id": component_id, "is_first": is_first})


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row for the first document of each ``group_near_duplicates`` cluster, preserving the input schema."""
    key_name = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key_name, row_key())
    representatives = group_near_duplicates(
        keyed_docs.select("doc_id", "text", key_name), width, threshold
    ).filter("is_first")
    return (
        keyed_docs.dropDuplicates([key_name])
        .join(representatives.select(key_name), key_name, "left_semi")
        .drop(key_name)
    )
