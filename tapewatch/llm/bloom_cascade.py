"""Exact set membership without a join, for keys from a universe that is known in advance.

The first Bloom filter holds the member keys. The second holds the first filter's false positives in the
universe, the third holds the member keys that pass the second, and so on until a filter has no false
positives (Larisch et al., "CRLite", 2017). The size grows linearly with the member set and only
logarithmically with the universe.

Filters are built and queried with built-in functions. Each is a materialized single-row table, sent to tasks
as a scalar subquery. Expressions that read a filter must be applied to their DataFrame inside a ``workspace``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.frames import latest_table, workspace
from tapewatch.sources.storage import Materializer, stored_table

# Each hash halves the false positive rate. Eight keeps the cascade to a few levels, each of which is a Spark job.
LEVEL_HASHES = 8

# Maximum number of 64-bit words in a filter (64 MB). Every executor holds a copy.
MAX_WORDS = 1 << 23

# Keys per cascade. With up to 23 hashes, they fill at most half of the largest filter.
SHARD_KEYS = 16_000_000

_CHUNK_BITS = 12


def _bit_index(key: Column, seed: int, hash_no: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_no, key), F.lit(64 * n_words))


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored in the single-row table ``words`` as an array of ``n_words`` longs."""

    seed: int
    hashes: int
    n_words: int
    words: DataFrame

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        count: int,
        materialize: Materializer,
        seed: int = 0,
        hashes: int = LEVEL_HASHES,
    ) -> "BloomFilter":
        """Build a half-full filter from the ``count`` values of ``key``. Uses fewer hashes if capped by ``MAX_WORDS``."""
        n_words = min(MAX_WORDS, int(count * hashes / math.log(2) / 64) + 1)
        hashes = max(1, min(hashes, round(64 * n_words * math.log(2) / max(count, 1))))
        bit = _bit_index(F.col("key"), seed, F.col("hash_no"), n_words)
        bits = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(hashes))).alias("hash_no")
        ).select(
            F.shiftright(bit, 6).alias("place"),
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")
            ).alias("word"),
        )
        zero_words = keys.sparkSession.range(n_words, numPartitions=1).select(
            "id", F.lit(0)
        )
        words = (
            bits.union(zero_words).groupBy("place").agg(F.bit_or("word").alias("word"))
        )
        chunk = F.shiftright("place", _CHUNK_BITS).alias("chunk")
        chunks = words.groupBy(chunk).agg(
            _collect_ordered("place", "word").alias("words")
        )
        return cls(
            seed,
            hashes,
            n_words,
            materialize(
                chunks.agg(F.flatten(_collect_ordered("chunk", "words")).alias("words"))
            ),
        )

    def admits(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. False positives are possible; false negatives are not."""

        def is_bit_set(hash_no: Column) -> Column:
            bit = _bit_index(key, self.seed, hash_no, self.n_words)
            return (
                F.getbit(
                    self.words.scalar()[F.shiftright(bit, 6).cast("int")],
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, hashes: int = LEVEL_HASHES
    ) -> "BloomCascade":
        """Encode which keys of ``universe`` are in ``members``. Both have a ``key`` column, which may contain duplicates.

        The cascade uses two to four bytes per member key and supports up to about ``SHARD_KEYS`` of them.
        """
        count = members.count()
        if not count:
            return cls(())
        # Size the first level to give about as many false positives as there are member keys, at any scale.
        first_hashes = max(hashes, math.ceil(math.log2(1 + universe.count() / count)))
        with workspace(members.sparkSession) as materialize:
            levels = [BloomFilter.of(members, count, stored_table, 0, first_hashes)]
            positives = universe.filter(levels[0].admits(F.col("key"))).select(
                "key", F.lit(False).alias("listed")
            )
            labelled_keys = positives.union(members.select("key", F.lit(True)))
            unresolved = materialize(
                labelled_keys.groupBy("key").agg(F.max("listed").alias("listed"))
            )
            while count := (
                false_positives := unresolved.filter(
                    F.col("listed") == (len(levels) % 2 == 0)
                )
            ).count():
                levels.append(
                    BloomFilter.of(
                        false_positives, count, stored_table, len(levels), hashes
                    )
                )
                unresolved = materialize(
                    unresolved.filter(levels[-1].admits(F.col("key")))
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. A key outside both the member set and the universe may be a false positive."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member


def filter_keys_by_membership(
    df: DataFrame, keys_col: str, members: DataFrame, keys_per_shard: int = SHARD_KEYS
) -> DataFrame:
    """Filter the array column ``keys_col`` to exactly the values in ``members.key``, without shuffling ``df``.

    The members are hash-partitioned into shards of about ``keys_per_shard`` keys. Each shard has its own cascade and
    its own pass over ``df``, so an executor holds one cascade at a time regardless of the number of members.
    """
    n_shards = max(1, math.ceil(members.count() / keys_per_shard))

    def filter_shard(df: DataFrame, shard: int) -> DataFrame:
        def is_in_shard(key: Column) -> Column:
            return F.pmod(F.hash(key), F.lit(n_shards)) == shard

        # With a plain explode, the optimizer would add an emptiness check that evaluates every array twice.
        universe = df.select(F.explode_outer(keys_col).alias("key"))
        cascade = BloomCascade.build(
            *(table.filter(is_in_shard(F.col("key"))) for table in (members, universe))
        )
        return df.withColumn(
            keys_col,
            F.filter(keys_col, lambda key: ~is_in_shard(key) | cascade.contains(key)),
        )

    with workspace(df.sparkSession), latest_table(
        df.sparkSession
    ) as materialize_latest:
        for shard in range(n_shards - 1, 0, -1):
            # The result reads the table from the second-to-last pass, so that table must outlive this block.
            df = (materialize_latest if shard > 1 else stored_table)(
                filter_shard(df, shard)
            )
        return filter_shard(df, 0)
