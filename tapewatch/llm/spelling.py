"""Group spelling variants at edit distance 1 using asymmetric q-chunk signatures (Qin et al., 2011).

The shorter word of a pair contributes two disjoint chunks of q letters, its prefix and its suffix, and the other
word contributes its positional q-grams. One edit changes at most one chunk and shifts the other by at most one
position, so joining chunks with q-grams finds every pair. Each candidate is then verified.

Common prefixes such as "inter" cause skew. Two words with the same prefix are one edit apart if and only if their
remainders are, so instead of joining a skewed bucket, the remainders are recursively split into chunks and q-grams.
The remainder halves on each pass, and the number of candidates stays linear in the number of words.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.frames import lower_ascii, text_or_empty, extract_words, workspace
from tapewatch.sources.storage import Materializer, stored_table

# Matches an ASCII or Latin-1 letter.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# A bucket is skewed if it would generate more than this many candidate pairs per entry.
CANDIDATES_PER_ENTRY = 8

_SHORT_WORD_LENGTH = 100


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return one (doc_id, word) row per maximal run of at least ``min_length`` letters, with A to Z lowercased.

    Null or empty text produces no rows, long text is scanned in full, and input rows are not deduplicated.
    """
    words = docs.select(
        "doc_id",
        F.explode(
            extract_words(text_or_empty(), f"{letter_pattern}{{{min_length},}}+")
        ).alias("word"),
    )
    return words.withColumn("word", lower_ascii(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return (word, n) for each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def _build_index_entries(words: DataFrame) -> DataFrame:
    """Emit one chunk entry per word, plus q-gram entries for matching words ``extra`` (0 or 1) letters shorter.

    ``start`` and ``size`` delimit the substring of the chunked word that may still contain the edit.
    """
    entries = words.select(
        "rank",
        "word",
        F.expr("stack(3, true, 0, false, 0, false, 1) as (is_chunk, extra)"),
    )
    size = F.length("word") - F.col("extra")
    return entries.withColumns(
        {"start": F.lit(0), "size": size, "bucket": size.cast("long")}
    )


def _split_into_buckets(entries: DataFrame) -> DataFrame:
    """Hash each chunk, and each q-gram that could match one, into a bucket by its content.

    The word lengths allow only one of the three shifts: an unedited prefix stays put, and a suffix shifts by ``extra``.
    """
    start, size, extra, pos = map(F.col, ("start", "size", "extra", "place"))
    q = F.shiftright(size, 1)
    positions = F.when(F.col("is_chunk"), F.array(F.lit(0), size - q)).otherwise(
        F.sequence(F.lit(0), size + extra - q)
    )
    is_prefix = pos == 0
    matchable = entries.withColumn("place", F.explode(positions)).filter(
        is_prefix | (pos - (size - q) == extra)
    )
    bucket = F.xxhash64("bucket", is_prefix, F.substring("word", start + pos + 1, q))
    remainder_cols = {
        "bucket": bucket,
        "start": F.when(is_prefix, start + q).otherwise(start),
        "size": size - q,
    }
    return matchable.withColumns(remainder_cols).drop("place")


def _find_skewed_buckets(entries: DataFrame, candidates_per_entry: int) -> DataFrame:
    n_chunks = F.count_if("is_chunk").cast("double")
    n_entries = F.count("*")
    is_skewed = (
        n_chunks * (n_entries - n_chunks) > candidates_per_entry * n_entries
    ).alias("is_crowded")
    return (
        entries.filter(F.col("size") > 1)
        .groupBy("bucket")
        .agg(is_skewed)
        .filter("is_crowded")
        .select("bucket")
    )


def _is_one_edit_apart(shorter: Column, longer: Column, length_diff: Column) -> Column:
    """Check whether two words are at edit distance 1.

    Spark's edit distance takes quadratic time, so long words are compared by the suffixes after their first mismatch.
    """

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        next_len = prefix_len + F.pow(2, bit).cast("int")
        return F.when(
            F.left(shorter, next_len) == F.left(longer, next_len), next_len
        ).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        return F.substr(shorter, prefix_len + 2 - length_diff) == F.substr(
            longer, prefix_len + 2
        )

    by_bisection = F.aggregate(
        F.sequence(F.floor(F.log2(F.length(longer))), F.lit(0)),
        F.lit(0),
        extend_prefix,
        suffixes_match,
    )
    return F.when(
        F.length(longer) <= _SHORT_WORD_LENGTH, F.levenshtein(shorter, longer, 1) == 1
    ).otherwise(by_bisection)


def _verified(entries: DataFrame) -> DataFrame:
    chunks = entries.filter("is_chunk").selectExpr(
        "bucket", "rank as one", "word as chunked"
    )
    grams = entries.filter("not is_chunk").selectExpr(
        "bucket", "rank as other", "word", "extra"
    )
    candidates = chunks.join(grams, "bucket").filter("extra = 1 or one < other")
    return candidates.filter(
        _is_one_edit_apart(F.col("chunked"), F.col("word"), F.col("extra"))
    ).select("one", "other")


def _find_one_edit_pairs(
    words: DataFrame, candidates_per_entry: int, materialize: Materializer
) -> DataFrame:
    """Return the distinct (one, other) rank pairs of words at edit distance 1."""
    entries = _build_index_entries(words)
    pair_dfs = []
    while True:
        entries = materialize(_split_into_buckets(entries))
        skewed_buckets = materialize(
            _find_skewed_buckets(entries, candidates_per_entry)
        )
        pair_dfs.append(_verified(entries.join(skewed_buckets, "bucket", "left_anti")))
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = entries.join(skewed_buckets, "bucket", "left_semi")


def _resolve_roots(
    forms: DataFrame, max_depth: float, materialize: Materializer
) -> DataFrame:
    """Return (word, root) for each word with a ``form``. Pointer jumping doubles the resolved depth on each pass."""
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    depth = 1
    while depth < max_depth:
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
        depth = 2 * depth
    return roots


def group_variants(
    counts: DataFrame,
    min_ratio: int = 10,
    candidates_per_entry: int = CANDIDATES_PER_ENTRY,
) -> DataFrame:
    """Return one row per word in ``counts`` (word, n), with ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its most frequent neighbour, with ties broken by code-point order, provided it is at least ``min_ratio`` times as
    frequent; otherwise it is null. Its ``root`` is the end of the chain of forms, which may be the word itself.
    ``candidates_per_entry`` does not affect the result.

    Counts of duplicate words are summed. Null and empty words, rows without a positive ``n`` and all other columns
    are dropped. Words may be of any length, and empty input gives empty output.
    """
    if min_ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    valid_counts = (
        counts.filter((F.length("word") > 0) & (F.col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with workspace(counts.sparkSession) as materialize:
        # Rank words in order of preference, so selecting the best neighbour is a min over integers.
        words = materialize(
            materialize(valid_counts)
            .orderBy(F.desc("n"), "word")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        edges = _find_one_edit_pairs(
            words, candidates_per_entry, materialize
        ).selectExpr("stack(2, one, other, other, one)")
        neighbours = (
            edges.toDF("rank", "near")
            .groupBy("rank")
            .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
        )
        candidate_forms = neighbours.join(words.toDF("form", "form_n", "best"), "best")
        meets_ratio = F.col("form_n") >= min_ratio * F.col("n")
        forms = words.join(candidate_forms, "rank", "left").fillna({"n_near": 0})
        forms = materialize(
            forms.withColumns(
                {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
            )
        )
        roots = _resolve_roots(
            forms,
            math.log(words.agg(F.max("n")).first()[0] or 1, min_ratio),
            materialize,
        )
        with_roots = forms.join(roots, "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return stored_table(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )
