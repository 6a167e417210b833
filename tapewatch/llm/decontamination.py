"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

The fingerprint of a window of words is its smallest k-gram hash. Neighbouring windows mostly agree on it,
so a document has far fewer fingerprints than words, and yet a window that it shares with the benchmark
has the same fingerprint on both sides. Fingerprints are joined, and each hit is extended to the windows
around it, which are compared word for word. So nothing is missed, and no hash decides a result.

An item shorter than a window is below winnowing's guarantee, and is probed apart: its fingerprint is the hash of
all its words, and a document offers only the grams that a Bloom filter of those lets through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm.bloom_cascade import BloomFilter
from tapewatch.llm.frames import (
    join_results,
    lower_ascii,
    row_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    extract_words,
    workspace,
)
from tapewatch.llm.spans import merged, map_sliding_windows, span, total_length
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.sources.storage import Materializer, stored_table

# A word is a run of ASCII letters and digits and of anything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSITION_MASK = (1 << 31) - 1


def _words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), _WORD_PATTERN)


def winnow(words: Column, gram: int, window: int) -> Column:
    """The distinct (fingerprint, place) chosen by the windows of ``window`` words, the leftmost on a tie."""

    def chosen(hashes: Column) -> Column:
        def fingerprint(rank: Column) -> Column:
            place = rank.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(hashes[place].alias("fingerprint"), place.alias("place"))

        # With the place in its low bits, one minimum gives both the smallest hash and where it is.
        ranks = F.transform(
            hashes,
            lambda value, place: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(place),
        )
        minima = (
            ranks
            if window == gram
            else F.array_distinct(
                map_sliding_windows(ranks, window - gram + 1, F.least)
            )
        )
        return F.transform(minima, fingerprint)

    return bind_once(
        map_sliding_windows(
            F.transform(words, lambda word: F.xxhash64(word)), gram, F.xxhash64
        ),
        chosen,
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Some words of a text, with nulls past its end. ``slice`` would copy all of them first."""
    return F.transform(F.sequence(start, end - 1), lambda place: F.get(words, place))


def extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct (item, passage) of the benchmark, with the passage's ``length`` in words."""

    def passages(words: Column) -> Column:
        whole = F.when(
            F.size(words).between(1, window - 1), F.array(F.array_join(words, " "))
        )
        return whole.otherwise(
            map_sliding_windows(words, window, lambda *parts: F.concat_ws(" ", *parts))
        )

    windows = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(bind_once(_words(), passages)).alias("passage"),
    )
    return windows.distinct().withColumn("length", F.size(F.split("passage", " ")))


def _short_item_fingerprints(
    words: Column, lengths: list[int], short_items: BloomFilter
) -> Column:
    """The (fingerprint, place) of the grams that may be a short item. Most are ruled out by their first word."""

    def grams(place: Column) -> Column:
        hashes = F.transform(
            F.lit(lengths),
            lambda length: F.xxhash64(_slice_words(words, place, place + length)),
        )
        admitted = F.filter(hashes, short_items.admits)
        return F.transform(
            admitted,
            lambda value: F.struct(value.alias("fingerprint"), place.alias("place")),
        )

    places = F.transform(
        words,
        lambda word, place: F.when(short_items.admits(_first_word_hash(word)), place),
    )
    return F.flatten(F.transform(F.array_compact(places), grams))


def _first_word_hash(word: Column) -> Column:
    return F.bitwise_not(F.xxhash64(word))


def build_fingerprints(
    docs: DataFrame, windows: DataFrame, window: int, gram: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join: (row_key, fingerprint, place), and (length, fingerprint, lead) of ``item_windows``."""
    passage = F.split("passage", " ")
    is_short = F.col("length") < window
    lengths = dict(windows.filter(is_short).groupBy("length").count().collect())
    probes = [lambda words: winnow(words, gram, window)]
    if lengths:
        keys = F.explode(
            F.array(F.xxhash64(passage), _first_word_hash(passage[0]))
        ).alias("key")
        short_items = BloomFilter.of(
            windows.filter(is_short).select(keys), 2 * sum(lengths.values()), store
        )
        probes.append(
            lambda words: _short_item_fingerprints(words, sorted(lengths), short_items)
        )
    offered = bind_once(
        _words(), lambda words: F.concat(*(probe(words) for probe in probes))
    )
    keyed = docs.select(row_key().alias("row_key"), "text")

    winnowed = windows.filter(~is_short).select(
        "length", F.inline(winnow(passage, gram, window))
    )
    known = winnowed.union(
        windows.filter(is_short).select("length", F.xxhash64(passage), F.lit(0))
    )
    return (
        keyed.select("row_key", F.inline(offered)),
        known.withColumnRenamed("place", "lead").distinct(),
    )


def _find_candidate_spans(offered: DataFrame, known: DataFrame) -> DataFrame:
    """For each row with a hit, the word spans where a benchmark window would lie."""
    hits = offered.join(prepare_lookup_table(known), "fingerprint")
    start = F.col("place") - F.col("lead")
    suspects = F.collect_set(span(start, start + F.col("length")))
    return hits.filter(start >= 0).groupBy("row_key").agg(suspects.alias("suspects"))


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """The stored (row_key, hit_spans, item_ids) of the rows that hold a benchmark window."""
    if not 1 <= gram <= window:
        raise ValueError("a gram needs from one word to as many as a window")

    def quoted(words: Column) -> Column:
        def passage(suspect: Column) -> Column:
            text = F.array_join(
                _slice_words(words, suspect["start"], suspect["end"]), " "
            )
            return F.struct(suspect.alias("span"), text.alias("passage"))

        return F.transform(
            F.filter("suspects", lambda suspect: suspect["end"] <= F.size(words)),
            passage,
        )

    with workspace(docs.sparkSession) as store:
        windows = store(extract_benchmark_windows(benchmark, window))
        suspects = store(
            _find_candidate_spans(
                *build_fingerprints(docs, windows, window, gram, store)
            )
        )
        # Only the texts of suspects, and a few others, are worth an exchange.
        suspected = BloomFilter.of(
            suspects.select(F.col("row_key").alias("key")), suspects.count(), store
        )
        keyed = with_struct_fields(
            docs.select("doc_id", "text"), F.struct(row_key().alias("row_key"))
        )
        texts = keyed.filter(suspected.admits(F.col("row_key"))).join(
            suspects, "row_key"
        )
        confirmed = texts.select("row_key", F.inline(bind_once(_words(), quoted))).join(
            windows, "passage"
        )
        leaks = confirmed.groupBy("row_key").agg(
            F.sort_array(F.collect_set("span")).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return stored_table(leaks.withColumn("hit_spans", merged(F.col("hit_spans"))))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Mark where documents hold ``window`` consecutive words of a benchmark (item_id, text), A to Z in any case.

    Adds ``n_words``, ``hit_spans`` (maximal runs of hit words), ``n_hit``, ``item_ids`` (sorted strings) and
    ``contaminated``, replacing any of those names. An item shorter than a window must occur whole.
    ``gram`` trades fingerprints against false hits and never changes the result.

    Null and empty texts have no words on either side, and long ones are read to their end. An item with a
    null id hits words but is not named, and a repeated id is named once. Each document row gets its own
    result whatever its id, and either table may be empty.
    """
    leaks = _find_benchmark_hits(docs, benchmark, window, gram)
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")).cast(
        "long"
    )
    marked = join_results(docs.withColumn("n_words", n_words), row_key(), leaks)
    marked = marked.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )
    return marked.withColumns(
        {
            "n_hit": total_length(F.col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing, with the columns that they came with."""
    name = unique_column_name(docs, "leaked_row")
    leaked = _find_benchmark_hits(docs, benchmark, window, gram).select(
        F.col("row_key").alias(name)
    )
    return docs.join(
        prepare_lookup_table(leaked), row_key() == F.col(name), "left_anti"
    )
