"""Queries that run each corpus operator on a full table in a data directory and report counts and digests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import (
    bpe,
    decontamination,
    pii,
    quality,
    secret_scan,
    sharding,
    url_filter,
)
from tapewatch.llm.frames import spread, text_or_empty
from tapewatch.llm.jaccard_join import group_near_duplicates
from tapewatch.llm.lattice import PieceModel
from tapewatch.llm.lm_scoring import LanguageModel
from tapewatch.llm.substring_dedup import remove_repeated_words
from tapewatch.llm.suffix_dedup import remove_repeated_bytes
from tapewatch.llm.token_alignment import align_tokens, with_link_counts
from tapewatch.llm.token_links import TokenizerPair
from tapewatch.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id",),
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", ("page_id",), "page_id bigint, url string, html string")

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SHARDS = 16

# About one in this many documents is held out from language model training.
HOLD_OUT_EVERY = 10

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items (item_id, text) to exclude from training data. IDs may be numbers or strings."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(DOCUMENTS.load(spark, data_dir))


def _span_report_columns(
    all_spans: Column,
    kinds: Sequence[str],
    counted_kinds: Sequence[str],
    sort_key: Callable[[Column, Column], Sequence[Column]],
) -> list[Column]:
    """Build per-kind counts and a span digest for ``counted_kinds``, plus all spans sorted by ``sort_key(kind, start)``."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"])
            kind_position = F.array_position(F.lit(list(kinds)), span["kind"])
            return F.struct(
                F.array(*sort_key(kind_position, span["start"])).alias("order"),
                label.alias("label"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(all_spans, lambda span: span["kind"].isin(*selected_kinds))

    count_cols = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in counted_kinds
    ]
    return [
        *count_cols,
        F.sha2(format_spans(filter_by_kind(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's email, IP, card and phone spans, plus all spans sorted by kind."""
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS]
    counted_kinds = ("email", "ip", "card", "phone")
    report_cols = _span_report_columns(
        F.col("pii_spans"), kinds, counted_kinds, lambda kind, start: (kind, start)
    )
    return pii.find_pii(_load_documents(spark, data_dir)).select("doc_id", *report_cols)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's pattern-matched secrets, plus all spans sorted by start."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    kinds = [*pattern_kinds, secret_scan.RANDOM_KIND]
    report_cols = _span_report_columns(
        F.col("secret_spans"), kinds, pattern_kinds, lambda kind, start: (start, kind)
    )
    return secret_scan.find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id", *report_cols
    )


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host and path, the matching rule or blocked word, and whether the page is allowed."""
    rules = F.array(
        *(
            F.struct(*map(F.lit, rule)).cast(f"struct<{url_filter.RULE_SCHEMA}>")
            for rule in URL_RULES
        )
    )
    classified_df = url_filter.classify_urls(
        PAGES.load(spark, data_dir), spark.range(1).select(F.inline(rules))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and failed rules. ``base_failed`` flags text that is too short or repetitive."""
    return quality.apply_rules(_load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap(
            "failed_rules", F.lit(["too_short", "repeated_phrases"])
        ).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    return decontamination.find_contamination(
        _load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 16 equally weighted shards, and its shard after adding a 17th."""
    text_bytes = text_or_empty().cast("binary")
    records_df = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(
        records_df, "doc_id", [1] * SHARDS, tie_break=("size", "text_crc32")
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token IDs and the decoded text."""
    vocabulary = bpe.Vocabulary.load(TOKENIZER)
    return bpe.decode(
        bpe.encode(_load_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and its component's lowest ID at a Jaccard threshold of 0.8."""
    return group_near_duplicates(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in duplicate 200-byte substrings, with a digest of the rest."""
    return remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in duplicate 35-word sequences, with a digest of the rest."""
    deduplicated_df = remove_repeated_words(_load_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under subword lattice and word count models fit on the training split."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(hash_bucket == 0, F.lit(True))
    )
    model = LanguageModel.fit(
        docs.filter("not held_out"), PieceModel.load(PIECE_TOKENIZER)
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment groups and links between two tokenizers, with corpus-wide link frequencies."""
    aligned_df = align_tokens(
        _load_documents(spark, data_dir),
        TokenizerPair.load(BYTE_TOKENIZER, PIECE_TOKENIZER),
    )
    base_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    link_counts_df = with_link_counts(aligned_df.select(*base_cols, digest, "pairs"))
    return link_counts_df.select(*base_cols, "n_best", "count_sum", "groups_sha256")
