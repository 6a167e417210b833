"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the input schema, including extra columns. All columns are nullable, texts are never truncated,
and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import bpe
from tapewatch.llm.decontamination import drop_contaminated
from tapewatch.llm.frames import latest_table, spread, unique_column_name
from tapewatch.llm.jaccard_join import drop_near_duplicates
from tapewatch.llm.pii import redact_pii
from tapewatch.llm.quality import filter_by_quality
from tapewatch.llm.queries import DOCUMENTS, TOKENIZER, load_benchmark
from tapewatch.llm.secret_scan import redact_secrets
from tapewatch.sources.storage import stored_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are treated alike."""
    return filter_by_quality(spread(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group and one copy of duplicate rows. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire item shorter than ten words.

    Texts with no words are kept.
    """
    return drop_contaminated(spread(docs), load_benchmark(spark, sf_dir))


def scrub_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, keeping all rows. Update ``n_chars``, if present, for changed text."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        redact_pii(spread(docs).withColumn(original_col, F.col("text")))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("text") != F.col(original_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    encoded = bpe.encode(spread(docs), bpe.Vocabulary.load(TOKENIZER))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", scrub_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is materialized under ``spark.checkpoint.dir`` and deleted once the next one is written.
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    *stages, final_stage = (stage for _, stage in STAGES)
    with latest_table(spark) as checkpoint:
        for stage in stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return stored_table(final_stage(spark, docs, sf_dir))
