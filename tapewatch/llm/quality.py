"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once
from tapewatch.llm.frames import (
    WORD_PATTERN,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from tapewatch.llm.spans import map_sliding_windows

# An n-gram of this many words counts as repetition if it occurs more than once in a text.
PHRASE_WORDS = 8

# The most common function words of each language.
STOP_WORDS = {
    "de": "auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au ce dans de des du en est et il la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the ``measure`` metric, enforced for documents with at least ``from_words`` words."""

    name: str
    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")
    from_words: int = 0


RULES = (
    QualityRule("too_short", "n_words", minimum=20),
    QualityRule("odd_word_length", "mean_word_length", minimum=2.5, maximum=12),
    QualityRule("many_symbols", "symbols_per_word", maximum=0.1),
    QualityRule("few_letters", "non_letter_share", maximum=0.4),
    QualityRule("shouting", "capital_share", maximum=0.4),
    QualityRule("few_stop_words", "stop_word_share", minimum=0.04, from_words=50),
    QualityRule("repeated_phrases", "repeated_word_share", maximum=0.3),
    QualityRule("repeated_lines", "duplicate_line_share", maximum=0.5),
    QualityRule("mostly_bullets", "bullet_line_share", maximum=0.9, from_words=50),
    QualityRule("cut_off_lines", "ellipsis_line_share", maximum=0.5, from_words=50),
)

# Ratio metrics that rules can use in addition to raw counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def _count(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _count_duplicates(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, ngram_size),
            )
        )

    ngram_size = F.lit(PHRASE_WORDS)
    ngrams = map_sliding_windows(
        words, PHRASE_WORDS, lambda *window: F.concat_ws(" ", *window)
    )
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("phrase"), i.alias("start"))
    )
    exact_count = bind_once(
        bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
        count_covered_words,
    )
    # Equal n-grams have equal hashes, so checking hashes first lets most texts skip building and sorting n-grams.
    hashes = map_sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)), PHRASE_WORDS, F.xxhash64
    )
    return F.when(bind_once(hashes, _count_duplicates) > 0, exact_count).otherwise(0)


def text_counts(
    text: Column, language: Column, stop_words: Mapping[str, str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts used by the quality rules. Lines without any words are ignored.

    ``n_stop_words`` counts the stop words of all configured languages, to tolerate a wrong or missing language
    label. It is null for a language that is not in ``stop_words``.
    """
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    use_stop_words = language.isNull() | language.isin(list(stop_words))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.when(
                use_stop_words, _count(words, lambda word: word.isin(all_stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_bullet_lines": _count(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")),
            "n_ellipsis_lines": _count(
                lines,
                lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)\r?$"),
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def check_rule(rule: QualityRule) -> Column:
        ratio_fields = RATIOS.get(rule.measure)
        value = (
            F.try_divide(*(counts[field] for field in ratio_fields))
            if ratio_fields
            else counts[rule.measure]
        )
        return F.when(
            (counts["n_words"] >= rule.from_words)
            & ~value.between(rule.minimum, rule.maximum),
            rule.name,
        )

    return F.array_compact(F.array(*map(check_rule, rules)).cast("array<string>"))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts`` columns, ``failed_rules`` and ``kept``, replacing existing columns of those names.

    Uses the ``lang`` column if present. Bounds are inclusive, and a ratio with a zero denominator passes.
    Null or empty text has counts of 0 and fails the default ``too_short`` rule. Rows are evaluated independently
    and without truncation: duplicate rows get identical results, and empty input gives empty output.
    """
    return with_struct_fields(docs, _evaluate_quality(docs, rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, preserving the input schema."""
    return docs.filter(_evaluate_quality(docs, rules, stop_words)["kept"])


def _evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    def add_rule_results(counts: Column) -> Column:
        return bind_once(
            _failed_rules(counts, rules),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", F.size(failed) == 0
            ),
        )

    language = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    return bind_once(
        text_counts(text_or_empty(), language, stop_words), add_rule_results
    )
