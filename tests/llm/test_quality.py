"""Tests for rule-based document quality filtering."""

import random

from tapewatch.llm import queries
from tapewatch.llm.quality import (
    STOP_WORDS,
    QualityRule,
    apply_rules,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df, generate_text

COUNT_COLUMNS = tuple(brute_force.quality_counts(""))


def collect_failed_rules(spark, texts, language="en", **options):
    docs_df = create_df(
        spark,
        [(*row, language) for row in enumerate(texts)],
        "doc_id bigint, text string, lang string",
    )
    return [
        failed_rules
        for _, failed_rules in sorted(
            apply_rules(docs_df, **options).select("doc_id", "failed_rules").collect()
        )
    ]


def test_quality_report(spark, corpus):
    def expected_row(doc_id, text):
        counts = brute_force.quality_counts(text)
        return (
            doc_id,
            *counts.values(),
            counts["n_words"] < 20
            or 10 * counts["n_repeat_words"] > 3 * counts["n_words"],
        )

    rows = queries.quality_report(spark, corpus.path).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        expected_row(*row) for row in corpus.documents
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_filter_decisions_match_reference(spark, corpus):
    stop_words = set(" ".join(STOP_WORDS.values()).split())
    expected = (
        (
            doc_id,
            brute_force.passes_quality_rules(
                text, stop_words if language in (None, *STOP_WORDS) else None
            ),
        )
        for doc_id, text, language in corpus.rows("documents", "doc_id", "text", "lang")
    )
    assert to_multiset(
        queries.quality_report(spark, corpus.path).select("doc_id", "kept").collect()
    ) == to_multiset(expected)


def test_filter_decisions_agree_with_labels(spark, sample_corpus):
    labels = dict(sample_corpus.rows("labels", "doc_id", "quality"))
    rows = (
        queries.quality_report(spark, sample_corpus.path)
        .filter("n_words >= 20")
        .collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches) > 0


def test_counts_match_reference_on_repetitive_and_very_long_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a\n", "#😀 ", "\n\r\n"], k=rng.randrange(60)))
        for _ in range(500)
    ]
    texts += [generate_text(rng, 100_000) + " again and" * 20_000]
    rows = sorted(
        apply_rules(create_df(spark, enumerate(texts)))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in rows] == [
        tuple(brute_force.quality_counts(text).values()) for text in texts
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 80)
    lines = [generate_text(rng, 7) for _ in range(10)]
    cases = {
        "too_short": generate_text(rng, 19),
        "odd_word_length": " ".join(f"{word * 9} the" for word in clean_text.split()),
        "many_symbols": clean_text + " ###" * 3,
        "few_letters": " ".join(
            f"{word} {rng.randrange(10**8)}" for word in clean_text.split()
        ),
        "shouting": " ".join(
            word.upper() if len(word) > 3 else word for word in clean_text.split()
        ),
        "few_stop_words": " ".join(word + "en" for word in clean_text.split()),
        "repeated_phrases": f"{clean_text} {clean_text[:200]}",
        "repeated_lines": "\nhome\nmenu\n".join(lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\r\n".join(f"{line}..." for line in lines),
    }
    assert collect_failed_rules(
        spark, [clean_text, generate_text(rng, 20), *cases.values()]
    ) == [[], [], *([name] for name in cases)]
    assert collect_failed_rules(spark, [cases["few_stop_words"]], language="fi") == [[]]
    assert collect_failed_rules(spark, [cases["few_stop_words"]], language=None) == [
        ["few_stop_words"]
    ]


def test_custom_rules_have_inclusive_bounds(spark):
    rules = [
        QualityRule("symbols", "symbols_per_word", maximum=0.5),
        QualityRule("lines", "n_lines", minimum=2, from_words=3),
    ]
    texts = [None, "a #", "a ##", "a b c", "a b\nc"]
    assert collect_failed_rules(spark, texts, rules=rules) == [
        [],
        [],
        ["symbols"],
        ["lines"],
        [],
    ]
    assert filter_by_quality(create_df(spark, [(1, None)]), rules=[]).count() == 1
