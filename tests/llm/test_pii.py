"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re

import pytest

from tapewatch.llm import queries
from tapewatch.llm.pii import find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df

PII_KINDS = ("email", "ip", "card", "phone")


def collect_pii_spans(spark, texts, **options):
    rows = (
        find_pii(create_df(spark, enumerate(texts)), **options)
        .select("doc_id", "pii_spans")
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_pii_report(spark, corpus):
    def expected_row(doc_id, text):
        spans = brute_force.personal_data(text)
        # Adjacent valid card numbers ("pan") are the only additional PII kind in these tables.
        card_matches = (
            match
            for match in re.finditer(r"\b[2-6][0-9]{15}\b", text or "")
            if brute_force.is_luhn_valid(match[0])
        )
        pan_spans = [
            ("pan", *card_match.span())
            for card_match in card_matches
            if ("card", *card_match.span()) not in spans
        ]
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        return (
            doc_id,
            *counts,
            brute_force.sha256(format_spans(spans)),
            format_spans(spans + pan_spans),
        )

    assert to_multiset(queries.pii_report(spark, corpus.path).collect()) == to_multiset(
        expected_row(*row) for row in corpus.documents
    )


def test_spans_match_reference_on_random_fragments(spark):
    fragments = (
        *(
            "a@b.c",
            "x",
            "@",
            ".",
            "_",
            "+",
            "-",
            " ",
            "(",
            ")",
            "😀",
            "\n",
            "0",
            "1",
            "25",
            "255.",
            "256",
            "1.2.3",
        ),
        *("4111111111111111", "4111-1111-", "1111 1111", "+49 30 ", "000", "٣"),
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert sorted(span[:3] for span in spans if span.kind in PII_KINDS) == sorted(
            brute_force.personal_data(text)
        ), text


def test_additional_pii_kinds_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 0.85)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my Amex is 3782 822463 10005": [("pan", "3782 822463 10005", 0.95)],
        "tracking number 378282246310005": [],
        "my card is 378282246310006": [],
        "4111111111111111 5555555555554444": [
            ("pan", "4111111111111111", 0.6),
            ("pan", "5555555555554444", 0.6),
        ],
        "Visa 4111111111111111": [("card", "4111111111111111", 1.0)],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.7)],
        "SSN 666-05-1120": [],
        "part 078-05-1120": [],
        "(202) 555-0143 is my phone": [("tel", "(202) 555-0143", 0.65)],
        "hotel (202) 555-0143": [],
        "Téléphone +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    for (text, expected), spans in zip(cases.items(), collect_pii_spans(spark, cases)):
        assert [
            (kind, text[start:end], score) for kind, start, end, score in spans
        ] == expected
    assert collect_pii_spans(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


def test_redaction(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "a@b.co": "<EMAIL>",
        "\ufeff😀 a@b.co\ufeff and 10.0.0.1.": "\ufeff😀 <EMAIL>\ufeff and <IP>.",
        "root@10.0.0.1 or +1 202 555 0143x@b.co!": "<EMAIL> or <PHONE>!",
    }
    assert sorted(redact_pii(create_df(spark, enumerate(cases))).collect()) == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize(
    ("unit", "ending", "count"),
    [
        ("7", "", 0),
        ("7 ", "", 0),
        ("a", " @", 0),
        (".a", "", 1),
        ("é 10.0.0.1 ", "", 100_000),
    ],
)
def test_long_repetitive_input_avoids_deep_recursion_and_quadratic_time(
    spark, unit, ending, count
):
    (spans,) = collect_pii_spans(spark, ["x@y" + unit * 100_000 + ending])
    assert len(spans) == count
