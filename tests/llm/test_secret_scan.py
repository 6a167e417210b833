"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries, randomness
from tapewatch.llm.secret_scan import RANDOM_KIND, find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df

STRUCTURED_TOKENS = (
    *(
        "getElementsByTagNameNS2Implementation",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "0123456789ABCDEF0123456789ABCDEF",
    ),
    *(
        "test_reads_all_files_from_2024",
        "src/main/resources/log4j2/config",
        "internationalization2localization",
    ),
    *(
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "00000000000000000000000F",
        "how-to-bake-bread-in-10-steps",
    ),
)


def collect_secret_spans(spark, texts):
    rows = (
        find_secrets(create_df(spark, enumerate(texts)))
        .select("doc_id", "secret_spans")
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def test_secrets_report(spark, corpus):
    def expected_row(doc_id, text):
        spans = brute_force.find_pattern_secrets(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, brute_force.sha256(formatted_spans), formatted_spans

    assert to_multiset(
        queries.secrets_report(spark, corpus.path).collect()
    ) == to_multiset(expected_row(*row) for row in corpus.documents)


def test_assignment_span_includes_variable_name(spark):
    spans, short_value_spans = collect_secret_spans(
        spark, ["password=hunter22", "password=abcde"]
    )
    assert (spans, short_value_spans) == ([("assign", 0, 17, None, 9)], [])


def test_randomness_tests_and_false_discovery_control_match_reference(spark):
    rng = random.Random(8)
    alphabets = list(randomness.ENCODINGS.values())

    def generate_token():
        alphabet = rng.choice(alphabets[1:6])
        return "".join(
            rng.choices(
                rng.sample(alphabet, rng.randint(12, len(alphabet))),
                k=rng.randint(15, 70),
            )
        )

    token_groups = [
        [generate_token() for _ in range(rng.randint(1, 8))] for _ in range(150)
    ]
    texts = list(map(" ".join, token_groups))
    detected = []
    for tokens, text, spans in zip(
        token_groups, texts, collect_secret_spans(spark, texts)
    ):
        expected = brute_force.find_random_tokens(tokens, alphabets)
        assert {
            text[span.start : span.end]: span.p_value for span in spans
        } == pytest.approx(expected, rel=0.01)
        detected += [token in expected for token in tokens]
    assert 0.2 < statistics.mean(detected) < 0.8


def test_spans_match_reference_on_random_fragments(spark):
    fragments = (
        *(
            "token",
            "Api_Key=",
            "passwd :",
            "ſecret=",
            "to\u212aen=",
            "=",
            " ",
            "'",
            '"',
            "abc",
            "é😀",
            "\n",
        ),
        *("AKIA", "Q7Q7Q7Q7", "0123456789ab", "f"),
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        assert sorted(span[:3] for span in spans if span.kind != RANDOM_KIND) == sorted(
            brute_force.find_pattern_secrets(text)
        )


def test_detects_random_keys_in_all_encodings_and_ignores_structured_tokens(spark):
    rng = random.Random(3)
    for encoding, alphabet in randomness.ENCODINGS.items():
        keys = [
            "".join(rng.choices(alphabet, k=rng.randint(28, 64))) for _ in range(300)
        ]
        doc_spans = collect_secret_spans(
            spark, [f"see {key}, or {rng.choice(STRUCTURED_TOKENS)}" for key in keys]
        )
        assert all(span.start == 4 for spans in doc_spans for span in spans), encoding
        assert sum(map(bool, doc_spans)) > 0.9 * len(keys), encoding
    assert not any(collect_secret_spans(spark, STRUCTURED_TOKENS))


@pytest.mark.parametrize(
    ("encoding", "before", "after"),
    [
        ("base62", "é GET /api-keys/", ""),
        ("base62", "my_app/tokens/", "/last-used"),
        ("base64url", "/api-keys/", "/usage"),
        ("base64", "keys/signing_key-", "_old"),
    ],
)
def test_detects_full_key_embedded_in_token_matching_no_encoding(
    spark, encoding, before, after
):
    # These keys are synthetic test data.
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=40)) for _ in range(300)
    ]
    doc_spans = collect_secret_spans(
        spark, [before + token + after for token in (*keys, *STRUCTURED_TOKENS)]
    )
    expected = [(RANDOM_KIND, len(before), len(before) + 40)]
    assert sum(
        [span[:3] for span in spans] == expected for spans in doc_spans[: len(keys)]
    ) > 0.9 * len(keys)
    assert not any(doc_spans[len(keys) :])


def test_each_randomness_test_rejects_its_target_pattern(spark):
    token = F.col("text")
    alphabet = F.lit(randomness.ENCODINGS["hex"])
    values = F.transform(
        F.split(token, ""), lambda symbol: F.conv(symbol, 16, 10).cast("int")
    )
    cases = {
        "07f70ff07f0077f0f7f00f7707f0f70f": randomness.symbol_uniformity(
            token, alphabet
        ),
        "adfbecafdbcefabdcfeadbecfbdaec0f": randomness.class_uniformity(
            token, alphabet
        ),
        "7f0819e6a2d53cb4780f916e2a5dc34b"[::2]
        + "7878787878787878787878": randomness.runs_test(values, F.lit(16)),
        "0123456789abcdeffedcba9876543210": randomness.serial_correlation(
            values, F.lit(16)
        ),
    }
    random_token = random.Random(4).randbytes(16).hex()
    rows = sorted(
        create_df(spark, enumerate([*cases, random_token]))
        .select("doc_id", *cases.values())
        .collect()
    )
    assert all(row[1 + row.doc_id] < 0.01 for row in rows[:-1])
    assert min(rows[-1][1:]) > 0.01


def test_normal_tail_and_benjamini_hochberg_cutoff(spark):
    z_scores = (-3.0, -0.5, 0.0, 1.0, 4.0)
    tail_probs = (
        spark.range(1)
        .select(*(randomness.normal_tail(F.lit(z)) for z in z_scores))
        .first()
    )
    assert list(tail_probs) == pytest.approx(
        [statistics.NormalDist().cdf(-z) for z in z_scores], abs=1e-7
    )
    p_value_groups = ([0.9, 0.03, 0.035, 0.001], [0.2, 0.03], [0.04, 0.04])
    cutoffs_df = spark.range(1).select(
        *(
            randomness.benjamini_hochberg_cutoff(F.lit(p_values), 0.05)
            for p_values in p_value_groups
        )
    )
    assert tuple(cutoffs_df.first()) == (0.035, -1, 0.04)


def test_redaction_preserves_assignment_variable_name(spark):
    cases = {None: None, "": "", f'é token = "{"ab12" * 8}";': 'é token = "<ASSIGN>";'}
    assert sorted(redact_secrets(create_df(spark, enumerate(cases))).collect()) == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize("count", [0, 2])
def test_redaction_preserves_existing_secret_spans_column(spark, count):
    docs_df = create_df(
        spark, [("token=abcdef", "mine")] * count, "text string, secret_spans string"
    )
    assert redact_secrets(docs_df).collect() == [("token=<ASSIGN>", "mine")] * count


def test_handles_very_long_key_and_many_secrets(spark):
    key = "".join(random.Random(5).choices(randomness.ENCODINGS["base64"], k=300_000))
    key_spans, password_spans = collect_secret_spans(
        spark, [key, "é password=hunter22 " * 50_000]
    )
    assert [span[:3] for span in key_spans] == [(RANDOM_KIND, 0, len(key))]
    assert (len(password_spans), password_spans[-1].end) == (50_000, 999_999)
