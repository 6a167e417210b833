"""Secret detection using known patterns and statistical randomness tests.

A token is discarded when the tests reject the hypothesis that it is random. The false discovery rate (FDR) is
controlled per document, so only that fraction of the discarded tokens is expected to be truly random. The tests
have little power on short tokens, so these get higher weights (Genovese, Roeder and Wasserman, 2006): weak
evidence is enough to discard a short token, while a long key requires strong evidence.

The scan is a single projection of built-in functions, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm import spans
from tapewatch.llm.frames import unique_column_name, text_or_empty, with_struct_fields
from tapewatch.llm.randomness import (
    benjamini_hochberg_cutoff,
    infer_alphabet,
    randomness_p_value,
)

RANDOM_KIND = "random"

# The non-alphanumeric symbols of base64 and base64url. Both pairs also act as separators in paths.
_SEPARATORS = ("+/", "_-")


@dataclass(frozen=True)
class SecretPattern:
    """Regex for a known secret format. A match must end in capture ``group``, of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
        min_length=6,
        group=1,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}+"),
    SecretPattern("hex", "[0-9a-f]{24,}+"),
)


def _build_finding(kind: str, match: Column, p_value: Column, secret: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "start": match["start"],
        "end": match["end"],
        "p_value": p_value.cast("double"),
        "secret_start": match["end"] - F.length(secret),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _match_secret_pattern(text: Column, rule: SecretPattern) -> Column:
    def to_finding(match: Column) -> Column:
        secret = (
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return _build_finding(rule.kind, match, F.lit(None), secret)

    findings = F.transform(spans.matches(text, rule.pattern), to_finding)
    return F.filter(
        findings,
        lambda finding: finding["end"] - finding["secret_start"] >= rule.min_length,
    )


def _extract_runs(token: Column, symbols: str, min_length: int) -> Column:
    """Extract long runs of letters, digits and ``symbols``, trimming outer plain words. ``whole`` is untrimmed."""
    word_prefix = rf"^[{symbols}]?(?:[a-z]{{3,}}+[{symbols}])++"

    def trim_run(run: Column) -> Column:
        def slice_run(offset: Column | int, length: Column) -> Column:
            start = token["start"] + run["start"] + offset
            return spans.span(start, start + length).withField(
                "value", F.substring(run["value"], offset + 1, length)
            )

        leading, trailing = (
            F.length(F.regexp_extract(s, word_prefix, 0))
            for s in (run["value"], F.reverse(run["value"]))
        )
        length = F.length(run["value"])
        return slice_run(
            leading, F.greatest(length - leading - trailing, F.lit(0))
        ).withField("whole", slice_run(0, length))

    char_class = f"[A-Za-z0-9{symbols}]"
    return F.transform(
        spans.matches(
            token["value"], f"(?<!{char_class}){char_class}{{{min_length},}}+"
        ),
        trim_run,
    )


def _split_token(token: Column, min_length: int) -> Column:
    """Split a token that mixes encodings into long parts that each fit one. Other tokens are not split.

    Each pair of separators is applied independently, so a key containing the other pair stays intact.
    A run that is too short after trimming its plain words is kept untrimmed, unless another part covers the remainder.
    """

    def is_short(run: Column) -> Column:
        return run["end"] - run["start"] < min_length

    runs = spans.sort_spans(
        F.concat(
            *(_extract_runs(token, symbols, min_length) for symbols in _SEPARATORS)
        )
    )
    parts = F.transform(
        spans.drop_contained_spans(runs, is_short),
        lambda run: F.when(is_short(run), run["whole"]).otherwise(
            run.dropFields("whole")
        ),
    )
    deduped = bind_once(
        parts,
        lambda items: F.filter(
            items, lambda part, i: ~part.eqNullSafe(F.get(items, i - 1))
        ),
    )
    is_mixed = reduce(
        and_, (token["value"].rlike(f"[{symbols}]") for symbols in _SEPARATORS)
    )
    return F.when(is_mixed, deduped).otherwise(F.array(token))


def _score_tokens(text: Column, min_length: int) -> Column:
    """Compute a p-value for each token, or token part, that mixes letters and digits in one known encoding."""

    def score_token(match: Column) -> Column:
        token = match["value"]
        alphabet = F.when(
            token.rlike("[0-9]") & token.rlike("[A-Za-z]"), infer_alphabet(token)
        )
        p_value = bind_once(
            alphabet,
            lambda symbols: F.when(
                symbols.isNotNull(), randomness_p_value(token, symbols)
            ),
        )
        return _build_finding(RANDOM_KIND, match, p_value, token)

    tokens = spans.matches(text, rf"(?<![\w+/-])[\w+/-]{{{min_length},}}+")
    parts = F.flatten(
        F.transform(tokens, lambda token: _split_token(token, min_length))
    )
    return F.filter(
        F.transform(parts, score_token), lambda token: token["p_value"].isNotNull()
    )


def _filter_by_fdr(tokens: Column, fdr: float) -> Column:
    """Keep the tokens not rejected by the weighted Benjamini-Hochberg procedure, using inverse-length weights."""

    def weight(token: Column) -> Column:
        return 1 / (token["end"] - token["start"])

    def drop_rejected(total_weight: Column) -> Column:
        def weighted_p_value(token: Column) -> Column:
            return token["p_value"] * total_weight / F.size(tokens) / weight(token)

        cutoff = benjamini_hochberg_cutoff(F.transform(tokens, weighted_p_value), fdr)
        return bind_once(
            cutoff,
            lambda threshold: F.filter(
                tokens, lambda token: weighted_p_value(token) > threshold
            ),
        )

    return bind_once(
        F.aggregate(tokens, F.lit(0.0), lambda acc, token: acc + weight(token)),
        drop_rejected,
    )


def secret_spans(
    text: Column,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
) -> Column:
    """Return (kind, start, end, p_value, secret_start) for each secret in a text, sorted by start.

    A span covers the full match, such as ``token=abcdef``, and the secret itself begins at ``secret_start``.
    Tokens of at least ``min_length`` characters are tested for randomness. Those that pass are reported with kind
    ``random`` and a p-value, unless another span contains them. Spans from different patterns, or from different
    parts of a token, may overlap.
    """
    if min_length < 2:
        raise ValueError("the tests need tokens of two characters or more")
    random_tokens = bind_once(
        _score_tokens(text, min_length),
        lambda tokens: _filter_by_fdr(tokens, false_discovery_rate),
    )
    findings = spans.sort_spans(
        F.concat(*(_match_secret_pattern(text, rule) for rule in rules), random_tokens)
    )
    return spans.drop_contained_spans(
        findings, lambda finding: finding["kind"] == RANDOM_KIND
    )


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add or overwrite the ``secret_spans`` column. ``options`` are forwarded to ``secret_spans``.

    Rows are processed independently, so duplicate rows get identical spans and empty input gives empty output.
    Null or empty text has no spans, and long text is scanned in full. Tokens with the same
    weighted p-value get the same classification.
    """
    return with_struct_fields(
        docs, F.struct(secret_spans(text_or_empty(), **options).alias("secret_spans"))
    )


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """Replace the secrets in ``text`` with placeholders such as ``<HEX>``, preserving the name in an assignment.

    Other columns are unchanged, whatever their names. Null text stays null, and edge cases follow ``find_secrets``.
    """
    spans_col = unique_column_name(docs, "secret_spans")
    scanned = with_struct_fields(
        docs, F.struct(secret_spans(text_or_empty(), **options).alias(spans_col))
    )
    secrets = spans.sort_spans(
        F.transform(
            spans_col, lambda item: item.withField("start", item["secret_start"])
        )
    )
    return scanned.withColumn("text", spans.redact_spans(F.col("text"), secrets)).drop(
        spans_col
    )
