"""PII detection: regexes find candidate spans, checksums validate them, and context keywords adjust their score.

Detection is a single projection of built-in functions, with no shuffle. The patterns are possessive and match only
from the start of a run, so that a megabyte of digits neither overflows the stack nor takes quadratic time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once
from tapewatch.llm import spans
from tapewatch.llm.frames import unique_column_name, text_or_empty, with_struct_fields

# Number of code points before and after a span to search for context keywords.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.3

# Keywords suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "barcode",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: bind_once(
        _extract_digits(value),
        lambda digits: F.length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection settings for one kind of PII.

    ``score`` is the base confidence of a match that passes ``confirm``, before context adjustments. A ``fallback``
    span is dropped if another span contains it. Texts that lack the ``needs`` substring are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirm: Callable[[Column], Column] = lambda value: F.lit(True)
    fallback: bool = False
    needs: str = ""


_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.8,
        context=("address", "client", "host", "ip", "server"),
        confirm=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.85,
        context=_CARD_WORDS,
        confirm=_make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.8,
        context=_PHONE_WORDS,
        confirm=lambda value: F.length(_extract_digits(value)).between(8, 15),
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<! [A-Z]{1,4}))\b",
        score=0.85,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
        confirm=passes_mod97,
    ),
    # Catches card numbers that are short or directly adjacent to other digits.
    Recognizer(
        "pan",
        r"[2-6](?<![\w.].)[0-9]{3}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{4,5})\b",
        score=0.6,
        context=_CARD_WORDS,
        confirm=_make_card_validator(13, 19),
        fallback=True,
    ),
    # The last two have no checksum, so they need a nearby context keyword to reach the default threshold.
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.35,
        context=("social security", "ssn", "taxpayer"),
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        fallback=True,
        needs="-",
    ),
    Recognizer(
        "tel",
        r"[(0-9](?<![\w(.-].)[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}\b",
        score=0.3,
        context=_PHONE_WORDS,
        confirm=lambda value: F.length(_extract_digits(value)).between(9, 12),
        fallback=True,
    ),
)


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the text contains any of the keywords (case-insensitive), else 0."""
    if not keywords:
        return F.lit(0)
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
    ).cast("int")


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_match(
        match: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        start, end = match["start"], match["end"]
        left_context = slice_text(F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start)
        score = bind_once(
            F.concat_ws(" ", left_context, slice_text(end, end + CONTEXT_AFTER)),
            lambda context: recognizer.score
            + CONTEXT_BONUS * _contains_keyword(context, recognizer.context)
            - CONTEXT_PENALTY * _contains_keyword(context, NON_PII_CONTEXT_WORDS),
        )
        score = F.round(F.least(score, F.lit(1.0)), 2).alias("score")
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            score,
        )

    def score_matches(matches: Column) -> Column:
        scored = spans.with_text_slicer(
            text,
            lambda slice_text: F.transform(
                matches, lambda match: score_match(match, slice_text)
            ),
        )
        return F.when(F.size(matches) > 0, scored).otherwise(F.array())

    valid_matches = F.filter(
        spans.matches(text, recognizer.pattern),
        lambda match: recognizer.confirm(match["value"]),
    )
    return F.when(
        text.contains(recognizer.needs), bind_once(valid_matches, score_matches)
    ).otherwise(F.array())


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans (kind, start, end, score) in a text, sorted by start. Different kinds may overlap."""
    candidates = F.concat(
        *(_scored_spans(text, recognizer) for recognizer in recognizers)
    )
    accepted = spans.sort_spans(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    ]
    return spans.drop_contained_spans(
        accepted, lambda span: span["kind"].isin(fallback_kinds)
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii_spans`` column, replacing any existing column of that name.

    Rows are processed independently, so duplicate rows get identical spans and empty input gives empty output.
    Null or empty text has no spans, and long text is scanned without truncation.
    """
    return with_struct_fields(
        docs,
        F.struct(pii_spans(text_or_empty(), recognizers, min_score).alias("pii_spans")),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping or adjacent spans are merged into one placeholder. All rows and other columns are preserved,
    and text without spans, including null or empty text, is unchanged.
    """
    spans_col = unique_column_name(docs, "pii_spans")
    spans_df = with_struct_fields(
        docs,
        F.struct(pii_spans(text_or_empty(), recognizers, min_score).alias(spans_col)),
    )
    return spans_df.withColumn(
        "text", spans.redact_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
