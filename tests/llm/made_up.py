"""Small synthetic test corpora. All text, addresses and numbers in them are fictitious."""

import random
from collections import Counter

SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, and some that need quoting.
CLASHING_COLUMNS = (
    "row_key",
    "text_key",
    "result",
    "place",
    "offset",
    "size",
    "key",
    "original",
    "a.b",
    "Start",
)


def generate_text(rng, n_words, vocab_size=5000):
    """Generate text from random synthetic words, with about a third being English stop words."""

    def generate_word():
        word_id = rng.randrange(vocab_size)
        return "".join(
            "bdfgklmnprstvz"[word_id // 14**i % 14] + "aeioué"[(word_id + i) % 6]
            for i in range(4)
        )

    return " ".join(
        (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 0.33
            else generate_word()
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    """Return the text with words randomly replaced, inserted or removed."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(tokens)


def make_edge_case_documents():
    """Build documents with nulls, blanks, unusual characters, duplicate IDs, rows and texts, shared passages and periodic text."""
    rng = random.Random(7)
    shared_passage = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 90)
    repeated_passage = generate_text(rng, 50)
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "ONE",
            "one one",
            "two words",
            "two\n\nwords ",
            "\ufeffmark\x00nul",
        ),
        "İstanbul ΟΔΟΣ Straße e\u0301 \u00a0no\u00a0break\u2003em\x85next\x1cfile",
        "😀 日本語 it's 3½ <|endoftext|>x",
        *(
            duplicate_text,
            duplicate_text,
            duplicate_text.upper(),
            duplicate_text.replace(" ", " \n"),
            apply_random_edits(rng, duplicate_text, 1),
            apply_random_edits(rng, duplicate_text, 9),
        ),
        *(
            f"{generate_text(rng, rng.randrange(40))} {shared_passage} {generate_text(rng, rng.randrange(40))}"
            for _ in range(6)
        ),
        f"{repeated_passage}\n{generate_text(rng, 5)}\n{repeated_passage}",
        *("a" * 700, "ha " * 300, "tick tock " * 90 + generate_text(rng, 40)),
        f"{generate_text(rng, 40)} 😀 mail ann.lee@mail.example.org or +1 (202) 555-0143 from 192.0.2.7 {generate_text(rng, 40)}",
        f'{generate_text(rng, 40)} token = "{rng.randbytes(20).hex()}" paid with 4111 1111 1111 1111 {generate_text(rng, 40)}',
        *(generate_text(rng, rng.randrange(10, 300)) for _ in range(12)),
    ]
    duplicate_row = (500, generate_text(rng, 70))
    id_edge_cases = [
        (None, generate_text(rng, 45)),
        (None, duplicate_text),
        (None, None),
        (501, generate_text(rng, 45)),
        (501, generate_text(rng, 45)),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *id_edge_cases]


def create_df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def to_multiset(rows):
    """Convert rows to a multiset, making lists and byte arrays hashable."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, rows))
