"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import math
import re
import string
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from statistics import NormalDist

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def contiguous_runs(positions):
    """Return the maximal runs of consecutive positions as half-open (start, end) ranges."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def find_repeated_positions(sequences, length):
    """Return each sequence's positions covered by a window that occurs more than once across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence, length)
    )
    starts_by_sequence = (
        {
            i
            for i, window in enumerate(sliding_windows(sequence, length))
            if counts[window] > 1
        }
        for sequence in sequences
    )
    return [
        {
            pos
            for start, end in contiguous_runs(starts)
            for pos in range(start, end + length - 1)
        }
        for starts in starts_by_sequence
    ]


def is_luhn_valid(digits):
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def personal_data(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pattern_secrets(text):
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    matches = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda item: item[1])


def randomness_p_value(token, alphabet):
    """Combine two chi-squared tests, a runs test and a serial correlation test using Fisher's method."""
    alphabet_size = len(alphabet)
    length = len(token)
    upper_tail = lambda z_score: NormalDist().cdf(-z_score)

    def chi_squared_p_value(char_classes):
        expected_counts = {
            chars: length * len(chars) / alphabet_size
            for chars in char_classes
            if chars
        }
        statistic = sum(
            (sum(map(token.count, chars)) - expected) ** 2 / expected
            for chars, expected in expected_counts.items()
        )
        dof = len(expected_counts) - 1
        return upper_tail(
            ((statistic / dof) ** (1 / 3) - 1 + 2 / (9 * dof))
            / math.sqrt(2 / (9 * dof))
        )

    pairs = list(
        pairwise(alphabet.index(symbol) - (alphabet_size - 1) / 2 for symbol in token)
    )
    sign_changes = sum(a * b < 0 for a, b in pairs)
    product_sum = sum(a * b for a, b in pairs)
    p_values = (
        chi_squared_p_value(alphabet),
        chi_squared_p_value(
            re.sub(exclude_pattern, "", alphabet)
            for exclude_pattern in ("[^0-9]", "[^A-Z]", "[0-9A-Z]")
        ),
        2 * upper_tail(abs(sign_changes - len(pairs) / 2) / math.sqrt(len(pairs) / 4)),
        2
        * upper_tail(
            abs(product_sum) / ((alphabet_size**2 - 1) / 12) / math.sqrt(len(pairs))
        ),
    )
    neg_log_sum = -sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return sum(
        math.exp(-neg_log_sum) * neg_log_sum**power / math.factorial(power)
        for power in range(4)
    )


def find_random_tokens(tokens, alphabets, fdr=0.02):
    """Return {token: p-value} for one document's tokens whose randomness weighted Benjamini-Hochberg does not reject."""
    candidates = [
        token
        for token in tokens
        if len(token) >= 20 and re.search("[0-9]", token) and not token.isdigit()
    ]
    p_values = {
        token: randomness_p_value(
            token, next(a for a in alphabets if set(token) <= set(a))
        )
        for token in candidates
    }
    mean_weight = sum(1 / len(token) / len(candidates) for token in candidates)
    weighted = {
        token: p_value * mean_weight * len(token) for token, p_value in p_values.items()
    }
    ranked = enumerate(sorted(weighted.values()), 1)
    cutoff = max(
        (value for rank, value in ranked if value <= fdr * rank / len(candidates)),
        default=-1,
    )
    return {token: p_values[token] for token in candidates if weighted[token] > cutoff}


def rendezvous_shard(key, weights):
    """Return the shard with the highest weighted rendezvous hash score.

    Mirrors Spark's ``xxhash64``, which starts from seed 42, seeds each value with the previous hash and skips nulls.
    """
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    normalized_hashes = (
        xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) / 2**64
        for shard in range(len(weights))
    )
    scores = [
        value ** (1 / weight) if weight else 0
        for value, weight in zip(normalized_hashes, weights)
    ]
    return scores.index(max(scores))


def shard_sort_key(key):
    """Return the key's hash as a signed integer, which determines its sort order within a shard."""
    return (
        42
        if key is None
        else int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)
    )


def passes_quality_rules(text, stop_words):
    """Return whether the text passes the default quality rules. Without ``stop_words``, the stop word rule is skipped."""
    tokens, counts = words(text), quality_counts(text)
    if len(tokens) < 20:
        return False
    lines = [line for line in text.split("\n") if words(line)]
    categories = [
        unicodedata.category(character) for word in tokens for character in word
    ]
    base_checks = (
        2.5 <= len(categories) / len(tokens) <= 12,
        counts["n_symbols"] / len(tokens) <= 0.1,
        sum(category[0] not in "LM" for category in categories) / len(categories)
        <= 0.4,
        categories.count("Lu") / len(categories) <= 0.4,
        counts["n_repeat_words"] / len(tokens) <= 0.3,
        counts["n_dup_lines"] / len(lines) <= 0.5,
    )
    long_text_checks = (
        not stop_words
        or sum(word in stop_words for word in tokens) / len(tokens) >= 0.04,
        sum(bool(re.match(r"(?a)\s*[-*•‣◦]\s", line)) for line in lines) / len(lines)
        <= 0.9,
        sum(
            line.rstrip(" ").removesuffix("\r").endswith(("...", "…")) for line in lines
        )
        / len(lines)
        <= 0.5,
    )
    return all(base_checks) and (len(tokens) < 50 or all(long_text_checks))


def quality_counts(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_positions([tokens], 8)[0]),
    }


def classify_url(url, rules, blocked_words):
    _, _, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    if matching_rules:
        *_, verdict, rule = max(matching_rules)
        return host, path, rule, verdict
    return (
        host,
        path,
        None,
        "block" if set(re.split("[^a-z]+", host)) & set(blocked_words) else "allow",
    )


def contamination(texts, benchmark_items, length):
    """Return each text's word count, contaminated word positions and sorted IDs of matching benchmark items."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        for ngram in (
            sliding_windows(tokenize(text), min(length, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for tokens in map(tokenize, texts):
        matches = [
            (start, ngram)
            for size in ngram_sizes
            for start, ngram in enumerate(sliding_windows(tokens, size))
            if ngram in item_ids_by_ngram
        ]
        positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in item_ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append((len(tokens), positions, sorted(matched_ids)))
    return results


def find_near_duplicates(rows, shingle_size=5, threshold=0.8):
    """For each (doc_id, text), return its ID, its shingle count and the smallest ID in its near-duplicate cluster."""
    tokenized = [tuple(words(ascii_lower(text))) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(tokens, min(shingle_size, len(tokens)))) - {()}
        for tokens in tokenized
    ]
    min_jaccard, labels = Fraction(str(threshold)), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and labels[i] != labels[j]
            and overlap
            >= min_jaccard * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def get_min_doc_id(label):
        ids = (
            doc_id
            for (doc_id, _), doc_label in zip(rows, labels)
            if doc_label == label and doc_id is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, len(shingles), get_min_doc_id(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def letter_runs(text):
    return re.findall("[a-z\xc0-\xff]+", ascii_lower(text))


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def find_spelling_variants(counts, min_frequency_ratio=10):
    """Return (word, form, root, n, n_near, form_n) for each word in ``counts`` by comparing all pairs."""
    neighbors = {word: [] for word in counts}
    forms = {}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if (
            most_frequent
            and counts[most_frequent] >= min_frequency_ratio * counts[word]
        ):
            forms[word] = most_frequent

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]
