"""Statistical tests for whether a token was drawn at random from an alphabet, as column expressions.

Each test returns a p-value under the null hypothesis that the characters are uniform and independent.
"""

import math
import string
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once
from tapewatch.llm.spans import map_sliding_windows

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

# Scale and coefficients of the normal tail approximation (Abramowitz and Stegun, formula 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that contains every character of the token, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.btrim(token, F.lit(alphabet)) == "", F.lit(alphabet))
            for alphabet in ENCODINGS.values()
        )
    )


def normal_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(_TAIL_COEFFICIENTS),
            F.lit(0.0),
        )
        tail_probability = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return bind_once(tail_probability, lambda p: F.when(z >= 0, p).otherwise(1 - p))

    return bind_once(z_score, approximate_tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper tail using Wilson-Hilferty: the cube root of a chi-squared variable is nearly normal."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Chi-squared test that all symbols of the alphabet are equally frequent."""
    length = F.length(token).cast("long")
    alphabet_size = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.length(F.replace(token, symbol)),
    )
    sum_of_squares = array_sum(F.transform(counts, lambda count: count * count))
    return _chi_squared_tail(
        sum_of_squares / length * alphabet_size - length, alphabet_size - 1
    )


def class_uniformity(token: Column, alphabet: Column) -> Column:
    """Chi-squared test on character classes (digits, uppercase, other). Pooling retains power on short tokens."""
    char_classes = ("[0-9]", "[A-Z]", "[^0-9A-Z]")
    proportions = [
        F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        for pattern in char_classes
    ]

    def chi_squared_term(pattern: str, proportion: Column) -> Column:
        observed = F.regexp_count(token, F.lit(pattern))
        return bind_once(
            proportion * F.length(token),
            lambda expected: F.when(
                expected > 0, (observed - expected) ** 2 / expected
            ).otherwise(0.0),
        )

    dof = reduce(add, ((proportion > 0).cast("int") for proportion in proportions)) - 1
    return _chi_squared_tail(
        reduce(add, map(chi_squared_term, char_classes, proportions)), dof
    )


def runs_test(indices: Column, alphabet_size: Column) -> Column:
    """Two-sided test on the number of runs of symbols from the lower and the upper half of the alphabet."""
    n_transitions = array_sum(
        map_sliding_windows(
            indices,
            2,
            lambda x, y: ((2 * x < alphabet_size) != (2 * y < alphabet_size)).cast(
                "int"
            ),
        )
    )
    n_pairs = F.size(indices) - 1
    return 2 * normal_tail(F.abs(2 * n_transitions - n_pairs) / F.sqrt(n_pairs))


def serial_correlation(indices: Column, alphabet_size: Column) -> Column:
    """Two-sided test for lag-1 autocorrelation of the symbols' alphabet indices."""
    product_sum = array_sum(
        map_sliding_windows(
            indices,
            2,
            lambda x, y: (2 * x - alphabet_size + 1) * (2 * y - alphabet_size + 1),
        )
    )
    return 2 * normal_tail(
        F.abs(product_sum)
        / ((alphabet_size * alphabet_size - 1) / 3)
        / F.sqrt(F.size(indices) - 1)
    )


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the p-values of all four tests using Fisher's method. The token must have at least two characters."""
    alphabet_size = F.length(alphabet)

    def sum_neg_log_p(indices: Column) -> Column:
        p_values = (
            symbol_uniformity(token, alphabet),
            class_uniformity(token, alphabet),
            runs_test(indices, alphabet_size),
            serial_correlation(indices, alphabet_size),
        )
        return reduce(
            add, (-F.log(F.greatest(p_value, F.lit(1e-300))) for p_value in p_values)
        )

    indices = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )
    return bind_once(
        bind_once(indices, sum_neg_log_p),
        lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6),
    )


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg at false discovery rate ``fdr``, or -1 if none."""

    def find_cutoff(sorted_p_values: Column) -> Column:
        significant = F.filter(
            sorted_p_values,
            lambda p_value, rank: p_value <= fdr * (rank + 1) / F.size(sorted_p_values),
        )
        return F.coalesce(F.array_max(significant), F.lit(-1.0))

    return bind_once(F.sort_array(p_values), find_cutoff)
