"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis is that the token's characters are independent and uniform over the alphabet of its encoding, as
in a generated key. Words, identifiers, paths, counters and padding get small p-values.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, alphabet) pairs, smallest alphabet first. A token is assigned the first one that contains all its characters.
ENCODINGS = (
    ("hex", DIGITS + LOWER[:6]),
    ("hex", DIGITS + UPPER[:6]),
    ("base32", DIGITS[2:8] + UPPER),
    ("base36", DIGITS + LOWER),
    ("base36", DIGITS + UPPER),
    ("base62", DIGITS + UPPER + LOWER),
    ("base64", "+/" + DIGITS + UPPER + LOWER),
    ("base64", "-_" + DIGITS + UPPER + LOWER),
)
# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark skips subexpression elimination in array functions."""
    return F.transform(F.array(value), func)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def normal_tail(z: Column) -> Column:
    """Approximate the probability that a standard normal variable exceeds ``z``."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = sum(
        coefficient * t ** (power + 1) for power, coefficient in enumerate(_TAIL_TERMS)
    )
    return 0.5 + F.signum(z) * (
        series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi) - 0.5
    )


def encoding_of(token: Column) -> Column:
    """Detect a token's encoding and return it as a struct of ``name`` and ``alphabet``.

    Returns null for numbers, single-case letters, and tokens that match no single alphabet.
    """
    n_classes = sum(
        token.rlike(pattern).cast("int") for pattern in ("[0-9]", "[A-Z]", "[a-z]")
    )
    candidates = []
    for name, alphabet in ENCODINGS:
        encoding = F.struct(
            F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")
        )
        candidates.append(F.when(F.translate(token, alphabet, "") == "", encoding))
    return F.when(n_classes > 1, F.coalesce(*candidates))


def _count_chars(token: Column, characters: Column) -> Column:
    return (
        F.length(token)
        - F.length(F.call_function("translate", token, characters, F.lit("")))
    ).cast("double")


def _wilson_hilferty_transform(score: Column, skewness: Column) -> Column:
    """Convert a standardised, gamma-like statistic to a z-score with the Wilson-Hilferty cube-root transform."""
    return 6 / skewness * (F.cbrt(1 + skewness * score / 2) - 1) + skewness / 6


def uniformity_z(token: Column, alphabet: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test on character frequencies.

    Tokens are short, so the statistic's exact variance and skewness are used.
    """
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")
    sum_of_squares = total(
        F.transform(F.split(alphabet, ""), lambda char: _count_chars(token, char) ** 2)
    )
    variance = 2 * (k - 1) * (1 - 1 / n)
    skewness = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2 / variance**1.5
    return _wilson_hilferty_transform(
        (k / n * sum_of_squares - n - (k - 1)) / F.sqrt(variance), skewness
    )


def class_balance_z(token: Column, alphabet: Column) -> Column:
    """Return the z-score of a chi-squared test on digit, uppercase, lowercase and symbol counts.

    This has more power on short tokens than the per-character test.
    """
    n = F.length(token)
    k = F.length(alphabet)
    terms = []
    n_classes = 0
    for class_chars in map(F.lit, (DIGITS, UPPER, LOWER, "+/-_")):
        expected = n * _count_chars(alphabet, class_chars) / k
        terms.append(
            F.coalesce(
                F.try_divide(
                    (_count_chars(token, class_chars) - expected) ** 2, expected
                ),
                F.lit(0.0),
            )
        )
        n_classes += F.signum(expected)
    return let(
        n_classes - 1,
        lambda dof: _wilson_hilferty_transform(
            (sum(terms) - dof) / F.sqrt(2 * dof), F.sqrt(8 / dof)
        ),
    )


def _scaled_adjacent_sum(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``combine`` over adjacent pairs and divide by the square root of the pair count."""
    n_pairs = F.size(values) - 1
    return total(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)
    ) / F.sqrt(n_pairs)


def runs_z(standardized_indices: Column) -> Column:
    """Return the runs test z-score for transitions between the lower and upper halves of the alphabet."""
    return _scaled_adjacent_sum(
        standardized_indices, lambda left, right: -F.signum(left * right)
    )


def serial_correlation_z(standardized_indices: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the characters' alphabet indices."""
    return _scaled_adjacent_sum(standardized_indices, lambda left, right: left * right)


def standardize_char_indices(token: Column, alphabet: Column) -> Column:
    """Return each character's alphabet index, scaled to mean 0 and variance 1 under the null hypothesis."""
    k = F.length(alphabet)
    mean = (k + 1) / 2
    stddev = F.sqrt((k * k - 1) / 12)
    return F.transform(
        F.split(token, ""), lambda char: (F.instr(alphabet, char) - mean) / stddev
    )


def randomness_p(token: Column, alphabet: Column) -> Column:
    """Return the Sidak-corrected p-value across all four tests. The token must have at least two characters."""
    one_sided = F.greatest(
        uniformity_z(token, alphabet), class_balance_z(token, alphabet)
    )
    two_sided = let(
        standardize_char_indices(token, alphabet),
        lambda indices: F.greatest(
            F.abs(runs_z(indices)), F.abs(serial_correlation_z(indices))
        ),
    )
    return (
        1
        - (1 - F.least(let(one_sided, normal_tail), 2 * let(two_sided, normal_tail)))
        ** 4
    )
