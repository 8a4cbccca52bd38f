"""Statistical randomness tests for short strings, implemented as column expressions.

Each string is interpreted in the smallest encoding that contains all its characters. Each test
produces a p-value under the null hypothesis that characters are drawn independently and uniformly
from that encoding's alphabet (Knuth, The Art of Computer Programming, section 3.3.2).
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each encoding's alphabet, split into character classes for the runs test. Ordered by alphabet size.
# There is no letters-only alphabet, so a long word scores as non-random because it lacks digits.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

_LETTERS_ONLY_ENCODING = "base62"


def _encoding_struct(name: str) -> Column:
    char_classes = ENCODINGS[name]
    alphabet = "".join(char_classes)
    class_probs = [len(chars) / len(alphabet) for chars in char_classes]
    fields = {
        "name": name,
        "alphabet": alphabet,
        "size": len(alphabet),
        "second_class": len(char_classes[0]),
        "third_class": len(char_classes[0]) + len(char_classes[1]),
        "two_alike": sum(prob**2 for prob in class_probs),
        "three_alike": sum(prob**3 for prob in class_probs),
    }
    return F.struct(*[F.lit(value).alias(field) for field, value in fields.items()])


def infer_encoding(token: Column) -> Column:
    """Return a struct describing the first matching entry in ``ENCODINGS``, or null if none matches.

    Tokens that contain only letters are treated as base62.
    """
    encoding = F.when(
        token.rlike("^[A-Za-z]+$"), _encoding_struct(_LETTERS_ONLY_ENCODING)
    )
    for name, char_classes in ENCODINGS.items():
        encoding = encoding.when(
            token.rlike(f"^[{re.escape(''.join(char_classes))}]+$"),
            _encoding_struct(name),
        )
    return encoding


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, within 0.3% for any z (Borjesson and Sundberg, 1979)."""
    abs_z = F.abs(z)
    tail = (
        F.exp(-abs_z * abs_z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * abs_z + 0.339 * F.sqrt(abs_z * abs_z + 5.51))
    )
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Run randomness tests on each ``token`` using its ``encoding``. Tokens must have at least two characters.

    Adds the statistics ``chi_squared``, ``n_runs`` and ``serial_correlation``; the p-values
    ``p_uniform``, ``p_runs`` and ``p_serial``; and ``p_value``, which combines them using Fisher's method.
    """
    encoding = F.col("encoding")
    codes = F.col("codes")
    n = F.length("token").cast("double")
    radix = encoding["size"]
    p_same = encoding["two_alike"]

    def sum_adjacent_pairs(func) -> Column:
        return _array_sum(
            F.zip_with(
                F.slice(codes, 1, F.size(codes) - 1),
                F.slice(codes, 2, F.size(codes) - 1),
                func,
            )
        )

    def get_char_class(code: Column) -> Column:
        return (code >= encoding["second_class"]).cast("int") + (
            code >= encoding["third_class"]
        ).cast("int")

    def standardize(code: Column) -> Column:
        return (code - (radix - 1) / 2) / F.sqrt((radix * radix - 1) / 12)

    def squared_count(char: Column) -> Column:
        return F.pow(n - F.length(F.replace("token", char)), 2)

    statistics = {
        "chi_squared": _array_sum(
            F.transform(F.split(encoding["alphabet"], ""), squared_count)
        )
        * radix
        / n
        - n,
        "n_runs": 1
        + sum_adjacent_pairs(
            lambda a, b: (get_char_class(a) != get_char_class(b)).cast("int")
        ),
        "serial_correlation": sum_adjacent_pairs(
            lambda a, b: standardize(a) * standardize(b)
        )
        / (n - 1),
    }
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (radix - 1))
    runs_variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        encoding["three_alike"] - p_same * p_same
    )
    z_scores = {
        "z_uniform": (F.cbrt(F.col("chi_squared") / (radix - 1)) - 1 + variance)
        / F.sqrt(variance),
        "z_runs": F.abs(F.col("n_runs") - 1 - (n - 1) * (1 - p_same))
        / F.sqrt(runs_variance),
        "z_serial": F.abs("serial_correlation") * F.sqrt(n - 1),
    }
    p_values = {
        "p_uniform": normal_tail(F.col("z_uniform")),
        "p_runs": F.least(2 * normal_tail(F.col("z_runs")), F.lit(1.0)),
        "p_serial": F.least(2 * normal_tail(F.col("z_serial")), F.lit(1.0)),
    }
    neg_log_p = F.col("surprise")
    return (
        tokens.withColumn(
            "codes",
            F.transform(
                F.split("token", ""), lambda c: F.instr(encoding["alphabet"], c) - 1
            ),
        )
        .withColumns(statistics)
        .withColumns(z_scores)
        .withColumns(p_values)
        .withColumn(
            "surprise",
            -F.log(F.greatest(math.prod(map(F.col, p_values)), F.lit(1e-300))),
        )
        .withColumn(
            "p_value", F.exp(-neg_log_p) * (1 + neg_log_p + neg_log_p * neg_log_p / 2)
        )
        .drop("codes", "surprise", *z_scores)
    )
