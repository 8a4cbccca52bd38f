"""Quality filters with adaptive thresholds for each language and source.

Each ratio's distribution is summarised in a quantile sketch with logarithmic buckets (Masson, Rim and
Lee, "DDSketch", VLDB 2019). Sketches merge by adding counts, so tasks can combine them before the
shuffle, sources roll up into their language, and the result does not depend on partitioning. Thresholds
are Tukey fences, placed a multiple of the interquartile range (IQR) beyond a quartile. Unlike percentile
thresholds, they reject nothing in a group without outliers.
"""

import math
from dataclasses import dataclass
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearthcast.llm import documents
from hearthcast.llm.arrays import (
    as_bytes,
    iter_chunks,
    segment_sums,
    mix64,
    to_struct_array,
)
from hearthcast.llm.words import Words
from hearthcast.operators.skew import materialize_and_join
from hearthcast.storage import materialize

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = ascii_uppercase.encode()
# Whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3

# Smaller ratios are clamped to the sketch's lowest bucket.
_MIN_RATIO = 1e-6


class Rule(NamedTuple):
    """An outlier check on the ratio of two counts.

    ``least_spread`` is a lower bound on the IQR, for ratios with little spread such as those that are mostly 0.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality filtering.

    Attributes:
        min_words, max_repeat_percent: fixed limits for the base check, shared by all groups.
        rules: ratio rules whose thresholds are learned from documents that pass the base check.
        fence: distance from a quartile to its threshold, in IQRs.
        min_documents: minimum group size. Smaller sources fall back to their language's thresholds,
            and smaller languages to the corpus-wide thresholds.
        accuracy: relative error of the quartile estimates.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = (
        Rule("word_length", "word_chars", "n_words", 0.8, two_sided=True),
        Rule("symbols", "n_symbols", "n_words", 0.035),
        Rule("capitals", "n_capitals", "word_chars", 0.15),
        Rule("repeated_lines", "n_dup_lines", "n_lines", 0.15),
        Rule("repeated_words", "n_repeat_words", "n_words", 0.14),
    )
    fence: float = 3.0
    min_documents: int = 100
    accuracy: float = 0.01

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.ngrams(_REPEAT_NGRAM_SIZE)
    hashes += mix64(np.arange(len(words.counts)))[words.text_of[starts]]
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[order[np.append(duplicate_idx, duplicate_idx + 1)], None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return segment_sums(is_repeated, words.bounds).view(np.int64)


def _count(texts: list[bytes]) -> dict[str, np.ndarray | list[int]]:
    words = Words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _IGNORED_BYTES)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": [
            len(text) - len(text.translate(None, _CAPITALS)) for text in texts
        ],
    }


def _group_key() -> Column:
    """Combine language and source into a struct for use as a null-safe join key."""
    return F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    ).alias("group")


def measure(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols``, the language and source ``group``, and ``COUNT_COLUMNS`` for each full text."""

    @F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNT_COLUMNS]))
    def compute_counts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [to_struct_array(**_count(as_bytes(chunk["text"]))) for chunk in chunks]
        )

    documents.use_small_batches(docs.sparkSession)
    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice.
    counts = compute_counts.asNondeterministic()(documents.text()).alias("counts")
    return (
        docs.select(*passthrough_cols, _group_key(), counts)
        .select("*", "counts.*")
        .drop("counts")
    )


def build_sketch(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Count documents (``n``) by ``group``, ``rule`` and ``bucket``. Sketches can be merged with a union."""
    ratios = F.array(*[rule.ratio() for rule in rules.rules])
    rule_ratios = metrics.filter(~rules.base_failed()).select(
        "group", F.posexplode(ratios).alias("rule", "ratio")
    )
    bucket = F.round(
        F.log(F.greatest("ratio", F.lit(_MIN_RATIO))) / (2 * math.log1p(rules.accuracy))
    )
    return rule_ratios.groupBy("group", "rule", bucket.cast("int").alias("bucket")).agg(
        F.count("*").alias("n")
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``cutoffs`` for each ``group``: a low and a high threshold per rule, in rule order."""
    # Rollup levels: 0 is language and source, 1 is language, and 2 is the whole corpus.
    null_string = F.lit(None).cast("string")
    scopes = [
        ("group.lang", "group.source"),
        ("group.lang", null_string),
        (null_string, null_string),
    ]
    levels = F.array(
        *[
            F.named_struct(F.lit("lang"), lang, F.lit("source"), source)
            for lang, source in scopes
        ]
    )
    merged = sketches.select(
        "rule", "bucket", "n", F.posexplode(levels).alias("level", "scope")
    )
    merged = merged.groupBy("level", "scope", "rule", "bucket").agg(
        F.sum("n").alias("n")
    )

    sketch_window = Window.partitionBy("level", "scope", "rule")
    cdf = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum("n").over(
        sketch_window
    )
    bucket_value = F.exp(F.col("bucket") * 2 * math.log1p(rules.accuracy))
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, bucket_value))
        for quantile in (0.25, 0.75)
    )
    min_iqr = F.lit([float(rule.least_spread) for rule in rules.rules])[F.col("rule")]
    margin = rules.fence * F.greatest(q3 - q1, min_iqr)
    fence = F.struct("rule", (q1 - margin).alias("low"), (q3 + margin).alias("high"))
    fences = materialize(
        merged.repartition("level", "scope")
        .withColumn("share", cdf)
        .groupBy("level", "scope", "rule")
        .agg(F.sum("n").alias("n"), fence.alias("fence"))
        .groupBy("level", "scope")
        .agg(
            F.max("n").alias("n"),
            F.array_sort(F.collect_list("fence")).alias("cutoffs"),
        )
        .withColumn(
            "cutoffs",
            F.when(
                (F.col("n") >= rules.min_documents) | (F.col("level") == 2),
                F.col("cutoffs"),
            ),
        )
    )

    language = F.struct("scope.lang").alias("language")
    by_source = fences.filter("level = 0").select("scope", "cutoffs", language)
    by_lang = fences.filter("level = 1").select(
        language, F.col("cutoffs").alias("wider")
    )
    cutoffs = F.coalesce(
        "cutoffs", "wider", fences.filter("level = 2").select("cutoffs").scalar()
    )
    return materialize_and_join(by_source, by_lang, ["language"]).select(
        F.col("scope").alias("group"), cutoffs.alias("cutoffs")
    )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Join metrics to the output of ``compute_thresholds`` and add ``base_failed``, ``broken_rules`` and ``kept``."""
    violations = []
    for index, rule in enumerate(rules.rules):
        bounds = F.col("cutoffs")[index]
        too_low = F.lit(rule.two_sided) & (rule.ratio() < bounds["low"])
        violations.append(F.when(too_low | (rule.ratio() > bounds["high"]), rule.name))
    evaluated = materialize_and_join(metrics, cutoffs, ["group"], "left").withColumns(
        {
            "base_failed": rules.base_failed(),
            "broken_rules": F.array_compact(F.array(*violations)),
        }
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row and check them against the thresholds for its language and source.

    Null text is treated as empty and fails the base check. A null language or source forms its own
    group. Duplicate rows are each counted and returned, and IDs may be null. A ratio equal to its
    threshold passes. Texts are processed in full, and other columns are ignored.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
        ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words
        in repeated trigrams; ``base_failed``; ``kept``; ``n_lines``, the non-blank lines;
        ``n_capitals``, the letters A-Z; and ``broken_rules``, the names of the violated rules.
    """
    metrics = materialize(measure(docs, documents.doc_id()))
    evaluated = apply_quality_rules(
        metrics, compute_thresholds(build_sketch(metrics, rules), rules), rules
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        *COUNT_COLUMNS[5:],
        "broken_rules"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged.

    Metrics are computed twice, once to learn the thresholds and once to apply them. This avoids joining
    the results back by ID, which would shuffle the whole corpus.
    """
    cutoffs = compute_thresholds(build_sketch(measure(docs), rules), rules)
    return (
        apply_quality_rules(measure(docs, F.struct("*").alias("row")), cutoffs, rules)
        .filter("kept")
        .select("row.*")
    )
