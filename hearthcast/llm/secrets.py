"""Scan text for credentials using only built-in Spark functions.

Three regex patterns detect common secret formats. In addition, every long run of key-like characters
is tested for randomness. Candidates found to be non-random (words, paths, counters) are discarded,
and the rest are reported as ``random``.

The Benjamini-Hochberg procedure controls the false discovery rate among discarded candidates across
the corpus. It is stratified by encoding and power-of-two length bucket, because the tests have little
power on short strings, and large numbers of long identifiers would otherwise determine their threshold.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.documents import KEY
from hearthcast.llm.randomness import infer_encoding, with_randomness_tests
from hearthcast.storage import materialize

# Regexes for known secret formats. Their order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_LENGTH = 8

RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# P-values are rounded up into this many bins per natural log unit, which bounds the size of the ranking table.
_STEPS_PER_NAT = 16


@dataclass(frozen=True)
class SecretScanConfig:
    """Candidate selection and significance settings for the randomness tests.

    Attributes:
        min_length, min_bits: a candidate's minimum length and minimum information capacity in bits.
        false_dismissals: expected fraction of discarded candidates that are truly random.
    """

    min_length: int = 20
    min_bits: int = 96
    false_dismissals: float = 0.01

    def __post_init__(self):
        if self.min_length < 2 or not 0 < self.false_dismissals < 1:
            raise ValueError(
                f"need min_length >= 2 and 0 < false_dismissals < 1: {self}"
            )


def _extract_matches(docs: DataFrame, config: SecretScanConfig) -> DataFrame:
    """Materialize one row per input row, with its matches by kind and the length of the gap before each match."""

    def with_gaps(kind: str, pattern: str) -> Column:
        def to_match(token: Column, gap: Column) -> Column:
            return F.struct(token.alias("token"), F.length(gap).alias("gap"))

        return F.when(
            F.size(kind) > 0,
            F.zip_with(
                kind, F.slice(F.split("text", pattern), 1, F.size(kind)), to_match
            ),
        )

    patterns = PATTERNS | {RANDOM: f"[A-Za-z0-9+/_-]{{{config.min_length},}}"}
    match_cols = [
        F.regexp_extract_all("text", F.lit(pattern), 0).alias(kind)
        for kind, pattern in patterns.items()
    ]
    matched = docs.select(documents.key(), documents.text()).select("*", *match_cols)
    return materialize(
        matched.select(
            KEY,
            F.array(*[with_gaps(*item) for item in patterns.items()]).alias("kinds"),
        )
    )


def _explode_match_spans(matches: DataFrame) -> DataFrame:
    """Return one row per match, with its ``start`` and ``end`` offsets in code points."""
    per_kind = matches.select(KEY, F.posexplode("kinds").alias("kind", "matches"))
    per_match = per_kind.select(
        KEY, "kind", F.posexplode("matches").alias("number", "match")
    )
    per_match = per_match.select(KEY, "kind", "number", "match.*").distinct()
    end = F.sum(F.col("gap") + F.length("token")).over(
        Window.partitionBy(KEY, "kind").orderBy("number")
    )
    return per_match.withColumn("end", end).selectExpr(
        KEY, "kind", "token", "end - length(token) AS start", "end"
    )


def filter_not_rejected(test_results: DataFrame, fdr: float) -> DataFrame:
    """Return rows whose ``p_value`` is not rejected by Benjamini-Hochberg within their ``stratum``.

    ``fdr`` is the target false discovery rate. Duplicate ``token`` values count as a single hypothesis.
    """
    binned = test_results.withColumn("step", F.ceil(F.log("p_value") * _STEPS_PER_NAT))
    counts = binned.groupBy("stratum", "step").agg(F.count_distinct("token").alias("n"))
    window = Window.partitionBy("stratum")
    ranked = counts.withColumn(
        "share", F.sum("n").over(window.orderBy("step")) / F.sum("n").over(window)
    )
    rejected = ranked.filter(
        F.exp(F.col("step") / _STEPS_PER_NAT) <= fdr * F.col("share")
    )
    # Safe to broadcast: there are at most a few hundred strata (encodings times length buckets).
    cutoffs = F.broadcast(
        rejected.groupBy("stratum").agg(F.max("step").alias("cutoff"))
    )
    with_cutoffs = binned.join(cutoffs, "stratum", "left")
    return with_cutoffs.filter("cutoff IS NULL OR step > cutoff").select(
        test_results.columns
    )


def _find_random_tokens(candidates: DataFrame, config: SecretScanConfig) -> DataFrame:
    with_encoding = candidates.withColumn("encoding", infer_encoding(F.col("token")))
    eligible = with_encoding.filter(
        F.length("token") * F.log("encoding.size")
        >= config.min_bits * math.log(2) - 1e-9
    )
    stratum = F.struct(
        "encoding.name", F.floor(F.log2(F.length("token"))).alias("scale")
    ).alias("stratum")
    span_cols = [KEY, "kind", "start", "end"]
    results = with_randomness_tests(eligible).select(
        *span_cols, F.xxhash64("token").alias("token"), stratum, "p_value"
    )
    return filter_not_rejected(materialize(results), config.false_dismissals).select(
        span_cols
    )


def find_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Find secrets in the full text of each row.

    Matches of the same kind never overlap, but matches of different kinds may. A ``random`` span contained
    in a pattern match is omitted. Null text is treated as empty. Duplicate rows are all returned but
    count once in the statistics, and IDs may be null. Other columns are ignored.

    Returns:
        ``doc_id`` and ``spans``, which holds the ``kind``, ``start`` and ``end`` of each secret. Offsets are in
        code points, zero-based and end-exclusive. Spans are sorted by start offset, then in ``KINDS`` order.
    """
    matches = _extract_matches(docs, config)
    match_spans = _explode_match_spans(matches)
    is_random = F.col("kind") == KINDS.index(RANDOM)
    assigned_value = F.regexp_extract("token", PATTERNS["assign"], 2)
    too_short = (F.col("kind") == KINDS.index("assign")) & (
        F.length(assigned_value) < MIN_ASSIGNED_LENGTH
    )
    pattern_spans = match_spans.filter(~is_random & ~too_short).drop("token")
    spans = pattern_spans.unionByName(
        _find_random_tokens(match_spans.filter(is_random), config)
    )

    pattern_end = F.max(F.when(~is_random, F.col("end")).otherwise(0)).over(
        Window.partitionBy(KEY).orderBy("start")
    )
    filtered = spans.withColumn("covered_to", pattern_end).filter(
        ~is_random | (F.col("end") > F.col("covered_to"))
    )
    doc_spans = filtered.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    )

    def with_kind_name(span: Column) -> Column:
        return F.struct(
            F.lit(KINDS)[span["kind"]].alias("kind"),
            *[span[field].alias(field) for field in ("start", "end")],
        )

    joined = documents.join_on_doc_key(matches.select(KEY), doc_spans, "left")
    return joined.select(
        f"{KEY}.doc_id",
        F.coalesce(F.transform("spans", with_kind_name), F.array()).alias("spans"),
    )
