"""Mix sources to target weights by systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose lengths are their expected
numbers of copies. The intervals are shifted by a single random offset, and a document is emitted
once per integer in its interval. Documents are sorted by size, so a source deviates from its
target by at most the size of its largest document, regardless of its document count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.documents import KEY
from hearthcast.llm.words import WORD_PATTERN
from hearthcast.operators.ordering import add_row_numbers
from hearthcast.operators.skew import (
    DUPLICATE_COUNT,
    collapse_duplicates,
    materialize_and_join,
)
from hearthcast.storage import materialize

# Null-safe join key for a source. Sorts by code point, with the null source last.
_SOURCE_KEY = "source_key"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for how much of each source to sample, measured in words.

    Attributes:
        weights: a mapping from source name to weight, where unlisted sources get 0; or a sequence
            of weights assigned round-robin to the sorted sources.
        budget: the output size as a multiple of the corpus size.
        max_repeats: the maximum number of times a source or document is sampled. A capped source's
            shortfall is redistributed among the others by weight.
        seed: the seed for the sampling offsets.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                f"need some weights, none negative, a budget >= 0 and max_repeats >= 1: {self}"
            )


def _source_key() -> Column:
    name = F.col("source").cast("string")
    return F.struct(name.isNull().alias("missing"), name.alias("name")).alias(
        _SOURCE_KEY
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            ((name is None, name), float(weight)) for name, weight in weights.items()
        ]
        schema = f"{_SOURCE_KEY} struct<missing: boolean, name: string>, weight double"
        return sources.join(
            sources.sparkSession.createDataFrame(weight_rows, schema),
            _SOURCE_KEY,
            "left",
        ).fillna(0, ["weight"])
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = add_row_numbers(sources, [_SOURCE_KEY], "rank")
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    ).drop("rank")


def compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count.

    Uses water-filling: the words per unit of weight are increased until the uncapped sources absorb
    the shortfall of the capped ones. Each iteration runs one aggregation and, until convergence,
    caps at least one more source.
    """
    sources = materialize(
        _with_source_weights(
            sizes.groupBy(_SOURCE_KEY).agg(F.sum("size").alias("source_size")),
            config.weights,
        )
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(config.max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= capacity)
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                _SOURCE_KEY,
                "source_size",
                F.least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.regexp_count(documents.text(), F.lit(WORD_PATTERN)).cast("bigint")
    rows = collapse_duplicates(
        docs.select(documents.key(), _source_key(), word_count.alias("size"))
    )
    return materialize(rows.withColumnRenamed(DUPLICATE_COUNT, "n_rows"))


def _allocate_copies(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    ranked = add_row_numbers(sizes, ["size", KEY], "rank", within=_SOURCE_KEY)
    rows = materialize_and_join(
        ranked, compute_source_targets(sizes, config), [_SOURCE_KEY]
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(_SOURCE_KEY, F.lit(config.seed)), F.lit(1 << 20)) / (
        1 << 20
    )
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication.
    start, end = (
        F.floor((F.col("rank") + step) * expected_copies + offset) for step in (0, 1)
    )
    return rows.withColumn("copies", F.least(end - start, F.lit(config.max_repeats)))


def mixture_plan(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute how many times each document is sampled.

    Null text has size 0, and sources with no words are not sampled. A null source is treated as a
    separate source. Rows with the same id, text and source are one document, and ids may be null. Ties
    in size are broken by id, so results are deterministic. Texts are read in full, and other columns are ignored.

    Returns:
        ``doc_id``; ``size`` in words; its source's ``source_size`` and ``target``; ``taken``, the sampled
        word count including repeats; the number of ``copies``; and ``source``.
    """
    metric_exprs = ["size", "source_size", "target", "size * copies AS taken", "copies"]
    return _allocate_copies(_compute_document_sizes(docs), config).selectExpr(
        f"{KEY}.doc_id", *metric_exprs, f"{_SOURCE_KEY}.name AS source"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Emit one unmodified row of each document as many times as ``mixture_plan`` specifies."""
    join_keys = [KEY, _SOURCE_KEY]
    sizes = _compute_document_sizes(docs)
    sampled = (
        _allocate_copies(sizes, config)
        .filter("copies > 0")
        .select(*join_keys, "n_rows", "copies")
    )
    rows = materialize_and_join(
        documents.nest_rows_with_key(docs, _source_key()),
        sampled,
        join_keys,
        hot_keys=False,
    )
    if not sizes.filter("n_rows > 1").isEmpty():
        rows = rows.filter("n_rows = 1").unionByName(
            rows.filter("n_rows > 1").dropDuplicates(join_keys)
        )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
