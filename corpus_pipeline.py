"""Corpus pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, sf_dir). All but the last return rows of ``docs`` with the input schema
preserved, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.llm.decontamination import drop_contaminated
from hearthcast.llm.documents import read_corpus_table
from hearthcast.llm.jaccard_join import drop_near_duplicates
from hearthcast.llm.mixing import mix_sources
from hearthcast.llm.quality import drop_low_quality
from hearthcast.llm.queries import export_tokens
from hearthcast.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, per near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram of a benchmark item, or all of a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 5, 2 and 1 (nulls last)."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token shards. Return each row's start offset, length and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
