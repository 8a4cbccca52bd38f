"""Predefined reports that run the corpus operators on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    mixing,
    quality,
    secrets,
    suffix_dedup,
    token_output,
)
from hearthcast.llm.documents import read_corpus_table
from hearthcast.llm.tokenising import Encoding
from hearthcast.storage import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _format_struct_array(items: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and items with commas."""
    return F.array_join(
        F.transform(
            items, lambda item: F.concat_ws(":", *[item[name] for name in fields])
        ),
        ",",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of at least 50 words, and its text with later occurrences removed."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = [
        _format_struct_array(name, "start", "end").alias(f"{name}_spans")
        for name in ("repeated", "removed")
    ]
    has_repeat = (F.col("n_repeated_words") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id", has_repeat, "n_repeated_words", "n_removed_words", *spans, "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    fields = ("kind", "start", "end")
    pattern_spans = F.filter("spans", lambda span: span["kind"] != secrets.RANDOM)
    return secrets.find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secrets.PATTERNS),
        F.sha2(_format_struct_array(pattern_spans, *fields), 256).alias("base_sha256"),
        _format_struct_array("spans", *fields).alias("spans"),
        count_spans(secrets.RANDOM),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filters."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.withColumn("broken_rules", F.array_join("broken_rules", ","))


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token shards, then read back each document's offset, length and checksum.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    output_dir = resolve_output_folder(docs.sparkSession, output, "tokens")
    token_output.write_tokens(
        docs,
        output_dir,
        Encoding.from_file(tokenizer_path, END_OF_DOCUMENT, by_word=True),
    )
    return token_output.read_checksums(docs.sparkSession, output_dir)


def packed_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the documents table as token shards and report each document's offset, length and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"), output)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture with source weights cycling through 5, 2, 1."""
    return mixing.mixture_plan(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination as the number of words in each document covered by benchmark 10-grams."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.extract_text(
        pages, html_extraction.train_default_extractor(spark)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license, with the line, license family and confirmation status of each notice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_default_classifier(docs)).select(
        "doc_id",
        "license",
        F.array_join("families", ",").alias("families"),
        F.size("findings").cast("bigint").alias("n_notices"),
        F.round(F.array_max("findings.probability"), 4).alias("probability"),
        _format_struct_array("findings", "line", "family", "confirmed").alias(
            "notices"
        ),
    )
