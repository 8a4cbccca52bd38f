"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "group",
    "size",
    "copies",
    "n_words",
    "component_id",
    "kept",
    "spans",
    "start",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Één ÉÉN \U0001f600 x\x00y",
    "a\r\nb\x0bc\x0cd \x1c e f",
    "x" * 70_000,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text. Texts from different seeds share at most a few consecutive words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaonrishdé", k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            (seed, edit_index), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def tokenize_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a document DataFrame from rows of ID and text, optionally followed by language and source."""
    return create_df(
        spark, [(*row, "en", "web")[:4] for row in rows], COLUMNS
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
