"""Label and one-hot encoding for string columns.

The number of areas grows with the data, so the codes are kept in a lookup table and joined. Spark ML's
``StringIndexer`` would collect every label on the driver and send them all to each task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted
from hearthcast.operators.ordering import add_row_numbers
from hearthcast.operators.skew import broadcast_or_salted_join
from hearthcast.schema import SchemaError

# Estimated size of a lookup table row, excluding its category string.
_BYTES_PER_CODE = 32

_NO_POSITION = -1


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which are treated as categorical."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _explode_categories(columns: Sequence[str]) -> Column:
    return F.posexplode(F.array(*map(quoted, columns))).alias("column_no", "category")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from categories to integer codes, indexed from 0 per column in code point order.

    Attributes:
        codes: lookup table of ``column_no``, ``category`` and ``code``.
        sizes: number of categories per column.
        n_bytes: estimated size in bytes of each column's lookup rows.
    """

    codes: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Build a vocabulary in one pass over the given columns, or all string columns by default."""
        columns = list(columns or categorical_columns(df))
        if not columns:
            raise SchemaError("there is no text column to encode")
        categories = df.select(_explode_categories(columns)).dropna().distinct()
        codes = add_row_numbers(categories, ["category"], "code", within="column_no")
        column_stats = codes.groupBy("column_no").agg(
            F.count("*"), F.sum(F.octet_length("category") + _BYTES_PER_CODE)
        )
        sizes = dict.fromkeys(columns, 0)
        n_bytes = dict.fromkeys(columns, 0)
        for column_no, cardinality, size_bytes in column_stats.collect():
            sizes[columns[column_no]], n_bytes[columns[column_no]] = (
                cardinality,
                size_bytes,
            )
        return cls(codes, sizes, n_bytes)

    @property
    def n_categories(self) -> int:
        """The total number of categories, which is the width of the one-hot encoding."""
        return sum(self.sizes.values())

    def label_encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column. Unseen categories are encoded as null."""
        encoded = df
        for column_no, name in enumerate(self.sizes):
            codes = self.codes.filter(F.col("column_no") == column_no)
            codes = codes.select(
                F.col("category").alias(name), F.col("code").alias(f"{name}_code")
            )
            encoded = broadcast_or_salted_join(
                encoded, codes, [name], self.n_bytes[name]
            )
        return encoded.select(
            *map(quoted, df.columns), *[quoted(f"{name}_code") for name in self.sizes]
        )

    def one_hot_encode(self, df: DataFrame, first_position: int = 0) -> DataFrame:
        """Add a sparse one-hot vector as ``n_features`` (its length) and ``positions`` (the indices set to 1).

        Each column maps to a contiguous block of features, and no category is dropped.
        """
        code_columns = [f"{name}_code" for name in self.sizes]
        offsets = accumulate(self.sizes.values(), initial=first_position)
        # Use a sentinel: dropping nulls with ``array_compact`` would force interpreted evaluation of this projection.
        positions = [
            F.coalesce(F.col(quoted(name)) + offset, F.lit(_NO_POSITION))
            for name, offset in zip(code_columns, offsets)
        ]
        vector_columns = {
            "n_features": F.lit(first_position + self.n_categories).cast("bigint"),
            "positions": F.array_remove(F.array(*positions), _NO_POSITION),
        }
        return self.label_encode(df).withColumns(vector_columns).drop(*code_columns)

    def feature_names(self, numeric_columns: Sequence[str] = ()) -> DataFrame:
        """Return the ``position``, ``kind`` and ``name`` of each feature, with numeric features positioned first.

        For a one-hot feature, ``kind`` is the source column and ``name`` is the category.
        """
        offsets = F.lit(
            list(accumulate(self.sizes.values(), initial=len(numeric_columns)))
        )
        column_no = F.col("column_no")
        categories = self.codes.select(
            (offsets[column_no] + F.col("code")).alias("position"),
            F.lit(list(self.sizes))[column_no].alias("kind"),
            F.col("category").alias("name"),
        )
        numeric_names = F.posexplode(
            F.lit(list(numeric_columns)).cast("array<string>")
        ).alias("position", "name")
        return categories.unionByName(
            self.codes.sparkSession.range(1).select(
                numeric_names, F.lit("numeric").alias("kind")
            )
        )

    def assemble(self, df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
        """Assemble the numeric columns, which must be non-null, and the one-hot features into a sparse vector.

        The vector is stored as ``n_features``, the non-zero ``positions`` and their ``feature_values``.
        """
        numeric_values = F.expr(
            f"array({', '.join(f'double({quoted(name)})' for name in numeric_columns)})"
        )
        encoded = self.one_hot_encode(
            df, first_position=len(numeric_columns)
        ).withColumn("_numbers", numeric_values)
        numeric_positions = F.lit(list(range(len(numeric_columns)))).cast(
            "array<bigint>"
        )
        vector_columns = {
            "positions": F.concat(
                F.filter(numeric_positions, lambda _, i: F.col("_numbers")[i] != 0),
                "positions",
            ),
            "feature_values": F.concat(
                F.array_remove("_numbers", 0.0),
                F.array_repeat(F.lit(1.0), F.size("positions")),
            ),
        }
        return encoded.withColumns(vector_columns).drop("_numbers")


def categories_by_first_appearance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index distinct categories by first occurrence, scanning column by column with rows sorted by ``columns``."""
    occurrences = (
        df.select(*map(quoted, columns))
        .distinct()
        .select("*", _explode_categories(columns))
    )
    first_seen = occurrences.groupBy("category").agg(
        F.min(F.struct("column_no", *map(quoted, columns))).alias("first_seen")
    )
    return add_row_numbers(first_seen, ["first_seen"], "ordinal").select(
        "category", "ordinal"
    )
