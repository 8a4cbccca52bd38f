"""Categorical effects that encode area and dwelling type for the models."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.columns import lookup_by_dwelling_type
from hearthcast.operators.skew import collect_summary
from hearthcast.schema import AREA, INFORMATION

AREA_EFFECT = "_area_effect"
TYPE_EFFECT = "_type_effect"

_TERMS_SCHEMA = pa.schema(
    {"kind": pa.string(), "term": pa.string(), "coefficient": pa.float64()}
)


def build_terms_table(
    spark: SparkSession, terms_by_kind: dict[str, dict[str, float]]
) -> DataFrame:
    """Build a small DataFrame of ``kind``, ``term`` and ``coefficient`` from coefficients grouped by kind."""
    rows = [
        {"kind": kind, "term": term, "coefficient": value}
        for kind, terms in terms_by_kind.items()
        for term, value in terms.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _TERMS_SCHEMA)).coalesce(1)


def collect_coefficients(terms_df: DataFrame, kind: str) -> dict[str, float]:
    """Collect the coefficients of one kind to the driver. Do not use for area effects, which grow with the data."""
    return dict(
        collect_summary(
            terms_df.filter(F.col("kind") == kind).select("term", "coefficient")
        )
    )


def type_effect(effects: dict[str, float]) -> Column:
    """Look up the effect of each row's dwelling type, defaulting to 0 for unknown types."""
    return F.coalesce(lookup_by_dwelling_type(effects), F.lit(0.0))


@dataclass(frozen=True)
class CategoryEffects:
    """Area and dwelling type effects, centred so that unseen categories can default to 0.

    Attributes:
        areas: a DataFrame of effects by area. It grows with the data, so it is joined, never collected.
        types: a small mapping from dwelling type to effect.
    """

    areas: DataFrame
    types: dict[str, float]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession associated with the effects and their model."""
        return self.areas.sparkSession

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the area and dwelling type effect columns to panel rows."""
        effect_cols = {
            AREA_EFFECT: F.coalesce(AREA_EFFECT, F.lit(0.0)),
            TYPE_EFFECT: type_effect(self.types),
        }
        return df.join(self.areas, AREA, "left").withColumns(effect_cols)

    def terms(self) -> DataFrame:
        """Return the effects as a DataFrame of ``kind``, ``term`` and ``coefficient``."""
        area_terms_df = self.areas.selectExpr(
            f"'{AREA}' AS kind", f"{AREA} AS term", f"{AREA_EFFECT} AS coefficient"
        )
        return area_terms_df.unionByName(
            build_terms_table(self.spark, {INFORMATION: self.types})
        )

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Reconstruct the effects from the output of ``terms``."""
        areas_df = terms_df.filter(F.col("kind") == AREA).selectExpr(
            f"term AS {AREA}", f"coefficient AS {AREA_EFFECT}"
        )
        return cls(areas_df, collect_coefficients(terms_df, INFORMATION))
