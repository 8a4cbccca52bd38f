"""Build the model training table from prices and area statistics."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.columns import nan_to_null, quoted
from hearthcast.operators import compat, series
from hearthcast.operators.reshape import join_indicators, indicator_names
from hearthcast.operators.skew import DUPLICATE_COUNT, collapse_duplicates
from hearthcast.schema import AREA, COMPLETE, PANEL_KEY, MEASURES, RESPONSE, YEAR
from hearthcast.session import set_codegen_method_limit, get_shuffle_partitions
from hearthcast.settings import DEFAULT_SETTINGS, ForecastSettings
from hearthcast.storage import materialize_bucketed

_WAS_MISSING = "_was_missing"


def build_history(
    prices: DataFrame,
    statistics: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter to series with enough prices and join the indicators on area and year.

    Prices are counted before the join drops rows without indicators. Duplicate price rows are
    dropped, or collapsed and counted in compat mode. Only narrow rows are shuffled, and the result
    is partitioned by area.
    """
    prices = nan_to_null(prices.select(*PANEL_KEY, *MEASURES))
    statistics = nan_to_null(statistics)
    indicators = (
        indicator_names(statistics)
        if settings.indicators is None
        else settings.indicators
    )
    deduplicated = (
        collapse_duplicates(prices, AREA)
        if settings.compat
        else series.deduplicate_rows(prices, [AREA])
    )
    covered = series.filter_covered_series(deduplicated, settings.min_prices)
    return join_indicators(
        covered.filter(F.col(YEAR) <= settings.score_year), statistics, indicators
    )


@dataclass(frozen=True)
class TrainingTable:
    """The price history, labelled with next year's price, forward-filled and split by year.

    Attributes:
        rows: the key, the filled numeric columns, ``response``, ``split`` and ``complete`` (true if
            no numeric column is null). In compat mode each row also has a duplicate count.
        figures: the names of the price, sale count and indicator columns.
    """

    rows: DataFrame
    figures: tuple[str, ...]
    settings: ForecastSettings

    @classmethod
    def build(
        cls,
        prices: DataFrame,
        statistics: DataFrame,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ) -> Self:
        """Clean, join, label, forward-fill and split the inputs. Labels come from unfilled prices."""
        history = build_history(prices, statistics, settings)
        value_columns = tuple(
            name
            for name in history.columns
            if name not in (*PANEL_KEY, DUPLICATE_COUNT)
        )
        # Keep a null flag per column so the unfilled history can be recovered from the filled table.
        null_flags = ", ".join(
            f"{quoted(name)} IS NULL AS figure_{index}"
            for index, name in enumerate(value_columns)
        )
        history = history.withColumn(_WAS_MISSING, F.expr(f"struct({null_flags})"))
        if settings.compat:
            filled = compat.label_and_fill(history, value_columns, settings.score_year)
        else:
            filled = series.fill_forward(series.label_next_year(history), value_columns)
        rows = series.split_by_year(filled, settings.test_year, settings.score_year)
        is_complete = " AND ".join(
            f"{quoted(name)} IS NOT NULL" for name in value_columns
        )
        return cls(
            rows.withColumn(COMPLETE, F.expr(is_complete)), value_columns, settings
        )

    def stored(self, with_history: bool = False, path: str | None = None) -> Self:
        """Materialize the table for reuse, bucketed by area. Set ``with_history`` to keep ``unfilled`` available."""
        rows = self.rows if with_history else self.filled()
        set_codegen_method_limit(rows.sparkSession)
        return replace(
            self,
            rows=materialize_bucketed(
                rows, AREA, get_shuffle_partitions(rows.sparkSession), path
            ),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The numeric feature names. Area and dwelling type are the categorical features."""
        return (YEAR, *self.figures)

    def filled(self) -> DataFrame:
        """Return the forward-filled rows without the null flags."""
        return self.rows.drop(_WAS_MISSING)

    def unfilled(self) -> DataFrame:
        """Return the history with its original nulls restored."""
        unfilled_exprs = [
            f"IF({_WAS_MISSING}.figure_{index}, NULL, {quoted(name)}) AS {quoted(name)}"
            for index, name in enumerate(self.figures)
        ]
        return self.rows.selectExpr(
            *PANEL_KEY,
            *unfilled_exprs,
            *([DUPLICATE_COUNT] if self.settings.compat else []),
        )

    def in_years(self, *years: int) -> DataFrame:
        """Return all filled rows for the given years."""
        return self.filled().filter(F.col(YEAR).isin(*years))

    def examples(self) -> DataFrame:
        """Return the complete, labelled rows usable for training or evaluation."""
        return self.filled().filter(F.col(COMPLETE) & F.col(RESPONSE).isNotNull())

    def train(self) -> DataFrame:
        """Return the training set: examples before the holdout year."""
        return self.examples().filter(F.col(YEAR) < self.settings.test_year)

    def test(self) -> DataFrame:
        """Return the test set: examples in the holdout year."""
        return self.examples().filter(F.col(YEAR) == self.settings.test_year)

    def latest(self) -> DataFrame:
        """Return the scoring-year rows used as forecast input."""
        return self.in_years(self.settings.score_year)
