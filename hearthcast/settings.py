"""Parameters of a forecast run."""

from dataclasses import dataclass

from hearthcast.schema import INDICATORS

FIRST_YEAR = 2008
TEST_YEAR = 2015
SCORE_YEAR = 2016
FORECAST_YEAR = SCORE_YEAR + 1
HISTORY_YEARS = tuple(range(FIRST_YEAR, SCORE_YEAR + 1))

MIN_PRICES = 3


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for series filtering, feature selection and the temporal split.

    Attributes:
        min_prices: series with fewer prices than this are dropped.
        test_year: the held-out year; models are fitted on the years before it.
        score_year: the last year of history; the year after it is forecast.
        indicators: the indicators used as features, or None for all that have a non-null value.
        compat: label and forward-fill across the globally sorted table and keep duplicate rows,
            as a spreadsheet would. This leaks values between series, and exists to reproduce
            published results that were computed that way.
    """

    min_prices: int = MIN_PRICES
    test_year: int = TEST_YEAR
    score_year: int = SCORE_YEAR
    indicators: tuple[str, ...] | None = INDICATORS
    compat: bool = False

    def __post_init__(self) -> None:
        if self.test_year >= self.score_year:
            raise ValueError(
                f"test year {self.test_year} must lie before score year {self.score_year}"
            )


DEFAULT_SETTINGS = ForecastSettings()
COMPAT_SETTINGS = ForecastSettings(compat=True)
