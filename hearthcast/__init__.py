"""Yearly dwelling-price forecasts and their explorer data, computed with Spark."""

from hearthcast.session import build_session
from hearthcast.settings import ForecastSettings

__all__ = ["ForecastSettings", "build_session"]
__version__ = "0.1.0"
