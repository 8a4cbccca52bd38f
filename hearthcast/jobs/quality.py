"""Data quality jobs that separate valid rows from invalid ones and persist the results."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.audits import find_rule_violations
from hearthcast.settings import FIRST_YEAR, SCORE_YEAR
from hearthcast.sources import deliveries
from hearthcast.storage import write_table

log = logging.getLogger(__name__)


class IngestionResult(NamedTuple):
    """The accepted, typed rows of a delivery and its quarantined lines."""

    accepted: DataFrame
    quarantine: DataFrame


class ValidationResult(NamedTuple):
    """The panel's rule violations and the violation count per rule."""

    breaches: DataFrame
    counts: dict[str, int]


def ingest(validated_df: DataFrame, output_path: str) -> IngestionResult:
    """Write validated lines to a new ``lines`` table in a single pass, partitioned by ``verdict``."""
    is_valid = F.col("reason").isNull()
    verdict = F.when(is_valid, "accepted").otherwise("quarantine")
    classified_df = validated_df.withColumns(
        {"line": F.when(~is_valid, F.col("line")), "verdict": verdict}
    )
    stored_df = write_table(
        classified_df, f"{output_path}/lines", partition_by=["verdict"]
    )
    valid_df, invalid_df = (
        stored_df.filter(F.col("verdict") == name).drop("verdict")
        for name in IngestionResult._fields
    )
    return IngestionResult(
        deliveries.accepted(valid_df), deliveries.get_rejected_lines(invalid_df)
    )


def validate_panel(
    prices: DataFrame,
    output_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCORE_YEAR,
) -> ValidationResult:
    """Write the panel's rule violations to a new table, and log a warning for each violated rule."""
    violations = write_table(
        find_rule_violations(prices, first_year, last_year), output_path
    )
    counts = dict(sorted(violations.groupBy("rule").count().collect()))
    for rule, count in counts.items():
        log.warning("%d price rows break the rule %s", count, rule)
    return ValidationResult(violations, counts)
