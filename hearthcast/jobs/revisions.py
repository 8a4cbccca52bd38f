"""Incrementally update stored panels as revisions are released."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators import revisions as revising
from hearthcast.schema import PANEL_KEY, PRICE_COLUMNS
from hearthcast.sources.versioned import VersionedTable
from hearthcast.storage import materialize

# The table version that holds the originally published prices.
BASE_REVISION_ID = 0

PANEL_COLUMNS = {**PRICE_COLUMNS, "revision_id": "bigint", "released_at": "timestamp"}
_LABELLED_COLUMNS = {
    **PANEL_COLUMNS,
    **dict.fromkeys(revising.DERIVED_COLUMNS, "double"),
}


def get_or_create_panel(prices: DataFrame, path: str) -> VersionedTable:
    """Return the versioned price panel, initializing it from the published prices if it does not exist."""
    panel = VersionedTable(prices.sparkSession, path, PANEL_COLUMNS, PANEL_KEY)
    panel.commit(revising.init_revision_panel(prices), BASE_REVISION_ID)
    return panel


def merge_revisions(
    panel: VersionedTable, revisions: DataFrame, version: int | None = None
) -> None:
    """Upsert a batch of revisions. Duplicate, stale and already merged revisions have no effect."""
    panel.commit(revising.filter_newer_revisions(panel.read(), revisions), version)


def get_or_create_labelled_panel(prices: DataFrame, path: str) -> VersionedTable:
    """Return the versioned panel with labels and imputed values, building it from the prices if it does not exist."""
    labelled_panel = VersionedTable(
        prices.sparkSession, path, _LABELLED_COLUMNS, PANEL_KEY
    )
    labelled_panel.commit(
        revising.label_and_fill(revising.init_revision_panel(prices)), BASE_REVISION_ID
    )
    return labelled_panel


def refresh_labels(labelled_panel: VersionedTable, revisions: DataFrame) -> DataFrame:
    """Recompute and commit the revised series, and return the rows whose derived values changed."""
    refreshed_df = materialize(
        revising.recompute_changed_rows(labelled_panel.read(), revisions)
    )
    labelled_panel.commit(refreshed_df)
    return refreshed_df.filter(F.col("change_type").isNotNull()).select(
        *PANEL_KEY, "change_type", *revising.DERIVED_COLUMNS
    )
