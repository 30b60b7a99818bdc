"""Incremental updates to stored vaccine reports and their daily summary from revisions.

A report's state is the revision with the latest `revised_at`, with ties broken by the highest
`revision_id`. The store tracks the current revision of every report, including withdrawn ones, so
merges are idempotent and independent of arrival order and batching.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models.vaers import recode_recovery
from vigilake.operators.rows import latest_per_key
from vigilake.plans.summaries import DailySummary
from vigilake.schemas import VAERS_EVENTS, VAERS_REVISIONS
from vigilake.sources.tables import UpsertTable, TableWrite
from vigilake.sources.zones import Zone

_INITIAL_BATCH = "unrevised"
_REVISION_ORDER = ("revised_at", "revision_id")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each report."""
    return latest_per_key(revisions, "vaers_id", _REVISION_ORDER)


class ReportStore:
    """A table of vaccine reports that supports upserts and soft deletes (withdrawals)."""

    def __init__(self, zone: Zone, name: str = "revised_events") -> None:
        self._states = UpsertTable(
            zone.table(name, VAERS_REVISIONS), "vaers_id", winning_revisions
        )

    def start_from(self, events: DataFrame) -> None:
        """Initialize a new store with unrevised reports, which any revision supersedes.

        This is a no-op after the initial load, so a retried job loses no revisions.
        """
        table = self._states.table
        if table.has(_INITIAL_BATCH):
            return
        if table.current_writes():
            raise ValueError("the store has already been started from revisions alone")
        revision_defaults = (
            "NULL AS revision_id",
            "NULL AS revised_at",
            "false AS withdrawn",
        )
        table.replace(events.selectExpr(*revision_defaults, "*"), _INITIAL_BATCH)

    def merge(self, revisions: DataFrame, batch_id: str) -> None:
        """Upsert a batch of revisions. An interrupted merge leaves the store unchanged."""
        self._states.upsert(revisions, batch_id)

    def reports(self) -> DataFrame:
        """Return the current reports, excluding withdrawn ones."""
        return (
            self._states.read().filter("NOT withdrawn").selectExpr(*VAERS_EVENTS.names)
        )

    def batches(self) -> list[TableWrite]:
        """Return the merged batches, oldest first."""
        return [
            write for write in self._states.table.history() if write.mode == "append"
        ]

    def change(self, batch: TableWrite, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return before and after images of `columns` for the reports in a batch."""
        before, after = self._states.change(
            batch, ["vaers_id", *_REVISION_ORDER, "withdrawn", *columns]
        )
        return before.filter("NOT withdrawn"), after.filter("NOT withdrawn")


def get_revised_summary(zone: Zone) -> DailySummary:
    """Return the daily summary of the zone's `ReportStore`."""
    return DailySummary(zone, "revised_cases_by_date")


def initialize_revisions(zone: Zone, events: DataFrame) -> None:
    """Write the unrevised reports and their daily summary if they are not already in the zone."""
    ReportStore(zone).start_from(events)
    get_revised_summary(zone).update(_INITIAL_BATCH, recode_recovery(events))


def apply_revisions(zone: Zone, revisions: DataFrame, batch_id: str) -> None:
    """Merge a batch of revisions and apply the resulting deltas to the summary.

    Any batches missing from the summary are applied too, e.g. if a run failed after its merge.
    """
    store = ReportStore(zone)
    summary = get_revised_summary(zone)
    store.merge(revisions, batch_id)
    pending = takewhile(
        lambda batch: not summary.has(batch.label), reversed(store.batches())
    )
    for batch in sorted(pending):
        before, after = store.change(batch, "onset_date", "died", "recovd")
        summary.update(
            batch.label, recode_recovery(after), removed=recode_recovery(before)
        )


def split_revision_log(revisions: DataFrame, batches: int) -> dict[str, DataFrame]:
    """Split a revision log into ascending `revision_id` ranges, each named by its bounds."""
    min_id, max_id = revisions.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return {}
    stride = (max_id - min_id) // batches + 1
    bounds = (
        (low, min(low + stride - 1, max_id))
        for low in range(min_id, max_id + 1, stride)
    )
    return {
        f"revisions_{low}_{high}": revisions.filter(
            F.col("revision_id").between(low, high)
        )
        for low, high in bounds
    }
