"""The daily summary of vaccine reports, maintained incrementally to avoid a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.reports.vaccines import cases_by_date
from vigilake.schemas import BIGINT, DATE, schema_of
from vigilake.sources.zones import Zone

DAILY_SUMMARY_SCHEMA = schema_of(
    date=DATE, cases=BIGINT, deaths=BIGINT, recovered=BIGINT
)
_COUNT_COLUMNS = DAILY_SUMMARY_SCHEMA.names[1:]


class DailySummary:
    """Stored counts of cases, deaths and recoveries per onset date, updated incrementally."""

    def __init__(self, zone: Zone, name: str) -> None:
        self._table = zone.table(name, DAILY_SUMMARY_SCHEMA)

    def update(
        self, batch_id: str, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Add the counts for `added` and subtract those for `removed`. Idempotent per batch."""
        if self.has(batch_id):
            return
        counts = self.read().unionByName(cases_by_date(added))
        if removed is not None:
            negated = (f"-{column} AS {column}" for column in _COUNT_COLUMNS)
            counts = counts.unionByName(
                cases_by_date(removed).selectExpr("date", *negated)
            )
        totals = counts.groupBy("date").agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
        )
        self._table.replace(totals.filter("cases > 0"), batch_id)

    def has(self, batch_id: str) -> bool:
        """Return whether a batch has already been applied."""
        return self._table.has(batch_id)

    def read(self) -> DataFrame:
        """Return the stored counts."""
        return self._table.read()
