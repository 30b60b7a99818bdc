"""Zones: the folders and catalog databases that contain a warehouse's tables and views."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake.functions.literals import sql_text
from vigilake.session import new_run_id, scratch_path
from vigilake.sources.folders import Folder
from vigilake.sources.tables import Table, year_partition_column

logger = logging.getLogger(__name__)


class Zone:
    """A folder of tables, created if missing. Tables are registered in `database`, if given."""

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        folder = Folder(spark, path)
        folder.create()
        self.spark = spark
        self.path = folder.path
        self.database = database
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_text(self.path)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Zone:
        """Return a new, empty zone in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, purpose))

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a handle to the table `name`, whether or not it has been written yet."""
        return Table(self.spark, f"{self.path}/{name}", schema)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.table(name).read()

    def replace(
        self,
        name: str,
        df: DataFrame,
        run_id: str | None = None,
        schema: StructType | None = None,
        dated_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, casting to `schema` if given, and return the stored rows.

        With a date column `dated_by`, SQL can use its `year_partition_column` to prune partitions.
        """
        table = self.table(name, schema)
        stored_df = table.replace(df, run_id, dated_by)
        self._register(name, table, stored_df.schema)
        return stored_df

    def append(
        self,
        name: str,
        df: DataFrame,
        batch_label: str,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Append a batch unless `batch_label` is already committed, and return the stored batch."""
        table = self.table(name, schema)
        stored_df = table.append(df, batch_label)
        table.compact()
        self._register(name, table, stored_df.schema)
        return stored_df

    def written_by(self, name: str, run_id: str) -> DataFrame | None:
        """Return a table's rows if its only current write was committed by `run_id`, else None."""
        table = self.table(name)
        if [write.label for write in table.current_writes()] != [run_id]:
            return None
        stored_df = table.read()
        self._register(name, table, stored_df.schema)
        return stored_df

    def record_audit(
        self, checks_df: DataFrame, name: str = "audit", run_id: str | None = None
    ) -> DataFrame:
        """Run the data quality checks, store their results as a table, and log any failures."""
        results_df = self.replace(name, checks_df, run_id)
        for check in results_df.filter("NOT passed").collect():
            logger.warning(
                "%s.%s: %d violations in %d rows",
                check.table_name,
                check.check_name,
                check.violations,
                check.row_count,
            )
        return results_df

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view, and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this zone."""
        if not self.database:
            raise ValueError(f"the zone at {self.path} has no catalog database")
        return f"`{self.database}`.`{name}`"

    def _register(self, name: str, table: Table, schema: StructType) -> None:
        """Create or update the catalog's external table to point at the current location."""
        if not self.database:
            return
        qualified_name = self.sql_name(name)
        location = table.current_location()
        catalog, options = self.spark.catalog, {}
        if date_column := table.dated_by():
            schema = StructType([*schema]).add(
                year_partition_column(date_column), "integer"
            )
            # Without this, Spark rejects year partitions spread across multiple write folders.
            options["ignoreInvalidPartitionPaths"] = "true"
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            if self.spark.table(qualified_name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {sql_text(location)}"
                )
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(qualified_name, location, "parquet", schema, **options)


@dataclass(frozen=True)
class Warehouse:
    """The zones under one root folder. `prefix` namespaces their catalog databases."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"), f"scratch_{new_run_id()}_")

    def zone(self, name: str) -> Zone:
        """Return the zone called `name`, creating its folder and database if needed."""
        return Zone(self.spark, f"{self.root}/{name}", self.prefix + name)
