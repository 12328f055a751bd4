"""Input tables for a run, read from one folder and filtered to the run's periods."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.sources.schemas import INPUT_TABLES


class Inputs:
    """Reader for `<folder>/<table>.parquet`, which may be a single file or a folder of files.

    Set `loaded_before` for a point-in-time read that reproduces an earlier run. The cutoff does
    not apply to tables without a `loaded_at` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        periods: PeriodRange = ALL_PERIODS,
        loaded_before: datetime | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.periods = periods
        self.loaded_before = loaded_before

    def over(self, periods: PeriodRange) -> "Inputs":
        """Return a reader for the same tables over a different period range."""
        return Inputs(self.spark, self.folder, periods, self.loaded_before)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, filtered to the run's periods if applicable."""
        schema = INPUT_TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if self.loaded_before and "loaded_at" in schema.names:
            df = df.filter(F.col("loaded_at") < self.loaded_before)
        return self.periods.select(df) if "fisc_per" in schema.names else df

    def sql(
        self, text: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query that references input tables by placeholder, such as `{copa_items}`.

        The tables are filtered to the run's periods. `:start_period`, `:end_period` and any extra
        `parameters` are passed as bind parameters, never interpolated into the query.
        """
        period_params = {
            "start_period": self.periods.start,
            "end_period": self.periods.end,
        }
        tables = {
            name: self.table(name) for name in INPUT_TABLES if f"{{{name}}}" in text
        }
        return self.spark.sql(text, {**period_params, **(parameters or {})}, **tables)

    @property
    def records(self) -> DataFrame:
        """Revenue and cost records for billed lines."""
        return self.table("copa_items")

    @property
    def billing_items(self) -> DataFrame:
        """Billing document line items."""
        return self.table("billing_items")

    @property
    def conditions(self) -> DataFrame:
        """Price conditions of billing items."""
        return self.table("billing_conditions")

    @property
    def headers(self) -> DataFrame:
        """Accounting document headers."""
        return self.table("gl_header")

    @property
    def postings(self) -> DataFrame:
        """Postings from both ledgers, filtered by fiscal year as they have no period column."""
        return self.periods.select_years(self.table("gl_items"))

    @property
    def feeds(self) -> DataFrame:
        """The union of uploaded files and cost variance feeds."""
        return self.table("finance_feeds")

    @property
    def equipment(self) -> DataFrame:
        """Periodic snapshots of coolers and vending machines."""
        return self.table("cdo_history")

    @property
    def outlets(self) -> DataFrame:
        """The customer master."""
        return self.table("current_outlets")

    @property
    def materials(self) -> DataFrame:
        """The material master."""
        return self.table("current_materials")

    @property
    def cost_versions(self) -> DataFrame:
        """Effective-dated versions of each material's standard cost."""
        return self.table("standard_cogs")

    @property
    def calendar(self) -> DataFrame:
        """The fiscal calendar."""
        return self.table("fiscal_periods")

    @property
    def sheets(self) -> DataFrame:
        """The union of mapping and rate sheets."""
        return self.table("lookup_sheets")


def feed(feeds: DataFrame, *names: str) -> DataFrame:
    """Filter to rows from the named feeds."""
    return feeds.filter(F.col("feed").isin(*names))


def sheet(sheets: DataFrame, *names: str) -> DataFrame:
    """Filter to rows from the named sheets."""
    return sheets.filter(F.col("sheet").isin(*names))
