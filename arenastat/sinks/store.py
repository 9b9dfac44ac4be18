"""A folder of published tables with day ledgers and atomic snapshot switches.

Layout under ``root``:

* ``ledger/<table>/process_date=<day>/run_id=<run>/``: each day's batch.  Only the latest run
  recorded as complete counts, so a day that is loaded again replaces the earlier load, even
  if it has no rows any more, and an interrupted run leaves nothing that readers see.
* ``staging/<table>/<run>/``: intermediate rows of a run.
* ``versions/<table>/<version>/``: full versions of snapshot tables.
* ``versions/<table>/<version>/<column>=<value>/``: parts of tables that are replaced in part.
  The manifest names each part's own version, so untouched parts keep their files.
* ``manifest/``: one small file per publish listing (table, version) pairs.  A
  version becomes visible only when its manifest file is committed, so a publish of
  several tables is all-or-nothing and readers never see a half-written table.
* ``days/``: one small file per completed day load, the resume point of backfills.
* ``erased/``: accounts that no table may hold again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("published_at", TimestampNTZType(), False),
    ]
)
DAYS_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("process_date", DateType(), False),
        StructField("run_id", StringType(), False),
    ]
)


ACCOUNTS = StructType([StructField("toonhandle", StringType())])


def new_run_id() -> str:
    """A unique id; later ids sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Published tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read_folder(self, folder: str, schema, **options) -> DataFrame:
        """A folder's rows; none if it was never written.  Any other failure is an error."""
        try:
            return self.spark.read.schema(schema).options(**options).parquet(f"{self.root}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    # -- day ledgers -------------------------------------------------------------
    def write_days(self, table: str, batch: DataFrame, run_id: str) -> None:
        """Write a run's batches; they count once ``mark_done`` records the run."""
        rows = batch.withColumn("run_id", F.lit(run_id))
        rows.write.mode("append").partitionBy("process_date", "run_id").parquet(f"{self.root}/ledger/{table}")

    def ledger(self, table: str, schema) -> DataFrame:
        """The batches of every completed day, each from its latest run."""
        return self.read_folder(f"ledger/{table}", schema).join(self.done_days(table), ["process_date", "run_id"], "left_semi")

    def stage(self, table: str, rows: DataFrame, run_id: str, *parts: str) -> DataFrame:
        """Write a run's intermediate rows to staging and read them back."""
        path = f"{self.root}/staging/{table}/{run_id}"
        rows.write.partitionBy(*parts).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def clear_stage(self, table: str, run_id: str) -> None:
        """Replace a run's staging rows by an empty table."""
        empty = self.spark.createDataFrame([], StructType([StructField("_cleared", StringType())]))
        empty.write.mode("overwrite").parquet(f"{self.root}/staging/{table}/{run_id}")

    # -- completed days ----------------------------------------------------------
    def mark_done(self, table: str, days: list[dt.date], run_id: str) -> None:
        """Record a run's days as complete in one committed file."""
        rows = [(table, d, run_id) for d in days]
        self.spark.createDataFrame(rows, DAYS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/days")

    def done_days(self, table: str) -> DataFrame:
        """(process_date, run_id) of each completed day of ``table``, with its latest run."""
        days = self.read_folder("days", DAYS_SCHEMA).filter(F.col("table_name") == table)
        return days.groupBy("process_date").agg(F.max("run_id").alias("run_id"))

    # -- erased accounts ---------------------------------------------------------
    def erase_accounts(self, accounts: DataFrame) -> None:
        """Add accounts (toonhandle) to those that later loads leave out."""
        accounts.select("toonhandle").write.mode("append").parquet(f"{self.root}/erased")

    def erased_rows(self, rows: DataFrame) -> DataFrame:
        """The rows of erased accounts."""
        return rows.join(self.read_folder("erased", ACCOUNTS), "toonhandle", "left_semi")

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """The rows of all other accounts and of none, with their columns in order."""
        return rows.join(self.read_folder("erased", ACCOUNTS), "toonhandle", "left_anti").select(*rows.columns)

    # -- snapshots ---------------------------------------------------------------
    def write_version(self, table: str, df: DataFrame, *parts: str) -> str:
        """Write a full table version (invisible until published); returns its id."""
        version = new_run_id()
        df.write.partitionBy(*parts).mode("errorifexists").parquet(f"{self.root}/versions/{table}/{version}")
        return version

    def publish(self, versions: dict[str, str]) -> None:
        """Make the given table versions current together, in one committed manifest file."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, now) for t, v in versions.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/manifest"
        )

    def read_version(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/versions/{table}/{version}")

    def current_version(self, table: str) -> str | None:
        row = (
            self.read_folder("manifest", MANIFEST_SCHEMA).filter(F.col("table_name") == table)
            .orderBy(F.col("published_at").desc(), F.col("version").desc())
            .select("version")
            .first()
        )
        return None if row is None else row[0]

    def read_current(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        version = self.current_version(table)
        if version is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/versions/{table}/{version}")

    # -- tables replaced in part -----------------------------------------------------
    def write_parts(self, table: str, rows: DataFrame, part, names: list[str]) -> dict[str, str]:
        """Write the parts ``names`` anew from all their rows; returns what to publish.

        ``part`` is the column that names each row's part.  A part without rows is published as
        an empty version, so it is gone for readers.
        """
        version = self.write_version(table, rows.withColumn("_part", part), "_part")
        written = self.read_folder(f"versions/{table}/{version}", "_part STRING").distinct()
        full = {r[0] for r in written.collect()}  # one for each part
        return {f"{table}/{name}": version if name in full else "" for name in names}

    def read_parts(self, table: str, schema, unpublished: dict[str, str] | None = None) -> DataFrame:
        """All current parts of a table, with ``unpublished`` versions in place of published ones."""
        parts = self.read_folder("manifest", MANIFEST_SCHEMA).filter(F.col("table_name").startswith(f"{table}/"))
        latest = parts.groupBy("table_name").agg(F.max_by("version", F.struct("published_at", "version")).alias("version"))
        versions = dict(map(tuple, latest.collect())) | (unpublished or {})
        folders = [
            f"{self.root}/versions/{table}/{version}/_part={name.removeprefix(table + '/')}"
            for name, version in sorted(versions.items())
            if version and name.startswith(f"{table}/")
        ]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
