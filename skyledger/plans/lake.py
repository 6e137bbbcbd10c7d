"""A folder of layer tables that jobs read and rewrite partition by partition.

Writes use Spark's dynamic partition overwrite: files are staged and each
partition is swapped in whole, so a reader never sees half a partition.  A
job that touches several partitions first records what it selected (its
*intent*) in ``_runs/``; if it stops part-way, the next run of that job
finishes the recorded selection before selecting anything new, and because a
partition's new content is always "its other rows plus the selection's rows",
redoing a partition that was already swapped in gives the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources.tables import read_table, table_path


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading ---------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def rows_of(self, name: str, keep: DataFrame, on) -> DataFrame:
        """Rows of table ``name`` matching ``keep`` on ``on``, in the table's column order."""
        cols = schemas.column_names(schemas.TABLES[name])
        if on in schemas.PARTITIONS[name]:
            return self.rows_of_days(name, on, keep)
        return self.read(name).join(keep, on, "left_semi").select(*cols)

    def rows_of_days(self, name: str, column: str, days: DataFrame) -> DataFrame:
        """Rows of table ``name`` whose partition ``column`` is among ``days``; reads only their files.

        The list of days is bounded by the calendar, so it is brought to the driver and becomes a
        partition filter.
        """
        listed = [r[0] for r in days.select(column).distinct().collect() if r[0] is not None]
        return self.read(name).where(F.col(column).isin(listed) if listed else F.lit(False))

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    # -- seeding ---------------------------------------------------------
    @classmethod
    def seed(cls, spark: SparkSession, source_root: str, root: str, tables=None) -> "Lake":
        """Import tables from any folder into a new lake, laid out with this lake's partitioning."""
        lake = cls(spark, root)
        for name in tables or schemas.SOURCE_TABLES:
            parts = schemas.PARTITIONS[name]
            df = _for_write(read_table(spark, source_root, name), parts)
            writer = df.write.mode("overwrite")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(lake.path(name))
        return lake

    # -- writing ---------------------------------------------------------
    def append(self, name: str, rows: DataFrame) -> None:
        parts = schemas.PARTITIONS[name]
        writer = _for_write(rows.select(*schemas.column_names(schemas.TABLES[name])), parts).write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, rows: DataFrame, partitions: DataFrame | None = None) -> None:
        """Make the partitions in ``partitions`` (default: those of ``rows``) hold exactly ``rows``.

        ``rows`` must already be independent of this table's files (callers
        checkpoint when they read the table they rewrite).  Partitions listed
        but given no rows are emptied with a static partition overwrite.
        """
        parts = schemas.PARTITIONS[name]
        cols = schemas.column_names(schemas.TABLES[name])
        _for_write(rows.select(*cols), parts).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*parts).parquet(self.path(name))
        if partitions is None:
            return
        written = rows.select(*[F.col(p).alias(f"_w_{p}") for p in parts]).distinct()
        listed = partitions.select(*parts).distinct()
        cond = None
        for p in parts:
            c = F.col(p).eqNullSafe(F.col(f"_w_{p}"))
            cond = c if cond is None else cond & c
        # The emptied partitions: listed ones given no row.  Bounded by the
        # listed partitions (days), so they are brought to the driver.
        empties = listed.join(written, cond, "left_anti").collect()
        for row in empties:
            self._empty_partition(name, {p: row[p] for p in parts})

    def partitions_of(self, name: str) -> DataFrame:
        """Distinct partition values held by table ``name``."""
        return self.read(name).select(*schemas.PARTITIONS[name]).distinct()

    def _empty_partition(self, name: str, spec: dict) -> None:
        parts = schemas.PARTITIONS[name]
        schema = schemas.TABLES[name]
        data_cols = [f for f in schema.fields if f.name not in parts]
        table = f"lake_{name}_{uuid.uuid4().hex[:12]}"
        view = f"{table}_empty"
        col_defs = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in parts)
        part_defs = ", ".join(f"`{p}` {schema[p].dataType.simpleString()}" for p in parts)
        self.spark.createDataFrame([], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)) \
            .createOrReplaceTempView(view)
        spec_sql = ", ".join(
            f"`{p}` = " + ("NULL" if v is None else f"DATE'{v.isoformat()}'") for p, v in spec.items()
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({col_defs}, {part_defs}) USING parquet PARTITIONED BY ({', '.join(parts)}) "
            f"LOCATION '{self.path(name)}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec_sql}) SELECT * FROM {view}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.dropTempView(view)

    # -- intents ---------------------------------------------------------
    def _run_dir(self, job: str, label: str) -> str:
        return f"{self.root}/_runs/{job}/{label}"

    def record_intent(self, job: str, label: str, selection: DataFrame) -> DataFrame:
        """Persist what a job run selected; returns the persisted selection, read back."""
        path = f"{self._run_dir(job, label)}/intent.parquet"
        selection.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def staged(self, job: str, label: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """What a run writes, computed once: a restarted run finds the rows of its first attempt."""
        path = f"{self._run_dir(job, label)}/rows.parquet"
        fs, marker = self._fs(f"{path}/_SUCCESS")
        if not fs.exists(marker):
            rows().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def mark_done(self, job: str, label: str) -> None:
        """Create the run's empty done marker (one file, no Spark job)."""
        fs, jpath = self._fs(f"{self._run_dir(job, label)}/_DONE")
        fs.create(jpath, True).close()

    def open_intents(self, job: str) -> list[str]:
        """Labels of runs of ``job`` that recorded an intent but never finished."""
        base = f"{self.root}/_runs/{job}"
        fs, jpath = self._fs(base)
        if not fs.exists(jpath):
            return []
        labels = []
        for status in fs.listStatus(jpath):
            label = status.getPath().getName()
            run = status.getPath()
            # An intent that stopped half-written selected nothing yet.
            has_intent = fs.exists(run.suffix("/intent.parquet/_SUCCESS"))
            done = fs.exists(run.suffix("/_DONE"))
            if has_intent and not done:
                labels.append(label)
        return sorted(labels)

    def intent(self, job: str, label: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._run_dir(job, label)}/intent.parquet")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _for_write(df: DataFrame, parts: list[str]) -> DataFrame:
    """Ask adaptive execution to rebalance rows by partition value before a partitioned write.

    Each table partition then gets a few evenly sized files instead of one small
    file per task, and a partition holding a hot station is split across tasks.
    """
    return df.hint("rebalance", *parts) if parts else df


def stable(df: DataFrame) -> DataFrame:
    """Cut lineage through the shared checkpoint folder before rewriting a table the plan reads."""
    from skyledger.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

