"""Reading tables with their declared schemas.

A table lives at ``{root}/{name}.parquet``: a single Parquet file or a folder of
Parquet files, possibly partitioned Hive-style.  Any folder holding tables laid
out this way can be read, whether written by these jobs or delivered from
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema, columns in declared order.

    A table that does not exist yet reads as empty, so a first run over a fresh
    lake works without special cases.
    """
    schema = schemas.TABLES[name]
    path = table_path(root, name)
    if _missing(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schemas.column_names(schema))


def _missing(spark: SparkSession, path: str) -> bool:
    """Look the path up as Spark does: without a scheme, on the default file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(hpath)
