"""Layers kept in a relational database, read and written through Spark's JDBC source.

Reads are split into parallel range queries on a date column (one per task),
so a large table is never pulled through a single connection; the declared
schema is imposed on the result.  Writes append in batches from each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas


def read_jdbc(spark: SparkSession, url: str, name: str, table: str | None = None, properties: dict | None = None,
              split_column: str | None = None, first: dt.date | None = None, last: dt.date | None = None,
              partitions: int = 64) -> DataFrame:
    """Read layer ``name`` from ``table`` (default: the layer name) with its declared schema.

    With ``split_column`` and bounds, rows are fetched by ``partitions``
    parallel range queries on that column.
    """
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table or name})
    if split_column is not None and first is not None and last is not None:
        options.update({
            "partitionColumn": split_column,
            "lowerBound": first.isoformat(),
            "upperBound": (last + dt.timedelta(days=1)).isoformat(),
            "numPartitions": str(partitions),
        })
    df = spark.read.format("jdbc").options(**options).load()
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(rows: DataFrame, url: str, name: str, table: str | None = None, properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Append rows of layer ``name`` to ``table`` in declared column order."""
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table or name, "batchsize": str(batch_size)})
    cols = schemas.column_names(schemas.TABLES[name])
    rows.select(*cols).write.format("jdbc").options(**options).mode("append").save()
