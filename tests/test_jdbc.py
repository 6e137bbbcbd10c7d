"""Round trip of a layer through an in-process embedded database (no server)."""

import datetime as dt
import math
import os
import uuid

from pyspark.sql import functions as F

from skyledger.sources.jdbc import read_jdbc, write_jdbc
from skyledger.sources.tables import read_table


def test_daily_layer_round_trips_through_jdbc(spark, sf01, scratch):
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex[:8]};create=true"
    daily = read_table(spark, sf01, "weather_daily")
    write_jdbc(daily, url, "weather_daily", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc(spark, url, "weather_daily", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                     split_column="day", first=dt.date(2026, 1, 1), last=dt.date(2026, 4, 30), partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == daily.schema

    def norm(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                      key=repr)

    assert norm(back.where(F.col("day").isNotNull()).collect()) == norm(daily.where(F.col("day").isNotNull()).collect())
