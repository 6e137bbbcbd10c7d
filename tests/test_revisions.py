"""Current observations: one row per station-hour from its newest delivery (any row when several tie)."""

import math

from pyspark.sql import functions as F

from skyledger import config
from skyledger import queries as Q
from skyledger.sources.tables import read_table


def test_current_observation_comes_from_a_newest_row(spark, odd):
    got = Q.current_observations_query(spark, odd)
    raw = read_table(spark, odd, "weather_raw").where(F.col("city").isNotNull() & F.col("date").isNotNull())
    keys = raw.groupBy("city", "date").agg(F.max("ingested_at").alias("newest"), F.count("*").alias("versions"))
    assert got.count() == keys.count()
    joined = got.join(keys, ["city", "date"])
    assert joined.where((F.col("ingested_at") != F.col("newest"))
                        | (got["versions"] != keys["versions"])).count() == 0
    # Every current reading equals some row delivered with the newest stamp (NaN read as null).
    newest_rows = raw.join(keys, ["city", "date"]).where(F.col("ingested_at") == F.col("newest"))
    cond = [got["city"] == newest_rows["city"], got["date"] == newest_rows["date"]]
    for v in config.VARIABLES:
        cond.append(got[v].eqNullSafe(F.nanvl(newest_rows[v], F.lit(None).cast("double"))))
    matched = got.join(newest_rows, cond, "left_semi")
    assert matched.count() == got.count()
