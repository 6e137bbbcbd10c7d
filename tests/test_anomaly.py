"""The anomaly model against a pandas restatement, and its scores on a held-out month."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyledger.operators.hourly import fit_anomaly_model, score_readings, temperature_anomaly_model
from skyledger.sources.tables import read_table


def test_model_matches_pandas(spark, sf01):
    cleaned = read_table(spark, sf01, "weather_cleaned")
    locations = read_table(spark, sf01, "locations")
    got = temperature_anomaly_model(cleaned, locations).toPandas()
    rows = cleaned.where(F.col("city").isNotNull() & F.col("date").isNotNull()
                         & F.col("temperature_2m").isNotNull()).select("city", "date", "temperature_2m").toPandas()
    rows = rows[~np.isnan(rows["temperature_2m"])]
    rows["hour"] = (rows["date"] + pd.Timedelta(hours=8)).dt.hour
    plausible = rows[rows["temperature_2m"].between(-50, 60)]
    stats = plausible.groupby(["city", "hour"])["temperature_2m"].agg(["mean", "std", "count"]).reset_index()
    assert len(got) == len(rows)
    merged = got.merge(stats, on=["city", "hour"])
    assert np.allclose(merged["expected"], merged["mean"])
    assert (merged["samples"] == merged["count"]).all()
    usable = (merged["count"] >= 10) & (merged["std"] > 0)
    z = (merged["temperature"] - merged["mean"]) / merged["std"]
    assert np.allclose(merged.loc[usable, "z_score"], z[usable])
    assert merged.loc[~usable, "z_score"].isna().all()
    assert (merged["is_anomaly"] == (usable & (z.abs() > 3))).all()


def test_held_out_month_is_mostly_ordinary(spark, sf01):
    cleaned = read_table(spark, sf01, "weather_cleaned")
    locations = read_table(spark, sf01, "locations")
    train = cleaned.where(F.col("day") < "2026-04-01")
    test = cleaned.where(F.col("day") >= "2026-04-01")
    model = fit_anomaly_model(train)
    scored = score_readings(test, model, locations)
    n = scored.count()
    assert n == test.where(F.col("city").isNotNull() & F.col("date").isNotNull()
                           & F.col("temperature_2m").isNotNull()).count()
    flagged = scored.where("is_anomaly").count() / max(1, n)
    assert scored.where(F.col("z_score").isNotNull()).count() > 0.9 * n
    assert flagged < 0.05
    assert not math.isnan(flagged)
