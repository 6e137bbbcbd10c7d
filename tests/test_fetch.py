import datetime as dt

from pyspark.sql import functions as F

from skyledger import config
from skyledger.sources import payloads as P
from skyledger.sources.fetch import fetch_payloads

DAY = dt.date(2026, 3, 1)


def fake_service(request):
    """A made-up weather service for the test.

    Location 2 always fails; location 3 answers with one value short.
    """
    if request["location_id"] == 2:
        raise OSError("made-up outage")
    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    n = 23 if request["location_id"] == 3 else 24
    body = {"start_s": start, "end_s": start + 24 * 3600, "interval_s": 3600}
    for i, v in enumerate(config.VARIABLES):
        body[v] = [float(i + h) for h in range(n)]
    return body


def test_fetch_lands_payloads_and_failures_become_rejects(spark):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    locations = spark.createDataFrame(
        [(1, "Alpha", 1.0, 2.0), (2, "Beta", 3.0, 4.0), (3, "Gamma", 5.0, 6.0), (4, "Delta", None, 7.0)],
        "location_id long, name string, latitude double, longitude double",
    )
    requests = P.fetch_requests(locations, [DAY], today=dt.date(2026, 3, 10))
    assert requests.count() == 3
    assert {r["endpoint"] for r in requests.collect()} == {"archive"}
    landed = fetch_payloads(requests, fake_service, partitions=2, retries=1, backoff=0.0)
    rows = P.payload_to_rows(landed, locations)
    assert rows.count() == 24
    assert rows.select("city").distinct().collect()[0]["city"] == "Alpha"
    first = rows.orderBy("date").first()
    assert first["date"] == dt.datetime(2026, 3, 1, 0, 0)
    assert first["temperature_2m"] == 0.0 and first["cloud_cover"] == 12.0
    reasons = {r["location_id"]: r["reason"] for r in P.payload_rejects(landed, locations).collect()}
    assert reasons == {2: "undecodable", 3: "length_mismatch"}
