"""Graph and approximate jobs against brute-force answers computed here."""

import math
import os
import re

import pytest

from pyspark.sql import functions as F

from fleetlake.operators import approx
from fleetlake.plans import network
from fleetlake.plans.silver import cleansed
from fleetlake.sources.extracts import read_extract


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def _entities_brute_force(rows):
    ids = {r["customer_id"] for r in rows if r["customer_id"] is not None}
    by_name = {}
    for r in rows:
        if r["customer_id"] is None or r["customer_name"] is None:
            continue
        n = re.sub(" +", " ", r["customer_name"].strip(" ")).lower()
        if n:
            by_name.setdefault(n, []).append(r["customer_id"])
    find = _union_find((ids_[0], i) for ids_ in by_name.values() for i in ids_)
    comp = {i: find(i) for i in ids}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {i: (c, sizes[c]) for i, c in comp.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_entity_resolution_matches_union_find(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = read_extract(spark, folder, "customers").collect()
    got = {r["customer_id"]: (r["entity_id"], r["entity_size"])
           for r in network.customer_entity_resolution(spark, folder).collect()}
    assert got == _entities_brute_force(rows)
    assert any(size > 1 for _, size in got.values())


def test_quantiles_within_rank_error(spark, data_dir):
    got = {r["facility_id"]: r for r in network.approx_detention_quantiles(spark, data_dir).collect()}
    values = {}
    for r in (cleansed(spark, data_dir, "delivery_events")
              .where("facility_id is not null and detention_minutes is not null")
              .select("facility_id", "detention_minutes").collect()):
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for fac, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[fac]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[fac][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (fac, col)


def test_distinct_drivers_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    est = network.approx_distinct_drivers_by_state(spark, folder)
    fuel = cleansed(spark, folder, "fuel_purchases")
    exact = (fuel.groupBy("location_state", F.trunc(F.col("purchase_date").cast("date"), "month").alias("month"))
             .agg(F.count_distinct("driver_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    j = est.join(exact, ["location_state", "month"], "full").collect()
    assert j and all(r["purchases"] == r["n"] for r in j)
    assert all(abs(r["drivers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in j)


def test_busiest_facilities_bounds(spark, data_dir):
    events = cleansed(spark, data_dir, "delivery_events").where("facility_id is not null")
    n = events.count()
    exact = {r[0]: r[1] for r in events.groupBy("facility_id").count().collect()}
    got = {r["facility_id"]: r["events_estimate"] for r in approx.busiest_facilities(events).collect()}
    assert {f for f, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[f] >= 0.009 * n and abs(exact[f] - c) <= 0.001 * n for f, c in got.items())
