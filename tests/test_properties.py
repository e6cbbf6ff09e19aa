"""Property tests against plain-Python versions, with NULLs and repeated keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators.cleanse import keep_last_per_key
from fleetlake.operators.joins import left_join_spread

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
texts = st.one_of(st.none(), st.sampled_from(["", "x", "y", "é", "é"]))
ints = st.one_of(st.none(), st.integers(-3, 3))


def _sort_key(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(st.lists(st.tuples(keys, texts, ints), max_size=25))
def test_keep_last_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = sorted(tuple(r) for r in keep_last_per_key(df, "k").collect())
    best = {}
    for k, s, n in rows:
        if k is None:
            continue
        cand = (_sort_key(s), _sort_key(n))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, s, n))
    assert got == sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10 ** 6), keys), max_size=30, unique_by=lambda t: t[0]),
       st.lists(st.sampled_from(["a", "b", "z"]), unique=True))
def test_spread_left_join_equals_plain_left_join(spark, left_rows, right_keys):
    left = spark.createDataFrame([(f"r{i}", k) for i, k in left_rows], "id string, k string")
    right = spark.createDataFrame([(k, k.upper()) for k in right_keys], "k string, v string")
    got = sorted(map(tuple, left_join_spread(left, right, "k", "k", "id").select("id", "k", "v").collect()),
                 key=repr)
    want = sorted(map(tuple, left.join(right, "k", "left").select("id", "k", "v").collect()), key=repr)
    assert got == want


def test_null_keys_spread_over_partitions(spark):
    left = spark.range(4000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("id"),
                                    F.lit(None).cast("string").alias("k"))
    right = spark.createDataFrame([("a", "A")], "k string, v string")
    j = left_join_spread(left, right.hint("shuffle_hash"), "k", "k", "id")
    sizes = j.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 4000


events = st.lists(st.tuples(st.sampled_from(["t1", "t2"]),
                            st.one_of(st.none(), st.integers(0, 90)), st.integers(0, 50)),
                  max_size=30)
