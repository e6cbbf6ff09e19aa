"""Key ranges of about equal weight, from size-weighted samples."""

from __future__ import annotations

from collections import Counter
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 16


def uniform(*cols: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 12) + 0.5) / float(1 << 52)


def sampled_splitters(df: DataFrame, key: Column, size: Column, total: int, ranges: int,
                      samples_per_range: int = SAMPLES_PER_RANGE) -> list[int]:
    """Sorted boundaries that cut the integer ``key`` into about ``ranges`` ranges of equal size.

    Each key enters the sample as often as its share of ``total``, the size of all rows, asks for,
    rounded up or down by chance. So only about ``ranges * samples_per_range`` keys leave the tasks,
    however many there are. A key that fills half a range or more gets a range of its own. NULL keys
    and rows without size are left out.
    """
    share = F.col("size") * (ranges * samples_per_range / max(total, 1))
    sample = (df.select(key.cast("long").alias("key"), size.alias("size")).where("key is not null and size > 0")
              .groupBy("key").agg(F.sum("size").alias("size"))
              .select("key", F.floor(share + uniform(F.col("key"), seed=17)).alias("times")).where("times > 0"))
    times = Counter({r["key"]: r["times"] for r in sample.collect()})
    keys = sorted(times.elements())
    if not keys:
        return []
    bounds = {keys[len(keys) * i // ranges] for i in range(1, ranges)}
    for value, n in times.items():
        if 2 * n >= samples_per_range:
            bounds |= {value, min(value + 1, (1 << 63) - 1)}
    return sorted(bounds)


def range_index(key: Column, bounds: list[int]) -> Column:
    """How many boundaries are at or below ``key``: a two-step search; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) + 1
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]

    def array(values: list[int]) -> str:
        return f"array({', '.join(f'bigint({v!r})' if v >= 0 else f'bigint(\"{v}\")' for v in values)})"

    firsts = F.expr(array([g[0] for g in groups]))
    whole = F.expr(f"array({', '.join(map(array, groups))})")
    coarse = F.size(F.filter(firsts, lambda b: b <= key))
    fine = F.size(F.filter(F.get(whole, coarse - 1), lambda b: b <= key))
    return F.when(coarse > 0, (coarse - 1) * step + fine).otherwise(0)
