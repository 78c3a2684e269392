"""Trailing windows over time buckets, against plain Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest

from lakeshop.functions.windows import DAY, HOUR, MINUTE, counted_before, ranges_around

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def times(rng: random.Random, n: int, days: int) -> list[tuple[int, dt.datetime]]:
    """Times of a few users, many of them exactly at bounds of buckets and windows."""
    return [(rng.randrange(3), START + dt.timedelta(minutes=rng.choice([10, 60, 1440]) * rng.randrange(days * 24) % (days * 1440))) for _ in range(n)]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("width", [10 * MINUTE, HOUR, DAY])
def test_facts_counted_before_each_probe(spark, width, inclusive):
    rng = random.Random(3)
    facts, probes = times(rng, 300, 4), [(u, i, t) for i, (u, t) in enumerate(times(rng, 100, 5))]
    found = counted_before(spark.createDataFrame(facts, "u int, f timestamp"), "f", spark.createDataFrame(probes, "u int, id int, t timestamp"), "t", ["u"], width, inclusive)
    w = dt.timedelta(microseconds=width)
    inside = lambda f, t: t - w < f <= t if inclusive else t - w <= f < t
    assert {r.id: r.value for r in found.collect()} == {i: sum(v == u and inside(f, t) for v, f in facts) for u, i, t in probes}


def test_ranges_around_each_probe(spark):
    rng = random.Random(4)
    ranges = [(u, t, t + dt.timedelta(days=rng.choice([1, 7, 14, 40]))) for u, t in times(rng, 200, 60)]
    probes = [(u, i, t) for i, (u, t) in enumerate(times(rng, 150, 110))]
    found = ranges_around(spark.createDataFrame(ranges, "u int, start timestamp, end timestamp"), spark.createDataFrame(probes, "u int, id int, t timestamp"), "t", ["u"], 14 * DAY)
    assert {r.id: r.value for r in found.collect()} == {i: sum(v == u and a <= t < z for v, a, z in ranges) for u, i, t in probes}
