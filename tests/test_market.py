"""Competitor prices as known on the day of a sale, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pricewise.operators.market import market_as_of

DAILY = "product_id string, date date, units_sold long, price double, promotion_status string"
SEEN = "intel_id long, product_id string, competitor_price double, timestamp timestamp_ntz"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def expected(daily, seen) -> list[tuple]:
    out = []
    for product, date, units, price, _ in daily:
        known = [s for s in seen if s[1] == product and s[3] and s[3].date() <= date and s[2] and s[2] > 0]
        best = max(known, key=lambda s: (s[3], s[0]), default=None)
        found = (best[0], best[2], best[3], (date - best[3].date()).days, price - best[2]) if best else (None,) * 5
        out.append((product, date, units, price, *found))
    return sorted(out, key=str)


def test_equals_a_search_over_all_observations(spark):
    rng = random.Random(8)
    daily = [(p, day(d), rng.randint(1, 9), rng.randint(5, 40) / 2, "no") for p in "abcd" for d in range(60) if rng.random() < 0.6]
    seen = []
    for i in range(300):
        at = dt.datetime.combine(day(rng.randint(-9, 70)), dt.time(rng.choice([0, 5, 23]), rng.choice([0, 59])))
        seen.append((rng.randrange(10**12) * 1000 + i, rng.choice(["a", "b", "c", "A", "x"]),
                     rng.choice([None, 0.0, -1.0, 3.5, 7.25, 99.0]), rng.choice([None, at, at, at])))
    # The same moment under two ids, and one at the last moment of a sales day.
    seen += [(7, "a", 1.5, dt.datetime(2024, 1, 20)), (8, "a", 2.5, dt.datetime(2024, 1, 20))]
    seen += [(9, "b", 4.5, dt.datetime(2024, 2, 1, 23, 59, 59, 999999))]

    def result(observations):
        found = market_as_of(spark.createDataFrame(daily, DAILY).repartition(4), spark.createDataFrame(observations, SEEN).repartition(3))
        return sorted(map(tuple, found.collect()), key=str)

    assert result(seen) == expected(daily, seen)
    later = [(i, "a", 1.0, dt.datetime(2024, 2, 5)) for i in range(5)]
    before = [r for r in result(seen) if r[1] < dt.date(2024, 2, 5)]
    assert before == [r for r in result(seen + later) if r[1] < dt.date(2024, 2, 5)]


def test_without_observations_or_sales(spark):
    one = spark.createDataFrame([("a", day(0), 1, 2.0, "no")], DAILY)
    none = spark.createDataFrame([], SEEN)
    assert [tuple(r) for r in market_as_of(one, none).collect()] == [("a", day(0), 1, 2.0, None, None, None, None, None)]
    assert market_as_of(one.limit(0), none).collect() == []
