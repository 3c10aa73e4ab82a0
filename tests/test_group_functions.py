"""Whole-column functions per group: own functions, quantiles, and groups of any size, on made-up rows."""

from datetime import datetime, timezone

import numpy as np
import pytest

from statframe.operators.group_functions import Quantiles, aggregate_groups, quartiles
from statframe.operators.keys import key_violations


class LogMean:
    """Geometric mean of the products of two columns."""

    schema = "geometric_mean double, used long"

    def start(self):
        return 0.0, 0

    def add(self, state, a, b):
        product = (a.astype(float) * b.astype(float))
        product = product[product > 0]
        return state[0] + float(np.log(product).sum()), state[1] + len(product)

    def merge(self, state, other):
        return state[0] + other[0], state[1] + other[1]

    def finish(self, state):
        return (float(np.exp(state[0] / state[1])) if state[1] else None), state[1]


def test_own_function_over_groups_of_any_size(spark):
    draw = np.random.default_rng(2)
    big = 2**60 + 1  # would be rounded as a floating-point key
    rows = [(None if i % 3 else big + i % 4, i % 2 == 0, float(draw.uniform(1, 9)), int(draw.integers(1, 5))) for i in range(3000)]
    rows += [(7, None, None, 3), (7, None, -1.0, 3)]
    got = aggregate_groups(spark.createDataFrame(rows, "k long, even boolean, a double, b int").repartition(7), LogMean(), ["a", "b"], ["k", "even"]).collect()
    wanted = {}
    for k, even, a, b in rows:
        wanted.setdefault((k, even), []).extend([a * b] if a and a > 0 else [])
    assert len(got) == len(wanted)
    for row in got:
        products = wanted[row["k"], row["even"]]
        assert row["used"] == len(products)
        assert row["geometric_mean"] == (pytest.approx(float(np.exp(np.log(products).mean()))) if products else None)


def test_quartiles_are_exact_for_small_groups(spark):
    values = {"a": [3.0, 1.0, 2.0, 2.0], "b": [5.0], "c": [None, float("nan")], None: list(map(float, range(101)))}
    got = {r["g"]: tuple(r)[1:] for r in quartiles(spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double"), "v", ["g"]).collect()}
    assert got == {"a": (4, 1.0, 2.0, 2.0), "b": (1, 5.0, 5.0, 5.0), "c": (0, None, None, None), None: (101, 25.0, 50.0, 75.0)}
    assert quartiles(spark.createDataFrame([], "g string, v double"), "v", ["g"]).count() == 0


@pytest.mark.parametrize("order", ["sorted", "mixed", "equal"])
def test_thinned_quantiles_stay_near_their_rank(order):
    n, size, shares = 200_000, 256, [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    values = np.arange(n, dtype=float)
    if order == "mixed":
        np.random.default_rng(0).shuffle(values)
    if order == "equal":
        values //= 50_000
    function = Quantiles(list("abcdef"), shares, size)
    states = []
    for part in np.array_split(values, 37):
        state = function.start()
        for piece in np.array_split(part, 5):
            state = function.add(state, piece)
        states.append(state)
    whole = function.start()
    for state in states:
        whole = function.merge(whole, state)
    count, *found = function.finish(whole)
    assert count == n and sum(len(v) for v in whole["levels"]) < 12 * size and found == sorted(found)
    ascending = np.sort(values)
    for share, value in zip(shares, found, strict=True):
        lowest, highest = np.searchsorted(ascending, value, "left") + 1, np.searchsorted(ascending, value, "right")
        wanted = max(np.ceil(share * n), 1)
        assert max(lowest - wanted, wanted - highest, 0) <= 10 * n / size


def test_times_of_a_clock_change_are_distinct(spark):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [datetime(2023, 11, 5, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)]  # 1:30 in the morning, twice
        got = key_violations(spark.createDataFrame([(1, t) for t in times], "id int, at timestamp"), "id").first()
        assert (got["num_rows"], got["num_distinct"]) == (2, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
