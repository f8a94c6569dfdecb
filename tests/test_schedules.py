"""Schedules, change points, price periods and collection gaps against brute force and hand-worked cases."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from billwise.config import CAPACITY_METRICS, AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, InvalidConfig, Price, price_list
from billwise.operators.costs import costs_by_price_period
from billwise.operators.schedules import mode_schedule, scheduled_minimums, traffic_change_points
from billwise.operators.searches import cheapest_modes, cheapest_steps, level_shifts
from frames import UTC, metric_rows, metrics_frame

CONFIG = AdvisorConfig()
FIRST = CONFIG.window_start


def test_modes_equal_every_schedule():
    rnd = random.Random(1)
    for _ in range(300):
        costs = [(rnd.randrange(4), rnd.randrange(4)) for _ in range(rnd.randrange(1, 8))]
        most = rnd.randrange(4)

        def order(modes):
            return sum(c[m] for c, m in zip(costs, modes)), sum(a != b for a, b in zip(modes, modes[1:])), modes

        allowed = [m for m in itertools.product((0, 1), repeat=len(costs)) if order(m)[1] <= most]
        assert tuple(cheapest_modes(costs, most)) == min(allowed, key=order)
    assert cheapest_modes([], 2) == []


def test_rounding_is_no_reason_to_switch():
    assert cheapest_modes([(0.3, 0.3), (0.1 + 0.2, 0.3), (0.3, 0.1 + 0.2)], 2) == [0, 0, 0]


def test_steps_equal_every_cut():
    rnd = random.Random(2)
    for _ in range(300):
        needs, most = [rnd.randrange(1, 6) for _ in range(rnd.randrange(1, 9))], rnd.randrange(1, 5)
        options = []
        for k in range(most):
            for inner in itertools.combinations(range(1, len(needs)), k):
                edges = [0, *inner, len(needs)]
                steps = [(a, b, max(needs[a:b])) for a, b in zip(edges, edges[1:])]
                options.append((sum((b - a) * h for a, b, h in steps), k, [s[0] for s in steps], steps))
        assert cheapest_steps(needs, most) == min(options)[3]


def brute_force_shifts(units, penalty, season):
    n = len(units)
    usual = np.tile(units.reshape(-1, season).mean(axis=0), n // season)
    x = np.array([u / m if m else 1.0 for u, m in zip(units, usual)])
    price = penalty * np.mean((x[season:] - x[:-season]) ** 2)
    options = []
    for k in range(n // season):
        for inner in itertools.combinations(range(season, n - season + 1), k):
            parts = np.split(x, inner)
            if min(map(len, parts)) >= season:
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, k, inner))
    lowest = min(options)[0]
    return min((k, inner) for score, k, inner in options if score <= lowest + 1e-9)[1]


def test_shifts_equal_every_cut():
    rnd = np.random.default_rng(3)
    found = 0
    for i in range(120):
        units = rnd.integers(0, 4, 20).astype(float) * np.repeat([1, rnd.integers(1, 30), 5], [7, 6, 7])
        got = level_shifts(units, penalty=rnd.choice([0.5, 2.0]), season=4) if i % 2 else level_shifts(units, 1.0, 4)
        if i % 2 == 0:
            assert tuple(at for at, *_ in got) == brute_force_shifts(units, 1.0, 4)
            found += len(got)
    assert found > 10


def test_shifts_of_planted_levels():
    day = 10 + np.arange(24.0)
    flat = np.tile(day, 14)
    assert level_shifts(flat) == [] and level_shifts(np.zeros(336)) == [] and level_shifts(day) == []
    noise = np.random.default_rng(4).normal(1, 0.05, 336)
    moved = flat * noise * np.repeat([1, 3], [100, 236])
    (at, before, after), = level_shifts(moved)
    assert at == 100 and before == pytest.approx(moved[:100].mean()) and after == pytest.approx(moved[100:].mean())
    assert [x[0] for x in level_shifts(moved * 1e6)] == [100] and level_shifts(flat * noise) == []


def test_mode_schedule(spark):
    rows = [("a", "r", "t", FIRST + timedelta(days=d, hours=h), od, est) for d, od, est in [(0, 1.0, 5.0), (2, 9.0, 1.0), (3, 9.0, 1.0)] for h in (0, 7)]
    hourly = spark.createDataFrame(rows, "account_id string, region string, base_table_name string, timestamp timestamp, ondemand_cost double, est_provisioned_cost double")
    got = sorted(tuple(r)[3:] for r in mode_schedule(hourly).collect())
    assert [(d.day, p, o, m) for d, p, o, m in got] == [(1, 10, 2, "Ondemand"), (3, 2, 18, "Provisioned"), (4, 2, 18, "Provisioned")]
    assert {r.mode for r in mode_schedule(hourly, 0).collect()} == {"Provisioned"}


def test_scheduled_minimums(spark):
    busy = metric_rows("t", CONSUMED_READ, [2520.0, 2520.5, 10.0], FIRST + timedelta(hours=8), step=timedelta(hours=1))
    again = metric_rows("t", CONSUMED_READ, [9 * 2520.0], FIRST + timedelta(days=3, hours=8))
    got = sorted(tuple(r)[4:] for r in scheduled_minimums(metrics_frame(spark, busy + again)).collect())
    assert got == [(0, 8, 1), (8, 9, 9), (9, 10, 2), (10, 24, 1)]
    got = sorted(tuple(r)[4:] for r in scheduled_minimums(metrics_frame(spark, busy + again), most_steps=3).collect())
    assert got == [(0, 8, 1), (8, 9, 9), (9, 24, 2)] or got == [(0, 8, 1), (8, 10, 9), (10, 24, 1)]
    assert sum((b - a) * c for a, b, c in got) == 8 + 18 + 14


def test_traffic_change_points(spark):
    rnd = random.Random(6)
    units = [(3 if h >= 200 else 1) * (100 + rnd.randrange(10)) for h in range(336)]
    rows = metric_rows("t", CONSUMED_READ, units, FIRST, step=timedelta(hours=1)) + metric_rows("t", CONSUMED_WRITE, [7] * 336, FIRST, step=timedelta(hours=1))
    got = traffic_change_points(metrics_frame(spark, rows), CONFIG).collect()
    assert [(r.metric_name, r.changed_at.replace(tzinfo=None)) for r in got] == [(CONSUMED_READ, datetime(2026, 11, 9, 8))]


def test_price_change_splits_cost(spark):
    at = datetime(2026, 11, 3, 1, 30, tzinfo=UTC)
    rows = metric_rows("t", CONSUMED_READ, [1, 2, 4, 8], at - timedelta(minutes=2)) + metric_rows("t", CONSUMED_WRITE, [5], at)
    metrics = metrics_frame(spark, rows)
    base = [Price(m, datetime(2026, 1, 1), 1.0) for m in CAPACITY_METRICS]
    change = [Price(CONSUMED_READ, at, 10.0), Price(CONSUMED_READ, datetime(2025, 1, 1), 99.0), Price(CONSUMED_READ, at + timedelta(days=30), 99.0)]
    got = sorted((r.metric_name, r.price, r.units, r.cost) for r in costs_by_price_period(metrics, change + base, CONFIG).collect())
    assert got == [(CONSUMED_READ, 1, 3, 3), (CONSUMED_READ, 10, 12, 120), (CONSUMED_WRITE, 1, 5, 5)]


def test_price_lists_are_checked(spark):
    good = price_list(CONFIG, FIRST)
    for bad in (good + good[:1], good[1:], price_list(CONFIG, FIRST + timedelta(seconds=1)), good + [Price(CONSUMED_READ, datetime(2026, 11, 3), float("nan"))]):
        with pytest.raises(InvalidConfig):
            costs_by_price_period(None, bad, CONFIG)
