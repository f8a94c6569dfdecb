"""The autoscaling recurrence for one resource, in Python, numpy and pandas.

This module runs inside Spark's Python workers.  It imports nothing from the rest of the package,
so it is shipped to the workers by value together with the grouped-map function that calls it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, nextafter

import numpy as np
import pandas as pd

MINUTE_RATE, HOUR_US, DAY_US = 60.0, 3_600_000_000, 86_400_000_000


def simulate(midnight: Sequence[bool],
             read_rate: Sequence[float], read_min2: Sequence[float], read_max2: Sequence[float],
             read_max15: Sequence[float],
             write_rate: Sequence[float], write_min2: Sequence[float], write_max2: Sequence[float],
             write_max15: Sequence[float],
             read_utilization: float, write_utilization: float,
             read_floor: float, write_floor: float) -> tuple[list[float], list[float]]:
    """Advance the autoscaling state over one resource's paired steps (sorted by step).

    State carried between steps: each direction's capacity and step of its last decrease, the
    shared count of decreases since the last midnight reset, and whose turn it is to scale in when
    both directions would fall after the fast budget is spent.
    """
    read, write = ([np.asarray(x, dtype=float) for x in side] for side in (
        (read_rate, read_min2, read_max2, read_max15), (write_rate, write_min2, write_max2, write_max15)))
    read_cap, write_cap = _capacities(midnight, read, write, read_utilization, write_utilization, read_floor, write_floor)
    return read_cap.tolist(), write_cap.tolist()


#: Steps compared at once in search of the next change.
_BLOCK = 64


def _next_change(i: int, may_fall: int, r: float, w: float, signals: np.ndarray) -> int:
    """The first step from ``i`` on at which capacities ``r`` and ``w`` may change, or the number of steps.

    A row of ``signals`` holds what would raise each capacity and, negated, the levels they would fall to.
    Before the step ``may_fall`` they can only rise.
    """
    n = len(signals)
    while i < n:
        if i < may_fall:
            end, held = min(i + _BLOCK, may_fall), np.array((r, w, inf, inf))
        else:
            end, held = i + _BLOCK, np.array((r, w, nextafter(-r, inf), nextafter(-w, inf)))
        holds = signals[i:end] < held
        at = int(holds.argmin())
        if not holds.item(at):
            return i + at // 4
        i = end
    return n


def _capacities(midnight: Sequence[bool], read: Sequence[np.ndarray], write: Sequence[np.ndarray],
                read_utilization: float, write_utilization: float, read_floor: float, write_floor: float) -> tuple[np.ndarray, np.ndarray]:
    """``simulate`` over arrays.  Capacity changes at few steps: the others are compared in blocks and passed over."""
    n = len(read[0])
    if n == 0:
        return np.zeros(0), np.zeros(0)
    read_need, read_out, read_up, read_in = ((x / float(read_utilization)) * 100 for x in read)
    write_need, write_out, write_up, write_in = ((x / float(write_utilization)) * 100 for x in write)
    r, w = max(float(read_need[0]), read_floor), max(float(write_need[0]), write_floor)
    read_at, read_to, write_at, write_to = [0], [r], [0], [w]
    budget_used, write_turn = 0, True
    read_last_dec = write_last_dec = -10**9
    may_fall = 15  # no direction may scale in before this step
    read_low, write_low = np.maximum(read_in, read_floor), np.maximum(write_in, write_floor)
    resets = np.asarray(midnight, dtype=bool)
    # An infinite signal keeps resets from being passed over.
    signals = np.stack((np.where(resets, inf, read_out), write_out, -read_low, -write_low), axis=1)
    i = 2
    while (i := _next_change(i + 1, may_fall, r, w, signals)) < n:
        low_r, low_w = float(read_low[i]), float(write_low[i])
        if resets[i]:
            budget_used = 0
        prev_r, prev_w = r, w
        if read_out[i] >= r:
            r = float(read_up[i])
        if write_out[i] >= w:
            w = float(write_up[i])
        if i >= 15:
            low_r, low_w = min(low_r, r), min(low_w, w)
            if budget_used < 4:
                if i - read_last_dec >= 15:
                    r = low_r
                    if prev_r > r:
                        budget_used += 1
                if i - write_last_dec >= 15:
                    w = low_w
                    if prev_w > w:
                        budget_used += 1
            elif i - read_last_dec >= 60 and i - write_last_dec >= 60:
                if prev_r > low_r and prev_w > low_w:
                    if write_turn:
                        w = low_w
                    else:
                        r = low_r
                    write_turn = not write_turn
                else:
                    r = low_r
                    w = low_w
        if r != prev_r:
            read_at.append(i)
            read_to.append(r)
            if r < prev_r:
                read_last_dec = i
        if w != prev_w:
            write_at.append(i)
            write_to.append(w)
            if w < prev_w:
                write_last_dec = i
        may_fall = max(15, min(read_last_dec, write_last_dec) + 15 if budget_used < 4 else max(read_last_dec, write_last_dec) + 60)
    return np.repeat(read_to, np.diff([*read_at, n])), np.repeat(write_to, np.diff([*write_at, n]))


def _demand(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rate of each step, minimum and maximum of the 2 before it, and maximum of the 15 before it."""
    rate = unit / MINUTE_RATE
    before = np.r_[np.full(15, -np.inf), rate[:-1]]
    peak = np.lib.stride_tricks.sliding_window_view(before, 15).max(1)
    last, second = before[14:], np.r_[rate[:1], before[14:-1]]
    second[1:2] = rate[:1]  # the second step has one before it
    return rate, np.minimum(last, second), np.maximum(last, second), peak


def _pairs(rows: pd.DataFrame, consumed: Sequence[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Times and units of the i-th read next to the i-th write; none if a direction has no series."""
    series = dict(zip(rows["metric_name"], zip(rows["time_us"], rows["unit"])))
    found = [series.get(m, (np.zeros(0, "int64"), np.zeros(0))) for m in consumed]
    n = min(len(time) for time, _ in found)
    return [time[:n] for time, _ in found], [unit[:n] for _, unit in found]


def simulate_resource(key: tuple, rows: pd.DataFrame, consumed: Sequence[str], setting: Sequence[float]) -> pd.DataFrame:
    """One row per consumed metric with the times, units and simulated capacity of its paired steps."""
    times, units = _pairs(rows, consumed)
    out = []
    if len(times[0]):
        caps = _capacities((times[0] % DAY_US == 0).tolist(), *map(_demand, units), *setting)
        out = [(*key, *row) for row in zip(consumed, times, units, caps)]
    return pd.DataFrame(out, columns=["account_id", "region", "name", "metric_name", "time_us", "unit", "estunit"])


def _by_hour(time: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each hour of the sorted times begins, the hour, and how many times it has."""
    hour = time - time % HOUR_US
    starts = np.flatnonzero(np.r_[True, hour[1:] != hour[:-1]]) if len(hour) else np.zeros(0, int)
    return starts, hour[starts], np.diff(np.r_[starts, len(hour)])


def _sums(unit: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``counts`` units, added one by one in time order."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts), unit, len(counts))


def hourly_capacity(key: tuple, rows: pd.DataFrame, consumed: Sequence[str], provisioned: Sequence[str], setting: Sequence[float]) -> pd.DataFrame:
    """One row per direction with its hours: consumed units, mean simulated and mean actual capacity (None: not known)."""
    times, units = _pairs(rows, consumed)
    out = []
    if len(times[0]):
        actual = dict(zip(rows["metric_name"], zip(rows["time_us"], rows["unit"])))
        caps = _capacities((times[0] % DAY_US == 0).tolist(), *map(_demand, units), *setting)
        for metric, time, unit, cap in zip(provisioned, times, units, caps):
            _, hours, steps = _by_hour(time)
            known = {}
            if metric in actual and len(actual[metric][0]):
                _, at, n = _by_hour(actual[metric][0])
                known = dict(zip(at.tolist(), (_sums(actual[metric][1], n) / n).tolist()))
            out.append((*key, metric, hours, _sums(unit, steps), _sums(cap, steps) / steps, [known.get(h) for h in hours.tolist()]))
    return pd.DataFrame(out, columns=["account_id", "region", "name", "metric_name", "hour_us", "ondemand_unit", "est_provisioned_unit", "provisioned_unit"])


SWEEP_COLUMNS = ["account_id", "region", "name", "setting", "metric_name", "hour_us", "est_mean", "units", "steps", "steps_over"]


def hourly_sweep(key: tuple, rows: pd.DataFrame, consumed: Sequence[str], settings: Sequence[Sequence[float]]) -> pd.DataFrame:
    """One row per setting and direction of one resource with its hours and their mean capacity.

    Only the hourly means feed the sweep's costs, so reducing inside the task keeps the steps there.
    ``units`` is the hour's consumed units of the paired steps, the same for every setting;
    ``steps_over`` counts those of its ``steps`` whose rate exceeds the capacity.
    """
    times, units = _pairs(rows, consumed)
    n = len(times[0])
    if not n:
        return pd.DataFrame(columns=SWEEP_COLUMNS)
    midnight = (times[0] % DAY_US == 0).tolist()
    demand, hours = [_demand(unit) for unit in units], []
    for time, unit in zip(times, units):
        starts, hour, steps = _by_hour(time)
        hours.append((starts, hour, np.add.reduceat(unit, starts), steps))
    out = []
    for number, setting in enumerate(settings):
        for m, caps in enumerate(_capacities(midnight, *demand, *setting)):
            starts, hour, used, steps = hours[m]
            over = np.add.reduceat((demand[m][0] > caps).astype("int64"), starts)
            out.append((*key, number, consumed[m], hour, np.add.reduceat(caps, starts) / steps, used, steps, over))
    return pd.DataFrame(out, columns=SWEEP_COLUMNS)
