"""Optimal cuts and choices for one table or series, in plain Python and NumPy.

This module runs inside Spark's Python workers.  It imports nothing from the rest of the package,
so it is shipped to the workers by value together with the functions that call it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

import numpy as np

_ROUNDING = 1e-9


def cheapest_modes(costs: Sequence[tuple[float, float]], most_changes: int) -> list[int]:
    """Which of two options to take on each day, changing at most ``most_changes`` times.

    A shortest path over (day, option, changes left).  Among totals that are equal but for rounding, the
    fewest changes win, then option 0 on the first day that differs.
    """
    days, levels = len(costs), range(most_changes + 1)
    rest = [[[inf] * (most_changes + 1) for _ in range(2)] for _ in range(days)]  # with exactly so many changes to come
    for day in reversed(range(days)):
        for option in range(2):
            for left in levels:
                if day == days - 1:
                    after = inf if left else 0.0
                else:
                    after = min(rest[day + 1][option][left], rest[day + 1][1 - option][left - 1] if left else inf)
                rest[day][option][left] = costs[day][option] + after
    if not days:
        return []
    totals = [min(rest[0][0][left], rest[0][1][left]) for left in levels]
    limit = min(totals) * (1 + _ROUNDING)
    left = next(k for k in levels if totals[k] <= limit)
    chosen, paid = [], 0.0
    for day in range(days):
        after = [left - (bool(chosen) and option != chosen[-1]) for option in range(2)]
        totals = [paid + rest[day][option][after[option]] if after[option] >= 0 else inf for option in range(2)]
        option = 0 if totals[0] <= max(limit, totals[1]) else 1
        left = after[option]
        paid += costs[day][option]
        chosen.append(option)
    return chosen


def cheapest_steps(needs: Sequence[int], most_steps: int) -> list[tuple[int, int, int]]:
    """Cuts a row of needs into at most ``most_steps`` steps, each as high as its highest need.

    Returns ``(start, end, height)`` of the steps with the smallest total; ties go to fewer steps, then to
    earlier starts.
    """
    n = len(needs)
    highest = [[0] * (n + 1) for _ in range(n)]
    for start in range(n):
        top = 0
        for end in range(start + 1, n + 1):
            top = max(top, needs[end - 1])
            highest[start][end] = top
    rest = [[0 if at == n else inf for at in range(n + 1)]]  # rest[k][at]: the least total from ``at`` on in k steps
    for _ in range(min(most_steps, n)):
        before = rest[-1]
        rest.append([min(((end - at) * highest[at][end] + before[end] for end in range(at + 1, n + 1)), default=inf) for at in range(n)] + [inf])
    steps = min(range(len(rest)), key=lambda k: rest[k][0])
    found, at = [], 0
    for k in range(steps, 0, -1):
        end = next(e for e in range(at + 1, n + 1) if (e - at) * highest[at][e] + rest[k - 1][e] == rest[k][at])
        found.append((at, end, highest[at][end]))
        at = end
    return found


def level_shifts(units: np.ndarray, penalty: float = 30.0, season: int = 24) -> list[tuple[int, float, float]]:
    """Where a series moves to a new lasting level: ``(first position after, mean before, mean after)``.

    Every value is first divided by the mean of its place in the season.  Then the series is cut into
    segments of at least one season, such that the squared distances from the segments' means, plus a
    price for each cut, are least.  The price is ``penalty`` times the mean squared change from one season
    to the next, so that noise alone pays for no cut.  Ties go to fewer, then to earlier cuts.
    """
    n = len(units)
    if n < 2 * season:
        return []
    usual = np.tile(units.reshape(-1, season).mean(axis=0), n // season)
    x = np.divide(units, usual, out=np.ones(n), where=usual != 0) - 1
    price = penalty * float(np.mean((x[season:] - x[:-season]) ** 2))
    total, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    at = np.arange(n + 1)
    length = at[None, :] - at[:, None]
    within = np.full((n + 1, n + 1), inf)  # of a segment from row to column
    long = length >= season
    within[long] = np.maximum((squares[None, :] - squares[:, None])[long] - (total[None, :] - total[:, None])[long] ** 2 / length[long], 0)
    rest = [within[:, n]]  # rest[k][at]: the least distance from ``at`` on with k cuts
    lowest = rest[0][0]
    while len(rest) < n // season and len(rest) * price <= lowest:
        rest.append((within + rest[-1][None, :]).min(axis=1))
        lowest = min(lowest, rest[-1][0] + (len(rest) - 1) * price)
    cuts = next(k for k, r in enumerate(rest) if r[0] + k * price <= lowest + _ROUNDING)
    found, start, limit = [], 0, lowest + _ROUNDING - cuts * price
    for k in range(cuts, 0, -1):
        options = within[start] + rest[k - 1]
        good = np.flatnonzero(options <= limit)
        cut = int(good[0]) if len(good) else int(np.argmin(options))
        limit -= within[start, cut]
        found.append(cut)
        start = cut
    means = [float(np.mean(part)) for part in np.split(units, found)]
    return list(zip(found, means, means[1:]))
