"""The capacity estimate against a brute-force reading of its rules on whole fleets.

The brute force rescans the previous 2, 15 and 60 outputs at every step, exactly as the rules are
stated, instead of carrying state; pairing and ordering are done in pandas.
"""

import os

import pandas as pd
import pytest

from billwise import jobs
from billwise.config import CONSUMED_READ, CONSUMED_WRITE


def need(x, u):
    return (x / u) * 100


def decreased(caps, lo, hi):
    """Whether caps fell between neighbours at some step j in [lo, hi]."""
    return any(caps[j] < caps[j - 1] for j in range(max(lo, 1), hi + 1))


def brute_force(read, write, u=70.0, floor=1.0):
    """read, write: lists of (timestamp, unit) sorted by time.  Returns (read_caps, write_caps)."""
    n = min(len(read), len(write))
    rr = [unit / 60 for _, unit in read[:n]]
    wr = [unit / 60 for _, unit in write[:n]]
    rc, wc = [0.0] * n, [0.0] * n
    rc[0], wc[0] = max(need(rr[0], u), floor), max(need(wr[0], u), floor)
    budget, turn = 0, "write"
    for i in range(1, n):
        ts = read[i][0]
        if (ts.hour, ts.minute, ts.second) == (0, 0, 0):
            budget = 0
        if i <= 2:
            rc[i], wc[i] = rc[0], wc[0]
            continue
        caps = []
        for rates, out in ((rr, rc), (wr, wc)):
            lo2, hi2 = min(rates[i - 2:i]), max(rates[i - 2:i])
            caps.append(need(hi2, u) if need(lo2, u) >= out[i - 1] else out[i - 1])
        r, w = caps
        if i >= 15:
            low_r = max(min(need(max(rr[i - 15:i]), u), r), floor)
            low_w = max(min(need(max(wr[i - 15:i]), u), w), floor)
            if budget < 4:
                if not decreased(rc, i - 14, i - 1):
                    r = low_r
                    budget += rc[i - 1] > r
                if not decreased(wc, i - 14, i - 1):
                    w = low_w
                    budget += wc[i - 1] > w
            elif not decreased(rc, i - 59, i - 1) and not decreased(wc, i - 59, i - 1):
                if rc[i - 1] > low_r and wc[i - 1] > low_w:
                    if turn == "write":
                        w, turn = low_w, "read"
                    else:
                        r, turn = low_r, "write"
                else:
                    r, w = low_r, low_w
        rc[i], wc[i] = r, w
    return rc, wc


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_estimate_matches_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    metrics = jobs.prepare_metrics(spark, folder).toPandas()
    estimates = jobs.estimate_capacity(spark, folder).toPandas()
    consumed = metrics[metrics.metric_name.isin([CONSUMED_READ, CONSUMED_WRITE])]
    expected = []
    for (account, region, name), g in consumed.groupby(["account_id", "region", "name"]):
        series = {m: list(zip(s.timestamp, s.unit)) for m, s in g.sort_values("timestamp").groupby("metric_name")}
        if len(series) < 2:
            continue
        read, write = series[CONSUMED_READ], series[CONSUMED_WRITE]
        rc, wc = brute_force(read, write)
        n = len(rc)
        for metric, side, caps in ((CONSUMED_READ, read, rc), (CONSUMED_WRITE, write, wc)):
            for (ts, unit), cap in zip(side[:n], caps):
                expected.append((account, region, name, metric, pd.Timestamp(ts), cap))
    got = [(r.account_id, r.region, r.name, r.metric_name, pd.Timestamp(r.timestamp), r.estunit)
           for r in estimates.itertuples()]
    assert len(got) == len(expected)
    key = lambda t: t[:5]
    exp = {key(t): t[5] for t in expected}
    mismatches = [(k, v, exp.get(k)) for k, v in ((key(t), t[5]) for t in got)
                  if exp.get(k) is None or abs(v - exp[k]) > 1e-9 * max(1.0, abs(v))]
    assert not mismatches[:5]
