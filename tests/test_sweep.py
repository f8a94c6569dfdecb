"""The utilization sweep equals the full pipeline run once per setting."""

import os

import pytest

from billwise import jobs
from billwise.config import AdvisorConfig
from billwise.operators import advice, capacity, costs


@pytest.mark.parametrize("utilization, minimum", [(40, 1), (70, 5), (90, 25)])
def test_sweep_matches_single_runs(spark, data_dir, utilization, minimum):
    folder = os.path.join(data_dir, "sf0.001")
    sweep = {tuple(r[:6]): (r.est_provisioned_cost, r.ondemand_cost)
             for r in jobs.utilization_sweep(spark, folder).collect()}
    assert len(sweep) == 18 * len({k[:4] for k in sweep})
    metrics = jobs._metrics(spark, folder)
    config = AdvisorConfig().with_settings(utilization, minimum)
    totals = advice.resource_totals(costs.hourly_costs(metrics, capacity.estimate_capacity(metrics, config), config))
    for r in totals.collect():
        e, o = sweep[(r.account_id, r.region, r.index_name, r.metric_name, float(utilization), minimum)]
        assert e == pytest.approx(r.est_provisioned_cost, rel=1e-9)
        assert o == pytest.approx(r.ondemand_cost, rel=1e-9)
