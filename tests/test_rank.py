"""The skew-safe rank against a plain window rank, including ties, zeros, negatives and a hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from billwise.operators.fleet import rank_desc, savings_rank_within_account


def test_rank_matches_window_rank(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 11}"
        value = rnd.choice([0.0, 0.0, -0.0, 1.5, -2.25, 1e-12, -1e9, 3.0]) if i % 5 == 0 else rnd.uniform(-50, 50)
        rows.append((group, "r", i, value))
    df = spark.createDataFrame(rows, "account_id string, region string, id int, saving double")
    got = {r.id: r.rank for r in rank_desc(df, ["account_id", "region"], "saving").collect()}
    want = {r.id: r.rank for r in df.withColumn(
        "rank", F.rank().over(Window.partitionBy("account_id", "region").orderBy(F.col("saving").desc()))).collect()}
    assert got == want


def test_savings_rank_keeps_every_row_of_a_hot_account(spark):
    rows = [("hot", "r", f"t{i}", "m", 1.0 + (i % 7 == 0) * i / 3, 1.0) for i in range(4000)] + [("cold", "r", "t", "m", 1.0, 3.0), ("cold", "r", "u", "m", None, 3.0)]
    summary = spark.createDataFrame(rows, "account_id string, region string, index_name string, metric_name string, current_cost double, recommended_cost double")
    got = savings_rank_within_account(summary)
    joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("saving" in line for line in joins)
    table = got.toPandas()
    assert len(table) == 4001
    zeros = table[table.saving == 0]
    assert len(zeros) == 4000 - 571 and set(zeros["rank"]) == {572}
    assert table[table.account_id == "cold"].share.isna().all() and abs(table[table.account_id == "hot"].share.sum() - 1) < 1e-9
