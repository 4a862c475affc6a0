"""Closed-form schedule against a round-by-round simulation; distributed ordinals."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.operators import planning as pl
from stocktake.operators.ordinal import with_ordinal
from stocktake.plans import tasks as tk
from stocktake.sources.tables import WarehouseTables


def simulate(rows, cycles, n_bins):
    """Repeat the plan, marking each selection as done, until nothing is due."""
    state = {r["bin"]: [r["tier"] == 1, False, r["last_movement_date"]] for r in rows}
    schedule, rnd = {}, 0
    while True:
        due = []
        for b, (c1, c2, d) in state.items():
            if not c1:
                due.append((0, d is None, d or date.min, b))
            elif cycles == 2 and not c2:
                due.append((1, d is None, d or date.min, b))
        if not due:
            return schedule
        rnd += 1
        for tier, _, _, b in sorted(due)[:n_bins]:
            state[b][tier] = True
            schedule[(b, tier + 1)] = rnd


def random_eligible(spark, n, seed):
    rng = random.Random(seed)
    rows = [(f"B{i:04d}", rng.choice([0, 0, 1]),
             None if rng.random() < 0.1 else date(2025, 1, 1) + timedelta(days=rng.randrange(30)))
            for i in range(n)]
    return spark.createDataFrame(rows, "bin string, tier int, last_movement_date date")


@pytest.mark.parametrize("n,n_bins,cycles", [(57, 10, 2), (57, 10, 1), (40, 8, 2), (30, 100, 2), (25, 7, 2)])
def test_schedule_equals_simulation(spark, n, n_bins, cycles):
    eligible = random_eligible(spark, n, n * n_bins)
    if cycles == 1:
        eligible = eligible.where("tier = 0")
    got = {(r["bin"], r["cycle"]): r["round"] for r in tk.campaign_schedule(eligible, cycles, n_bins).collect()}
    assert got == simulate(eligible.collect(), cycles, n_bins)


def test_schedule_on_tables_equals_simulation(spark, sf001):
    t = WarehouseTables(spark, sf001)
    eligible = tk.group_eligible(jobs._report(t), t.audit_groups, "東配")
    rows = eligible.select("bin", "tier", "last_movement_date").collect()
    got = {(r["bin"], r["cycle"]): r["round"] for r in tk.campaign_schedule(eligible, 2, 100).collect()}
    assert got == simulate(rows, 2, 100)


def test_ordinal_equals_row_number_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randrange(50)}", rng.randrange(1000), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.asc("v"), F.asc("id")]
    got = with_ordinal(df, order, "n", group=["g"], partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", F.col("n").cast("long")).collect())
    flat = with_ordinal(df, order, "n", partitions=5)
    assert sorted(r["n"] for r in flat.collect()) == list(range(1, 3001))


@pytest.mark.parametrize("s,t", [(700, 13), (5, 13), (13, 13), (27, 4), (1, 1)])
def test_task_sizes(spark, s, t):
    df = spark.range(1, s + 1).select(F.col("id").alias("position"), F.col("id").cast("string").alias("bin"))
    sizes = [r["count"] for r in pl.deal_into_tasks(df, t).groupBy("task_no").count().orderBy("task_no").collect()]
    q, r = divmod(s, t)
    assert sizes == [q + 1] * r + [q] * (min(s, t) - r)


def test_shuffle_depends_only_on_seed_and_set(spark):
    df = spark.createDataFrame([(f"B{i}",) for i in range(50)], "bin string")
    a = {r["bin"]: r["position"] for r in pl.shuffled_selection(df.repartition(7), 5).collect()}
    b = {r["bin"]: r["position"] for r in pl.shuffled_selection(df.coalesce(1), 5).collect()}
    c = {r["bin"]: r["position"] for r in pl.shuffled_selection(df, 6).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 51)) and a != c
