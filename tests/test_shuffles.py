"""What the loads shuffle: each row once per key, with the columns that are needed."""

import datetime as dt

from yardstar.plans import facts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rentals_leave_out_what_no_fact_uses(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/locacoes.parquet")
    assert "protecoes_extras" in staged.columns
    assert "protecoes_extras" not in plan_of(facts.rentals_current(staged))
