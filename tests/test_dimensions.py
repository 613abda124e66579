"""Dimension loads: key validation, quarantine and bucketed storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cellmeter.operators.enrich import enrich_users
from cellmeter.plans.dimensions import load_dimension, register_bucketed_dimension
from cellmeter.plans.landing import Landing
from cellmeter.schemas import USERS
from tests import oracle


def test_bucketed_users_join_shuffles_only_the_events(spark, sf01, scratch_root):
    run = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    t = Landing(spark, sf01)
    load_dimension(t.users(), f"{run}/users", f"{run}/quarantine", bucketed_as=("users_by_id", 8))
    spark.sql("DROP TABLE users_by_id")
    users = register_bucketed_dimension(spark, "users_by_id", f"{run}/users", USERS, 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = enrich_users(t.device_archive(), users)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        unique = t.users().where(F.col("id").isNotNull()).groupBy("id").count().where("count = 1").select("id")
        want = enrich_users(t.device_archive(), t.users().join(unique, "id", "left_semi"))
        assert oracle.spark_rows(joined) == oracle.spark_rows(want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
