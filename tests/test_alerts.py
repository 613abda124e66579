"""Quota alerts: the same whatever the micro-batches, also across restarts."""

import datetime as dt
import json
import tempfile

import pytest

from cellmeter.plans import streams
from cellmeter.plans.landing import DEVICE_MESSAGES, Landing
from cellmeter.schemas import BROKER_RECORD, QUOTA_ALERTS, USERS
from cellmeter.sinks.batches import BatchTable
from cellmeter.sources.topics import read_landed_topic
from tests import oracle

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def alerts_after(spark, root, users, batches):
    """The alerts table after each of ``batches``, with a restart between them."""
    run = tempfile.mkdtemp(prefix="run-", dir=root)
    table = BatchTable(f"{run}/alerts", QUOTA_ALERTS, ["timestamp", "email"])
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(f"{run}/feed")
        streams.drain([streams.start_quota_alerts(read_landed_topic(spark, f"{run}/feed"), users, table, f"{run}/checkpoint",
                                                  available_now=True)])
        yield table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, data_root, folder):
    oracle.assert_same(streams.stream_quota_alerts(spark, f"{data_root}/{folder}"), oracle.duck(f"{data_root}/{folder}"),
                       streams.STREAM_QUOTA_ALERTS_SQL)


def test_division_into_micro_batches_does_not_matter(spark, sf01, scratch_root):
    landing = Landing(spark, sf01)
    messages = landing.messages(DEVICE_MESSAGES)
    cuts = [r[0] for r in messages.selectExpr("explode(percentile_approx(timestamp, array(0.3, 0.6, 0.9)))").collect()]
    edges = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    parts = [messages.where(messages.timestamp.between(lo, hi) & (messages.timestamp != hi)) for lo, hi in zip(edges, edges[1:])]
    *_, table = alerts_after(spark, scratch_root, landing.users(), parts)
    assert oracle.spark_rows(streams.raised_alerts(table.read(spark))) == oracle.spark_rows(streams.stream_quota_alerts(spark, sf01))
    assert spark.read.parquet(f"{table.path}/batches").groupBy("timestamp", "email").count().where("count > 1").isEmpty()


def test_alerts_come_at_once_and_are_corrected_within_an_instant(spark, scratch_root):
    # Made-up messages: seconds after the start at the broker, the user and the bytes.
    steps = [([(1, "u", 60), (2, "u", 30)], []),
             ([(3, "u", 11), (4, "u", 500), (4, "n", 51)], [("a@example.com", 3, 101, 100), (None, 4, 51, 50)]),
             ([(4, "n", 5), (5, "u", 1)], [("a@example.com", 3, 101, 100), (None, 4, 56, 50)]),
             ([(4, "m", 0)], [("a@example.com", 3, 101, 100)]),
             ([(90_000, "u", 999)], [("a@example.com", 3, 101, 100)])]
    users = spark.createDataFrame([("u", "", "a@example.com", 100), ("n", "", None, 50), ("m", "", None, 70)], USERS)

    def batch(messages):
        rows = []
        for n, (second, user, sent) in enumerate(messages):
            payload = {"bytes": sent, "timestamp": START.isoformat(), "app": "x", "id": user, "antenna_id": "x"}
            rows.append((None, json.dumps(payload).encode(), "devices", 0, n, START + dt.timedelta(seconds=second), 0))
        return spark.createDataFrame(rows, BROKER_RECORD)

    tables = alerts_after(spark, scratch_root, users, [batch(messages) for messages, _ in steps])
    for (_, expected), table in zip(steps, tables):
        found = {(r.email, r.alerted.timestamp() - START.timestamp(), r.usage, r.quota)
                 for r in streams.raised_alerts(table.read(spark)).collect()}
        assert found == set(expected)
