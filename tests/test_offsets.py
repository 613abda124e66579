"""Gap search in topic partitions, with ranges so small that gaps cross their borders."""

import datetime as dt
import random
from itertools import groupby

from cellmeter.operators.offsets import mark_archived, missed_runs


def test_gaps_match_a_plain_scan(spark):
    pick, start = random.Random(2), dt.datetime(2026, 3, 2)
    rows = [("t", p, offset, start + dt.timedelta(seconds=pick.randrange(999)), pick.random() < chance)
            for p, chance in ((0, 0.1), (1, 0.9), (2, 0.0), (3, 1.0)) for offset in range(200) if pick.random() < 0.7]
    expected = set()
    for p, group in groupby(rows, key=lambda r: r[1]):
        for archived, run in groupby(group, key=lambda r: r[4]):
            run = list(run)
            if not archived:
                expected.add(("t", p, run[0][2], run[-1][2], len(run), min(r[3] for r in run), max(r[3] for r in run)))
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, archived boolean")
    for width in (7, 1000):
        assert {tuple(r) for r in missed_runs(messages, width).collect()} == expected


def test_archived_ranges_mark_their_messages(spark):
    messages = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(30)], "topic string, partition int, offset long")
    ranges = spark.createDataFrame([("t", 0, 3, 17), ("t", 0, 15, 18), ("t", 1, 29, 29), ("u", 1, 0, 29)],
                                   "topic string, partition int, first_offset long, last_offset long")
    found = {(r.partition, r.offset) for r in mark_archived(messages, ranges, 5).where("archived").collect()}
    assert found == {(0, o) for o in range(3, 19)} | {(1, 29)}
    assert mark_archived(messages, ranges.where("false"), 5).where("not archived").count() == 60
