"""Error episodes and handovers against plain scans, with ranges so small that runs and moves cross their borders."""

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

from cellmeter.operators.antennas import error_episodes
from cellmeter.operators.handovers import handovers

START = dt.datetime(2026, 3, 2)


def test_episodes_match_a_plain_scan(spark):
    pick = random.Random(5)
    rows = [(antenna, START + dt.timedelta(seconds=pick.randrange(900)), "status", -1 if pick.random() < share else 1)
            for antenna, share in (("a", 0.5), ("b", 0.95), ("c", 0.0), ("d", 1.0)) for _ in range(150)]
    expected = set()
    for antenna in "abcd":
        in_error = defaultdict(bool)
        for _, at, _, value in sorted(r for r in rows if r[0] == antenna):
            in_error[at] |= value == -1
        runs = [(error, [at for at, _ in run]) for error, run in groupby(in_error.items(), key=lambda r: r[1])]
        for n, (error, times) in enumerate(runs):
            if error:
                expected.add((antenna, times[0], runs[n + 1][1][0] if n + 1 < len(runs) else None, len(times)))
    odd = [(None, START, "status", -1), ("a", None, "status", -1), ("a", START, "status", None), ("c", START, "Status", -1)]
    readings = spark.createDataFrame(rows + odd, "id string, timestamp timestamp, metric string, value long")
    for seconds in (7, 60, 86_400):
        found = [tuple(r) for r in error_episodes(readings, seconds).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert error_episodes(readings.where("false")).isEmpty()


def test_handovers_match_a_plain_scan(spark):
    pick = random.Random(6)
    rows = [(user, pick.choice(["x", "y", "Y", "é"]), START + dt.timedelta(seconds=pick.randrange(2000)))
            for user in ("u", "v", "w") for _ in range(120)]
    rows += rows[:50]  # repeated events
    moves, users = defaultdict(int), defaultdict(set)
    for user in ("u", "v", "w"):
        own = sorted({(at, antenna) for u, antenna, at in rows if u == user})
        for (before, left), (at, entered) in zip(own, own[1:]):
            if left != entered and at - before <= dt.timedelta(seconds=20):
                moves[left, entered] += 1
                users[left, entered].add(user)
    odd = [(None, "x", START), ("u", None, START), ("u", "x", None)]
    events = spark.createDataFrame(rows + odd, "id string, antenna_id string, timestamp timestamp")
    for seconds in (7, 20, 300, 86_400):
        found = {(r.from_antenna, r.to_antenna): (r.moves, r.subscribers) for r in handovers(events, 20, seconds).collect()}
        assert found == {pair: (n, len(users[pair])) for pair, n in moves.items()}
    assert handovers(events.where("false")).isEmpty()
