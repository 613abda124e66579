"""JDBC publishing: the replace statements and the hidden password (no
database is reachable here, so the writes themselves are not run)."""

from __future__ import annotations

import pytest

from cellmeter.sinks import jdbc
from cellmeter.sinks.jdbc import clear_statements, replace_statements
from cellmeter.sources.jdbc import JdbcConnection


def test_replace_matches_keys_null_safely():
    delete, insert = replace_statements("bytes", "bytes_staging", ["timestamp", "id", "type"],
                                        ["timestamp", "id", "value", "type"])
    assert delete.startswith("DELETE FROM bytes WHERE EXISTS (SELECT 1 FROM bytes_staging s WHERE")
    assert "(bytes.id = s.id OR (bytes.id IS NULL AND s.id IS NULL))" in delete
    assert insert == "INSERT INTO bytes (timestamp, id, value, type) SELECT timestamp, id, value, type FROM bytes_staging"


def test_connection_repr_hides_password():
    # A made-up credential for the test.
    conn = JdbcConnection("jdbc:postgresql://db/metering", "meter", "not-a-real-secret")
    assert "not-a-real-secret" not in repr(conn)
    assert conn.options()["password"] == "not-a-real-secret"


def test_changed_hours_are_cleared_as_unbroken_stretches():
    hours = [492347, 492348, 492349, 492353, 491_000_000]
    assert clear_statements("user_quota_limit", "timestamp", hours) == [
        "DELETE FROM user_quota_limit WHERE timestamp >= TIMESTAMP '2026-03-02 11:00:00' "
        "AND timestamp < TIMESTAMP '2026-03-02 14:00:00'",
        "DELETE FROM user_quota_limit WHERE timestamp >= TIMESTAMP '2026-03-02 17:00:00' "
        "AND timestamp < TIMESTAMP '2026-03-02 18:00:00'",
        "DELETE FROM user_quota_limit WHERE timestamp >= TIMESTAMP '57983-01-06 08:00:00' "
        "AND timestamp < TIMESTAMP '57983-01-06 09:00:00'"]


def test_a_missing_table_is_created_before_its_rows_are_replaced(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(jdbc, "append", lambda rows, conn, table: steps.append((table, rows.count(), rows.columns)))
    table = jdbc.JdbcTable(spark, JdbcConnection("jdbc:none"), "bytes", ["id"])
    with pytest.raises(Exception, match="(?i)driver"):  # no database is reachable
        table.publish(spark.range(3), [])
    assert steps == [("bytes", 0, ["id"])]
