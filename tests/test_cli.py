"""The command-line jobs run the same plans as the library functions."""

from __future__ import annotations

import tempfile

import pytest

from cellmeter import cli
from cellmeter.plans import dimensions, hourly
from cellmeter.plans.landing import Landing
from cellmeter.schemas import USERS
from tests import oracle
from tests.oracle import busiest_hour


def test_hourly_usage_command_matches_the_hourly_job(spark, sf01, scratch_root):
    run = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    hour = busiest_hour(Landing(spark, sf01).device_archive()).isoformat()
    cli.main(["hourly-usage", "--archive", f"{sf01}/device_archive.parquet",
              "--users", f"{sf01}/user_metadata.parquet", "--results", run, "--hour", hour], spark=spark)
    got = hourly.UsageTables(run).bytes_hourly.read(spark)
    assert oracle.spark_rows(got) == oracle.spark_rows(hourly.hourly_usage_job(spark, sf01))


def test_load_dimension_command_matches_the_validated_load(spark, sf01, scratch_root):
    run = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    cli.main(["load-dimension", "--kind", "users", "--source", f"{sf01}/user_metadata.parquet",
              "--target", f"{run}/users", "--quarantine", f"{run}/quarantine"], spark=spark)
    got = spark.read.schema(USERS).parquet(f"{run}/users")
    assert oracle.spark_rows(got) == oracle.spark_rows(dimensions.user_dimension_load(spark, sf01))
    reasons = {r["reason"] for r in spark.read.parquet(f"{run}/quarantine").select("reason").collect()}
    assert reasons <= {"null_id", "repeated_id"} and reasons


def test_password_comes_from_the_environment_and_stays_hidden(monkeypatch):
    # A made-up password for the test.
    monkeypatch.setenv("TEST_DB_PASSWORD", "not-a-real-secret")
    args = cli.parser().parse_args([
        "--jdbc-user", "metering", "--jdbc-password-env", "TEST_DB_PASSWORD",
        "stream-usage", "--bootstrap-servers", "broker:9092", "--topic", "devices",
        "--archive", "/data", "--checkpoints", "/checkpoints",
        "--users", "jdbc:postgresql://db/metering#user_metadata", "--bytes-table", "jdbc:postgresql://db/metering#bytes"])
    assert "not-a-real-secret" not in repr(vars(args))
    conn = cli._connection(cli._split_jdbc(args.users)[0], args)
    assert conn.options()["password"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(conn)
    assert args.starting_offsets == "latest"


def test_a_relational_location_needs_a_table():
    with pytest.raises(ValueError, match="no table"):
        cli._split_jdbc("jdbc:postgresql://db/metering")


def test_stream_usage_command_replays_a_landed_topic(spark, sf01, scratch_root):
    from cellmeter.plans import streams
    from cellmeter.schemas import ARCHIVED_DEVICE_EVENT, BYTE_TOTALS, TOTAL_KEYS
    from cellmeter.sinks.batches import BatchTable

    run = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    cli.main(["stream-usage", "--landed-topic", f"{sf01}/device_messages.parque[t]",
              "--users", f"{sf01}/user_metadata.parquet", "--bytes-table", f"{run}/bytes",
              "--archive", f"{run}/data", "--checkpoints", f"{run}/checkpoints", "--available-now"], spark=spark)
    got = BatchTable(f"{run}/bytes", BYTE_TOTALS, TOTAL_KEYS).read(spark)
    assert oracle.spark_rows(got) == oracle.spark_rows(streams.stream_usage_job(spark, sf01))
    archived = spark.read.schema(ARCHIVED_DEVICE_EVENT).parquet(f"{run}/data")
    assert archived.count() == Landing(spark, sf01).messages("device_messages").count()


def test_stream_command_needs_a_source():
    args = cli.parser().parse_args(["stream-usage", "--archive", "/data", "--checkpoints", "/checkpoints",
                                    "--users", "/users", "--bytes-table", "/bytes"])
    with pytest.raises(ValueError, match="landed-topic"):
        cli._messages(None, args)


def test_hourly_commands_take_one_hour_a_range_or_every_hour():
    base = ["hourly-usage", "--archive", "/data", "--users", "/users", "--results", "/results"]
    parse = cli.parser().parse_args
    assert cli._selected_hours(parse(base + ["--hour", "2026-03-02T18:00:00Z"])) == "2026-03-02T18:00:00Z"
    assert cli._selected_hours(parse(base + ["--hours", "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z"])) == (
        "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    assert cli._selected_hours(parse(base + ["--all-hours"])) is None
    with pytest.raises(SystemExit):
        parse(base)


def test_results_can_be_copied_to_a_database(spark):
    base = ["hourly-antenna", "--archive", "/data", "--antennas", "/antennas", "--hour", "2026-03-02T18:00:00Z",
            "--results", "/results"]
    tables = cli.antenna_tables(spark, cli.parser().parse_args(base + ["--copy-to", "jdbc:postgresql://db/metering"]))
    assert {name: t.time_column for name, t in tables.relational.items()} == {
        "antenna_1h_agg": "date", "antenna_percent_agg": "date", "antenna_errors_agg": "date"}
    assert set(tables.relational) <= set(tables.tables)
    assert cli.antenna_tables(spark, cli.parser().parse_args(base)).relational == {}


def test_hourly_antenna_backfill_in_chunks_matches_the_backfill_job(spark, sf01, scratch_root):
    run = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    cli.main(["hourly-antenna", "--archive", f"{sf01}/telemetry_archive.parquet",
              "--antennas", f"{sf01}/antenna_metadata.parquet", "--results", run,
              "--all-hours", "--hours-per-run", "168"], spark=spark)
    got = hourly.AntennaTables(run).device_counts.read(spark)
    assert oracle.spark_rows(got) == oracle.spark_rows(hourly.backfill_antenna_hours(spark, sf01))
