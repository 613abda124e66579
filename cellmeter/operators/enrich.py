"""Enrichment of events with the subscriber and antenna dimensions.

Both joins are inner equi-joins on an exactly compared, non-null id, so events
of unknown users or antennas drop out, and an id listed twice in a dimension
multiplies its events. The dimension side is narrowed to the columns used
before the join. No broadcast is forced: Spark broadcasts the dimension only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-plans a shuffled join into a broadcast one when the
dimension turns out small at run time; otherwise a sort-merge join runs, with
adaptive skew splitting for hot ids. Works on batch and streaming events alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ("name", "email", "quota")
ANTENNA_COLUMNS = ("model", "version", "location")


def enrich(events: DataFrame, dimension: DataFrame, event_key: str, columns: tuple[str, ...],
           salt_buckets: int | None = None) -> DataFrame:
    """Inner-join ``events`` to ``dimension`` on ``events[event_key] == dimension.id``,
    keeping the event columns in order and adding ``columns``.

    ``salt_buckets`` spreads each id's events over that many join partitions,
    for a shuffled join where adaptive skew splitting is unavailable (inside
    streaming micro-batches) and one id may carry a large share of the events.
    Each event gets a salt from a hash of its own columns (deterministic, so a
    retried task routes rows the same way) and each dimension row is repeated
    once per salt, which multiplies the dimension side by ``salt_buckets``.
    """
    dim = dimension.where(F.col("id").isNotNull()).select(F.col("id").alias(event_key), *columns)
    if not salt_buckets or salt_buckets <= 1:
        return events.join(dim, on=event_key, how="inner").select(*events.columns, *columns)
    salted = events.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]),
                                               F.lit(salt_buckets)))
    spread = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.lit(salt_buckets - 1).cast("bigint"))))
    return salted.join(spread, on=[event_key, "_salt"], how="inner").select(*events.columns, *columns)


def enrich_users(events: DataFrame, users: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Device events plus the user's ``name, email, quota``."""
    return enrich(events, users, "id", USER_COLUMNS, salt_buckets)


def enrich_antennas(readings: DataFrame, antennas: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Telemetry readings plus the antenna's ``model, version, location``."""
    return enrich(readings, antennas, "id", ANTENNA_COLUMNS, salt_buckets)
