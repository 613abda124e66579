"""Dimension tables read from an operational database over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcConnection:
    """Connection settings. The password is kept out of ``repr`` so that
    logging a connection never prints it."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update({k: str(v) for k, v in self.extra.items()})
        return opts


def read_table(spark: SparkSession, conn: JdbcConnection, table: str,
               schema: T.StructType | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` as it is.

    Without a numeric ``partition_column`` the read is one task, which suits
    small dimensions; give bounds and ``num_partitions`` to split a large one.
    When ``schema`` is given, columns are selected and cast to it.
    """
    reader = spark.read.format("jdbc").options(**conn.options()) \
        .option("dbtable", table).option("fetchsize", str(fetch_size))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
