"""Writing reports to a relational database over JDBC.

Appends by default.  Overwrite uses ``truncate`` so the database keeps the
table and its declared column types (enums, NOT NULL) instead of dropping and
re-creating it from Spark's types.  Failures are logged with the table name and
raised.  ``num_partitions`` bounds the number of concurrent connections and
``batch_size`` the rows per insert batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class SinkError(RuntimeError):
    """A write to a serving table failed."""


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", user: str | None = None,
                password: str | None = None, driver: str | None = None, batch_size: int = 10_000,
                num_partitions: int | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table``; raise ``SinkError`` naming the table when the write fails."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true"))
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver is not None:
        writer = writer.option("driver", driver)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    try:
        writer.mode(mode).save()
    except Exception as err:
        log.error("write to serving table %s failed: %s", table, err)
        raise SinkError(f"write to serving table {table} failed") from err


def read_table(spark: SparkSession, url: str, table: str, user: str | None = None, password: str | None = None,
               driver: str | None = None) -> DataFrame:
    """Read a serving table back."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def append_twice_then_overwrite(df: DataFrame, url: str, table: str, **connection) -> list[tuple[int, str, int]]:
    """The sink's round trip: (step, mode, rows read back) after append, append, overwrite."""
    spark = df.sparkSession
    steps = []
    for step, mode in enumerate(("append", "append", "overwrite"), start=1):
        write_table(df, url, table, mode=mode, **connection)
        steps.append((step, mode, read_table(spark, url, table, **{k: v for k, v in connection.items()
                                                                      if k in ("user", "password", "driver")}).count()))
    return steps


def ensure_table(spark: SparkSession, url: str, contract, **connection) -> None:
    """Create the serving table from its contract if absent; an existing table and its rows are kept.

    Spark's ``ignore`` mode writes (here: creates an empty table) only when the
    table does not exist.  ``createTableColumnTypes`` would narrow strings to
    VARCHAR, so the database's default string type is kept.
    """
    empty = spark.createDataFrame([], contract.schema)
    writer = empty.write.format("jdbc").option("url", url).option("dbtable", contract.name)
    for key, value in connection.items():
        if value is not None:
            writer = writer.option(key, value)
    try:
        writer.mode("ignore").save()
    except Exception as err:
        log.error("creating serving table %s failed: %s", contract.name, err)
        raise SinkError(f"creating serving table {contract.name} failed") from err
