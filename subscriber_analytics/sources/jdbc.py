"""Relational sink: publish a finished DataFrame to a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from .warehouse import check_identifier, materialize

DEFAULT_BATCH_SIZE = 500

# In-process database for local runs; opens no port and lives as long as the JVM.
LOCAL_JDBC_URL = "jdbc:derby:memory:subscriber_reports;create=true"
LOCAL_JDBC_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Session settings under this prefix name the target database: "url", and any connection property such as
# "user", "password" or "driver". Spark hides settings with "password" in their name from its logs and pages.
TARGET_SETTINGS = "spark.subscriber_analytics.jdbc."


def session_target(
    spark: SparkSession, url: str | None = None, properties: dict[str, str] | None = None
) -> tuple[str, dict[str, str]]:
    """The database to write to: the one given, else the one in the session's settings, else the in-process one."""
    if url is not None:
        return url, dict(LOCAL_JDBC_PROPERTIES if properties is None and url.startswith("jdbc:derby:") else properties or {})
    settings = {k.removeprefix(TARGET_SETTINGS): v for k, v in spark.conf.getAll.items() if k.startswith(TARGET_SETTINGS)}
    if "url" in settings:
        return settings.pop("url"), settings | (properties or {})
    return LOCAL_JDBC_URL, dict(LOCAL_JDBC_PROPERTIES if properties is None else properties)


def check_reachable(spark: SparkSession, url: str) -> None:
    """Refuse the in-process database on a cluster, where every executor would open an empty one of its own."""
    master = spark.sparkContext.master
    if url == LOCAL_JDBC_URL and not (master == "local" or master.startswith("local[")):
        raise ValueError(f"the in-process database only serves a local master, not {master}; give the target's JDBC URL")


def publish_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batchsize: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
) -> None:
    """Replace ``table`` with the rows of ``df``.

    The name is validated first. The result is computed completely and written
    to the checkpoint folder before the target is touched, because Spark's JDBC
    overwrite drops or truncates the table before it runs the write job. Rows go
    out in batches of ``batchsize``; ``num_partitions`` caps concurrent
    connections.
    """
    check_identifier(table)
    check_reachable(df.sparkSession, url)
    ready = materialize(df)
    if num_partitions is not None:
        ready = ready.coalesce(num_partitions)
    (
        ready.write.mode("overwrite")
        .option("batchsize", str(batchsize))
        .jdbc(url, table, properties=dict(properties or {}))
    )


def _row_values(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> tuple | None:
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load().first()


def range_predicates(
    spark: SparkSession, url: str, table: str, column: str, parts: int, properties: dict[str, str]
) -> list[str]:
    """SQL conditions that split ``table`` into up to ``parts`` ranges of ``column`` with about as many rows each, and its nulls.

    The database itself sorts the column and names the bounds, so the ranges
    neither overlap nor leave a gap, whatever its collation. A value that fills
    several ranges gives fewer of them. Texts are compared by their first 255
    characters, as some databases cannot compare long texts.
    """
    name = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    nulls = f"{name} IS NULL"
    if isinstance(spark.read.jdbc(url, table, properties=properties).schema[column].dataType, StringType):
        name = f"CAST({name} AS VARCHAR(255))"
    rows = _row_values(spark, url, f"SELECT count({name}) AS n FROM {table}", properties)[0]
    bounds: list[str] = []
    for part in range(1, parts if rows >= parts else 1):
        ordered = f"SELECT {name} AS bound FROM {table} WHERE NOT {nulls} ORDER BY 1"
        value = _row_values(spark, url, f"{ordered} OFFSET {rows * part // parts} ROWS FETCH NEXT 1 ROWS ONLY", properties)[0]
        literal = "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
        if literal not in bounds:
            bounds.append(literal)
    if not bounds:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [nulls, f"{name} < {bounds[0]}", *between, f"{name} >= {bounds[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_on: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A relational table; with ``split_on``, a text or whole-number column, read over ``num_partitions`` connections at once."""
    props = dict(properties or {})
    if split_on is None:
        return spark.read.jdbc(url, check_identifier(table), properties=props)
    ranges = range_predicates(spark, url, check_identifier(table), split_on, num_partitions, props)
    return spark.read.jdbc(url, table, predicates=ranges, properties=props)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Rows of a relational table, counted by the database."""
    return int(_row_values(spark, url, f"SELECT count(*) AS n FROM {check_identifier(table)}", properties or {})[0])
