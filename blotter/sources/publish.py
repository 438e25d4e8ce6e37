"""Publishing reports to database tables.

A report is replaced whole in its target table. The target comes from
configuration: a JDBC URL with its driver and credentials (for example a
PostgreSQL database serving dashboards), or, when no URL is given, a database
of the Spark catalog whose tables are stored under a shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class PublishTarget:
    """Where published tables go.

    ``jdbc_url`` and ``properties`` (user, password, driver) select a JDBC
    database; otherwise tables go to ``catalog_database`` in the Spark catalog,
    with their files under ``location``.
    """

    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    catalog_database: str = "incident_reports"
    location: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession, location: str | None = None) -> PublishTarget:
        """Target named by ``blotter.publish.*`` session settings."""
        get = spark.conf.get
        props = {
            k: v
            for k, v in (
                ("user", get("blotter.publish.user", None)),
                ("password", get("blotter.publish.password", None)),
                ("driver", get("blotter.publish.driver", None)),
            )
            if v
        }
        return cls(
            jdbc_url=get("blotter.publish.url", None),
            properties=props,
            catalog_database=get("blotter.publish.database", "incident_reports"),
            location=location,
        )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table with ``df`` (dropped and recreated)."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=properties)


def publish_table(spark: SparkSession, df: DataFrame, table: str, target: PublishTarget) -> None:
    """Replace ``table`` in the target with ``df``."""
    if target.jdbc_url:
        write_jdbc(df, target.jdbc_url, table, target.properties)
        return
    # The files are replaced first; the catalog entry then points at them.
    location = f"{target.location or spark.conf.get('spark.sql.warehouse.dir')}/{table}"
    df.write.mode("overwrite").parquet(location)
    qualified = f"`{target.catalog_database}`.`{table}`"
    # The entry is an external table: dropping it keeps the files, and the new
    # entry always points at the location just written.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.catalog_database}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")


def read_published(spark: SparkSession, table: str, target: PublishTarget) -> DataFrame:
    if target.jdbc_url:
        return read_jdbc(spark, target.jdbc_url, table, target.properties)
    return spark.table(f"`{target.catalog_database}`.`{table}`")


def publish_reports(
    spark: SparkSession, reports: dict[str, str], target: PublishTarget, read_report
) -> DataFrame:
    """Publish stored reports (name → stored path) and read each table back.

    All reports must already be stored; each table is then replaced in turn.
    Returns one row per table: table_name, row_count and crime_count_total.
    """
    for name, path in reports.items():
        publish_table(spark, read_report(spark, path), name, target)
    summaries = [
        read_published(spark, name, target).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("crime_count"), F.lit(0)).cast("long").alias("crime_count_total"),
        )
        for name in reports
    ]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
