"""Relational databases as source and sink, through Spark's JDBC data source.

Reading splits each table into ``partitions`` range queries on its key column, so the
database is read in parallel and no executor holds a whole table. Writing appends in
batches of ``batch_size`` rows per statement. The JDBC driver for the database must be
on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmograph.sources.registry import REGISTRY_TABLES, conform

# Column used to split the range reads of each registry table.
PARTITION_COLUMNS = {
    "organizations": "id",
    "organization_identifier_entries": "organization_id",
    "organization_name_entries": "organization_id",
    "organization_address_entries": "organization_id",
    "organization_economic_activity_entries": "organization_id",
    "main_activity_codes": "id",
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str,
                    properties: dict, partitions: int = 64) -> DataFrame:
    """One table read as ``partitions`` parallel range queries on ``column``."""
    bounds = spark.read.jdbc(url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def import_registry(spark: SparkSession, url: str, properties: dict, tables_dir: str,
                    db_schema: str = "rpo", partitions: int = 64) -> None:
    """Copy the six registry tables into ``tables_dir`` as Parquet, declared schemas enforced."""
    for name, schema in REGISTRY_TABLES.items():
        df = read_jdbc_table(spark, url, f"{db_schema}.{name}", PARTITION_COLUMNS[name],
                             properties, partitions)
        conform(df, schema, name).write.mode("errorifexists").parquet(
            f"{tables_dir.rstrip('/')}/{name}.parquet")


def export_table(df: DataFrame, url: str, table: str, properties: dict,
                 batch_size: int = 1000, mode: str = "append") -> None:
    """Write ``df`` to a database table in batched statements."""
    props = dict(properties, batchsize=str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
