"""Write and register tables in the session catalog for SQL consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources import folders


def _ensure_database(spark: SparkSession, table: str) -> str:
    database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    return database


def replace_table(rows: DataFrame, table: str) -> None:
    """Overwrite the table ``database.name``, creating the database if it is missing."""
    spark = rows.sparkSession
    writer = rows.write.format("parquet").mode("overwrite")
    database = _ensure_database(spark, table)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        # Without a metastore, data files persist across runs but table metadata does not. Spark
        # only creates a table over existing files if the path is set explicitly.
        database_uri = spark.catalog.getDatabase(database).locationUri
        writer = writer.option(
            "path", f"{database_uri}/{table.rpartition('.')[2].lower()}"
        )
    writer.saveAsTable(table)


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType | str
) -> None:
    """Register a stream's output directory as an external table, unless the table exists."""
    _ensure_database(spark, table)
    if not spark.catalog.tableExists(table):
        folders.create_folder(spark, path)
        spark.catalog.createTable(
            table,
            path=path,
            source="parquet",
            schema=folders.read_folder(spark, path, schema).schema,
            recursiveFileLookup="true",
        )


def create_scratch_database(spark: SparkSession, path: str) -> str:
    """Create a uniquely named database located at ``path`` and return its name."""
    name = f"footfall_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
