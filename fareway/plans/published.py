"""The built models under lasting names in Spark's own catalog.

A model stored by month becomes two names. ``by_month.fct_trips`` is the partitioned table, with ``pickup_month`` as its
last column: a filter on it reads only those months. ``marts.fct_trips`` is a view of it with the model's own columns.
Names are entered from the warehouse folder when a session opens, so no database has to keep them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.plans.modeling import DIM_DATE_TABLE, MONTH_COLUMN, build_models
from fareway.plans.stored_models import MODELS, file_month
from fareway.plans.workspace import Workspace
from fareway.sources.loadlog import live_files

MONTHS = "by_month"
CALENDAR_COLUMNS = [("date_key", "date"), ("year", "bigint"), ("month", "bigint"), ("day", "bigint"),
                    ("day_name", "string"), ("is_weekend", "boolean")]


def quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(ws: Workspace, table_name: str, columns: list[tuple[str, str]]) -> None:
    """Enters one stored table with its current files; nothing if it isn't stored."""
    sql = ws.spark.sql
    namespace, name = table_name.split(".", 1)
    folders = live_files(ws.log.read(), table_name).select(
        file_month().alias("month"), F.regexp_extract("file_path", "^(.*)/[^/]*$", 1).alias("folder")
    )
    folders = folders.distinct().orderBy("month").collect()  # one row per month
    if not folders:
        return
    if len({r["month"] for r in folders}) < len(folders):
        raise ValueError(f"a month of {table_name} lies in several folders; compact it before publishing")
    for space in (namespace, MONTHS):
        sql(f"CREATE NAMESPACE IF NOT EXISTS {space}")
    if not folders[0]["month"]:
        sql(f"DROP TABLE IF EXISTS {table_name}")
        sql(f"CREATE TABLE {table_name} ({config.ddl(columns)}) USING parquet LOCATION {quoted(folders[0]['folder'])}")
        return
    months = f"{MONTHS}.{name}"
    sql(f"DROP TABLE IF EXISTS {months}")
    sql(f"CREATE TABLE {months} ({config.ddl([*columns, (MONTH_COLUMN, 'string')])}) USING parquet"
        f" PARTITIONED BY ({MONTH_COLUMN}) LOCATION {quoted(ws.table_dir(table_name))}")
    parts = [f"PARTITION ({MONTH_COLUMN} = '{r['month']}') LOCATION {quoted(r['folder'])}" for r in folders]
    sql(f"ALTER TABLE {months} ADD {' '.join(parts)}")
    sql(f"CREATE OR REPLACE VIEW {table_name} AS SELECT {', '.join(c for c, _ in columns)} FROM {months}")


def publish(ws: Workspace) -> None:
    """Enters all stored models; to be called when a session opens and after a load."""
    for table_name, (_, columns, _) in MODELS.items():
        publish_table(ws, table_name, columns)
    publish_table(ws, DIM_DATE_TABLE, CALENDAR_COLUMNS)


def open_warehouse(spark: SparkSession, root: str) -> None:
    """Makes the models in a warehouse folder readable by name, as in ``spark.table("marts.fct_trips")``."""
    publish(Workspace(spark, root, root, with_history=False))


def table_columns(spark: SparkSession, namespaces: list[str]) -> DataFrame:
    """One row per column of every table that the session's catalog lists in ``namespaces``, with the table's rows."""
    columns, counts = [], []
    for namespace in namespaces:
        for table in spark.catalog.listTables(namespace):
            if table.isTemporary:
                continue
            name = f"{namespace}.{table.name}"
            for i, column in enumerate(spark.catalog.listColumns(name)):
                columns.append((namespace, table.name, i + 1, column.name, column.dataType))
            counts.append(spark.table(name).select(
                F.lit(namespace).alias("namespace"), F.lit(table.name).alias("table_name")
            ).groupBy("namespace", "table_name").agg(F.count("*").alias("row_count")))
    schema = "namespace string, table_name string, position bigint, column_name string, data_type string"
    listed = spark.createDataFrame(columns, schema)
    if not counts:
        return listed.withColumn("row_count", F.lit(0).cast("bigint"))
    rows = reduce(DataFrame.unionByName, counts)
    return listed.join(rows, ["namespace", "table_name"], "left").fillna(0, ["row_count"])


def published_tables(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Builds the models, publishes them, and lists their columns, types and rows as a reader by name finds them."""
    ws = Workspace(spark, src_dir, root)
    build_models(ws)
    publish(ws)
    return table_columns(spark, sorted({name.split(".")[0] for name in [*MODELS, DIM_DATE_TABLE]}))
