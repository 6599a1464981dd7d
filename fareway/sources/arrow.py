"""Handing results to Arrow and pandas, and running Arrow-batch code on the executors.

Small results (reports, summaries) move to the driver as one Arrow table; large data never does: per-batch
work runs inside the tasks with ``mapInArrow``, and only its output rows come back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_arrow(df: DataFrame) -> pa.Table:
    """A bounded result as one Arrow table; wall-clock timestamps stay zone-less."""
    return df.toArrow()


def from_arrow(spark: SparkSession, table: pa.Table, schema: str) -> DataFrame:
    """An Arrow table as a DataFrame with an explicit schema, so zone-less timestamps are not reinterpreted.

    The table goes to Spark as Arrow, not through pandas, which would turn NaN into NULL.
    """
    return spark.createDataFrame(table, schema)


def map_arrow_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``fn`` to every Arrow record batch inside the tasks; the output has ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)
