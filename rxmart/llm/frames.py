"""Small helpers shared by the corpus operators: table access and lineage cuts in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.config import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back from there.

    Executors keep the exchange files of earlier results until the driver collects the plans that
    named them. A job of many small rounds hardly fills the driver's memory, so those files would
    pile up; asking for a collection here lets Spark remove them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    written = df.checkpoint(eager=True)
    context._jvm.System.gc()
    return written
