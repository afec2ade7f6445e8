"""Session settings and the shared storage locations the jobs write to.

Jobs never pick a machine-local folder: every table and streaming checkpoint lives
under a shared root named by the cluster. The root is, in order of preference,
the ``spark.rxmart.warehouse`` setting, a ``rxmart`` folder inside the session's
``spark.checkpoint.dir``, or a folder on the session's default filesystem.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.rxmart.warehouse"

# Settings that suit the mart's workload on a cluster: adaptive execution for
# runtime broadcast decisions, skewed-join splitting (one visit, link or
# prescriber can carry a large share of all documents), partition coalescing, and
# min/max/count answered from Parquet footers (id bounds of the loaders).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Where none is configured, this is a folder of the application under ``/tmp`` on the
    session's default filesystem, which all executors of a cluster share.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"/tmp/rxmart-{spark.sparkContext.applicationId}")
        value = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return value.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the mart's published tables and stream checkpoints."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/rxmart"
