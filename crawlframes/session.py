"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for the jobs in this package.  AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for cutting lineage; set it on the session if only the conf names it."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir()
