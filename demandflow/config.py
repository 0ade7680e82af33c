"""Where jobs keep what they write: outputs, quarantines, models and stream state.

Everything lives under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage that every
executor and the driver can reach.  ``spark.demandflow.outputDir`` overrides
the root.  Each input folder gets its own sub-folder, so jobs over different
inputs never share outputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.demandflow.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in the session; else a folder in the warehouse.

    The session then also checkpoints there, since the warehouse, too, is shared by all executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Root folder for everything written by jobs reading ``data_dir``."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/demandflow"
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return "/".join([output_root(spark, data_dir), *parts])
