"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a deployment should start sessions with. Adaptive execution
#: re-plans joins and partition counts from measured stage sizes and splits
#: skewed partitions (one outlet carries a large share of all events).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The 58-field parse generates one large method per stage; above the JVM's
    # 8000-byte JIT limit it would run interpreted, so Spark falls back to
    # non-fused code for such stages instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def use_utc(spark: SparkSession) -> None:
    """Dates become instants at UTC midnight; every job runs in a UTC session.

    Also keeps wide parsing stages on JIT-compiled code (see RECOMMENDED_CONF).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", RECOMMENDED_CONF["spark.sql.codegen.hugeMethodLimit"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints and intermediate tables there. The setting must be
    present: a machine-local fallback would not survive losing an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by every executor"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the checkpoint root for ``purpose``."""
    return f"{checkpoint_root(spark)}/presswire/{purpose}-{uuid.uuid4().hex[:12]}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def materialize(df):
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured the result is checkpointed there, which
    also cuts its lineage; otherwise it is persisted and computed now
    (recomputed from lineage if an executor holding it is lost). Either way the
    result is complete when this returns, so inputs cached for it can be
    released.
    """
    if has_checkpoint_dir(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    df = df.persist()
    df.count()
    return df
