"""Where jobs write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this is the shared location the cluster names; it is only
    set here, to a new local folder, when the session has none (local runs
    and tests).
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="clickfeatures-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the checkpoint folder, for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def large_row_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, for tables whose rows can take megabytes and repeat the row before.

    Whoever stores such a table as Parquet gets Zstandard, which finds what
    rows share, unless ``spark`` names another compression. Spark's default,
    Snappy, looks back too little for that, and holds a whole page twice
    outside the heap.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def large_row_reader(spark: SparkSession) -> SparkSession:
    """A ``large_row_session`` for reading back files.

    Each file is read by a task of its own, so that its rows keep their place
    from the largest to the smallest, and few rows are decoded at a time.
    """
    reader = large_row_session(spark)
    reader.conf.set("spark.sql.files.openCostInBytes", reader.conf.get("spark.sql.files.maxPartitionBytes"))
    reader.conf.set("spark.sql.parquet.columnarReaderBatchSize", "32")
    return reader
