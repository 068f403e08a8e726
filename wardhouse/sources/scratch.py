"""Materialize intermediate DataFrames so that they survive executor loss.

Scratch data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.filesystem import Folder


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A uniquely named temporary directory, deleted when its ``with`` block or the application exits.

    It must be cleaned up because it may contain patient data. This library never deletes anything else.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{_get_shared_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"
        )
        self.spark = spark
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

    def keep(
        self, rows: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        """Write a DataFrame to this directory as Parquet and read it back using ``self.spark``.

        This truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts
        the result if and only if it is small.
        """
        path = f"{self.path}/{name}"
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return output_dir or ScratchFolder(spark, "trial").path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in its own scratch directory, retained until the application exits."""
    return ScratchFolder(rows.sparkSession, label).keep(rows, "rows")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= max(broadcast_limit(rows.sparkSession), 0)


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total estimated size of the DataFrame's inputs is within the broadcast threshold."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return total_bytes <= broadcast_limit(rows.sparkSession)


def materialise_unless_broadcastable(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame unless the optimizer already considers it small enough to broadcast.

    The optimizer assumes a filter's output is as large as its input. By the time adaptive query
    execution corrects the estimate, the other side of the join has already started shuffling.
    """
    return rows if is_broadcastable(rows) else materialize(rows, label)
