"""Session settings, shared-folder lookup and lineage cuts.

The library never invents a machine-local folder: intermediate tables and
lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job of the library: adaptive execution with skew
# handling, UTC timestamps, no web UI, and no per-call capture of Python call
# sites (which costs several JVM round trips for every Column built).
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "disputelens", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs fail early when it is unset."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return path.rstrip("/")


def stable_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder itself; Spark's own folder in it is new in every session."""
    return shared_dir(spark).rpartition("/")[0]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/disputelens/{label}-{uuid.uuid4().hex}"


def _store(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where an iterative job would otherwise grow its plan without bound,
    or where a non-deterministic step must be read back exactly as computed.
    The written table survives the loss of any executor, is written and read
    column-wise by many tasks, and gives the planner true size statistics.
    It goes when the application ends; ``Scratch`` removes tables earlier.
    """
    return _store(df, scratch_path(df.sparkSession, label))


class Scratch:
    """The intermediate tables of one job, removed as soon as its result is stored.

    >>> with Scratch("graph") as scratch:
    ...     edges = scratch.table(edges)
    ...     return scratch.result(labels)
    """

    def __init__(self, label: str):
        self.label = label
        # each table is held with its path, so that no later one gets its id
        self.tables: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> Scratch:
        return self

    def table(self, df: DataFrame) -> DataFrame:
        path = scratch_path(df.sparkSession, self.label)
        stored = _store(df, path)
        self.spark, self.tables[id(stored)] = df.sparkSession, (stored, path)
        return stored

    def drop(self, df: DataFrame) -> None:
        """Remove a table of this job that no later step reads."""
        _delete(self.spark, self.tables.pop(id(df))[1])

    def result(self, df: DataFrame) -> DataFrame:
        """Store ``df`` outside the job's own tables, which can then go."""
        return cut_lineage(df, f"{self.label}_result")

    def __exit__(self, *_: object) -> None:
        while self.tables:
            _, path = self.tables.popitem()[1]
            _delete(self.spark, path)
