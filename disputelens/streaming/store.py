"""A keyed table of latest revisions, merged batch by batch, safe to rerun.

Layout under ``path``:

* ``log/bucket=B/batch=ID/`` holds the rows of every delivery. Its id comes
  from its rows, so two deliveries never share one and no delivery removes
  rows of another, while a rerun after a stop writes the same files again.
* ``current/bucket=B/`` holds the latest row of every key in the bucket,
  recomputed after each merge only for the buckets it touched,
  again by dynamic partition overwrite. It is a pure function of the log,
  so a stop at any point is repaired by merging the same batch again.

A bucket is one value of a key column, the year, so a merge rewrites only
the years it brings rows for.
Precedence between rows of one key is a total order given as columns, so
the result does not depend on batch order or on merging a batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RevisionStore:
    """Latest row per key over every batch merged into ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[Column],
        schema: T.StructType,
        bucket: str = "year",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.precedence = list(precedence)
        self.columns = schema.fieldNames()
        self.schema = schema
        self.bucket = bucket

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def current_path(self) -> str:
        return f"{self.path}/current"

    def _rows(self, path: str, *parts: str) -> DataFrame:
        """The stored rows of ``path``, none before the first delivery; ``parts`` are its partition columns."""
        stored = T.StructType([*self.schema, *[T.StructField(p, T.LongType()) for p in parts]])
        # nothing is written for an empty delivery, so the folder may not exist
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(path)

    def _bucket(self) -> Column:
        return F.col(self.bucket).cast("int")

    def _latest(self, rows: DataFrame) -> DataFrame:
        # a column that is compared as it stands keeps its name, so the row needn't hold it again
        compared = rows.select(F.struct(*self.precedence).alias("_w")).schema["_w"].dataType.fieldNames()
        rest = [F.col(c) for c in self.columns if c not in self.key and c not in compared]
        best = rows.groupBy("bucket", *self.key).agg(F.max(F.struct(*self.precedence, *rest)).alias("_w"))
        return best.select(
            "bucket", *[F.col(c) if c in self.key else F.col(f"_w.{c}").alias(c) for c in self.columns]
        )

    def _write_partitions(self, df: DataFrame, path: str, by: Sequence[str]) -> None:
        (
            df.hint("rebalance", by[0])  # few files a bucket, and large buckets in several tasks
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(path)
        )

    def delivery_id(self, batch: DataFrame) -> int:
        """A number made from all rows of a delivery, whatever their order."""
        row = F.xxhash64(*self.columns)
        found = batch.agg(F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(F.shiftright(row, 20)).alias("s"))
        return found.select(F.xxhash64("n", "x", "s")).first()[0]

    def _file(self, batch: DataFrame) -> int:
        """Write one delivery to the log and return its id."""
        batch_id = self.delivery_id(batch)
        complete = F.lit(True)
        for k in self.key:
            complete = complete & F.col(k).isNotNull()
        keyed = batch.select(*self.columns).where(complete)
        tagged = keyed.withColumn("bucket", self._bucket()).withColumn("batch", F.lit(batch_id).cast("long"))
        self._write_partitions(tagged, self.log_path, ["bucket", "batch"])
        return batch_id

    def merge(self, *batches: DataFrame) -> None:
        """Merge deliveries of rows; merging one again changes nothing.

        Each is filed on its own; then the buckets that any of them touched are recomputed once.
        """
        filed = [self._file(batch) for batch in batches]
        touched = [
            r["bucket"]
            for r in self._rows(self.log_path, "bucket", "batch")
            .where(F.col("batch").isin(filed))
            .select("bucket")
            .distinct()
            .collect()
        ]
        if touched:
            self.refresh(touched)

    def refresh(self, buckets: Sequence[int] | None = None) -> None:
        """Recompute the latest rows of ``buckets`` (all by default) from the log."""
        log = self._rows(self.log_path, "bucket", "batch")
        if buckets is not None:
            log = log.where(F.col("bucket").isin(list(buckets)))
        self._write_partitions(self._latest(log), self.current_path, ["bucket"])

    def read(self) -> DataFrame:
        """The latest row of every key merged so far."""
        return self._rows(self.current_path, "bucket").select(*self.columns)
