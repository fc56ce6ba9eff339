"""Keep the conflicts table current as raw dispute rows arrive, in batches or as a stream.

The store holds the latest revision of every raw (disno, statea, stateb,
year); the conflicts table is the cleaning of that store. Because the
latest revision is chosen by a total order (release, recorded time, then
the row's values), the result is the same whatever the batch split, the
arrival order, or a batch merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from disputelens.functions.numeric import log_scale
from disputelens.operators.cleaning import clean_conflicts, revision_order
from disputelens.operators.conflicts import SIDES
from disputelens.schemas import CONFLICTS, DISPUTE_DYADS, DISPUTE_ROW_KEY
from disputelens.streaming.store import RevisionStore


def dispute_store(spark: SparkSession, path: str) -> RevisionStore:
    """The store of latest raw dispute revisions at ``path``."""
    return RevisionStore(
        spark, path, DISPUTE_ROW_KEY, revision_order(), DISPUTE_DYADS
    )


def merge_dispute_batch(store: RevisionStore, *batches: DataFrame) -> None:
    """Merge one or more batches of raw dispute rows; a newer revision replaces an older one."""
    store.merge(*batches)


def current_conflicts(store: RevisionStore, countries: DataFrame, unique: bool = False) -> DataFrame:
    """The clean conflicts table of everything merged so far."""
    return clean_conflicts(store.read(), countries, unique)


def merge_releases(
    spark: SparkSession, raw: DataFrame, store_path: str, countries: DataFrame, unique: bool = False
) -> DataFrame:
    """Merge raw rows release by release, as they would be delivered, and return the conflicts.

    The releases present in ``raw`` (a handful of numbers) are listed, and
    each is filed as its own batch, oldest first. As all of them are at hand,
    the years they touch are recomputed once, not after every release.
    """
    store = dispute_store(spark, store_path)
    releases = [r["release"] for r in raw.select("release").distinct().orderBy("release").collect()]
    merge_dispute_batch(store, *[raw.where(F.col("release") == release) for release in releases])
    return current_conflicts(store, countries, unique)


def start_dispute_ingest(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint_location: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream raw dispute files from ``source`` into the store; progress survives restarts.

    A micro-batch replayed after a restart has the same rows, so it overwrites
    its own earlier files instead of adding to them. With
    ``available_now`` the query processes what has arrived and then stops.
    """
    reader = spark.readStream.schema(DISPUTE_DYADS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    store = dispute_store(spark, store_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_dispute_batch(store, batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_involvement_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep distinct-conflict counts per state current while conflict rows stream in.

    (state, conflict) pairs are de-duplicated in streaming state, so a row
    repeated in a later batch changes nothing; each micro-batch writes the
    complete counts to ``sink``. The checkpoint holds both the progress and
    the de-duplication state, so a restart resumes without double counting.
    """
    reader = spark.readStream.schema(CONFLICTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    pairs = rows.select(
        "Conflict_ID", F.explode(F.array(*[F.col(s) for s in SIDES])).alias("Statecode")
    ).where(F.col("Statecode").isNotNull())
    counts = pairs.dropDuplicates(["Statecode", "Conflict_ID"]).groupBy("Statecode").agg(
        F.count("*").alias("Total_Conflicts")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_involvement(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published counts, with the log scale of the map."""
    counts = spark.read.parquet(sink)
    return counts.select(
        "Statecode", F.col("Total_Conflicts").cast("bigint").alias("Total_Conflicts"),
        log_scale("Total_Conflicts").alias("Log_Conflicts"),
    )
