"""Structured Streaming jobs over arriving documents.

Documents are read as a file stream (new Parquet files in a folder), in micro-batches of any size. Progress lives in the query's checkpoint,
so a stopped job resumes where it left off. Each job's result is independent of
how the input is split into micro-batches:

* ``dedup_stream``            first arrival of every (collection, _id), kept in
                              streaming state without a watermark, appended to a
                              file sink (exactly once through the sink's log)
* ``daily_latest_stream``     each batch is merged into the keyed daily table;
                              late documents update their past day
* ``latest_per_series_stream``each batch adds its latest document of every series
* ``validation_stream``       distinct documents are checked and appended, by batch
                              and outcome, to a table of clean and failing ones
* ``snapshot_stream``         streaming state keeps the latest document of each catalogue
                              series; every batch publishes the snapshot record
* ``dashboard_stream``        the same, publishing the dashboard table

A batch that is run again after a failure changes no result, and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dashboard as board
from marketlake.operators import snapshot
from marketlake.operators.ranking import latest_first, latest_per_key
from marketlake.operators.validation import validate
from marketlake.plans import lake
from marketlake.schemas import OBSERVATION_SCHEMA
from marketlake.session import new_work_dir, reliable_checkpoint
from marketlake.sources.tables import normalise_observations, read_catalogue, read_instruments, read_stored

LATEST_SCHEMA = "series string, _id string, date timestamp, close double, rate double, unit_name string"

FILES_PER_BATCH_CONF = "marketlake.streaming.filesPerBatch"


def observation_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Documents arriving as Parquet files in ``source``, a folder or a path pattern.

    A micro-batch takes at most ``files_per_batch`` new files (by default the
    session setting ``marketlake.streaming.filesPerBatch``, else 1000): enough for a
    cluster to work on at once, while one batch stays bounded.
    """
    if files_per_batch is None:
        files_per_batch = int(spark.conf.get(FILES_PER_BATCH_CONF, "1000"))
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return normalise_observations(reader.parquet(source))


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer, process everything available now, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Append the first arrival of every document to ``output``; later copies are dropped."""
    stream = observation_stream(spark, source).dropDuplicates(["collection", "_id"])
    run_to_end(stream.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(output)


def daily_latest_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the latest document per series and UTC day in ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        lake.merge_daily_batch(table, batch)

    run_to_end(observation_stream(spark, source).writeStream.foreachBatch(merge), checkpoint)
    return lake.read_daily_table(spark, table)


def latest_per_series_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the latest document of every series in ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = snapshot.latest_documents(batch).select("series", "_id", "date", "close", "rate", "unit_name")
        latest.write.mode("append").parquet(table)

    run_to_end(observation_stream(spark, source).writeStream.foreachBatch(merge), checkpoint)
    return latest_per_key(read_stored(spark, table, LATEST_SCHEMA), ["series"], latest_first())


def validation_stream_job(spark: SparkSession, source: str, instruments: DataFrame, output: str,
                          checkpoint: str) -> DataFrame:
    """Check every distinct document once; write clean and quarantined ones per batch."""
    registry = instruments.select("collection", "shape")

    def check(batch: DataFrame, batch_id: int) -> None:
        lake.write_validated(validate(batch, registry), output, batch_id)

    stream = observation_stream(spark, source).dropDuplicates(["collection", "_id"])
    run_to_end(stream.writeStream.foreachBatch(check), checkpoint)
    return lake.quarantine_of(spark, output)


def publish(result: DataFrame, path: str, batch_id: int) -> None:
    """Add ``result``, a small table, as what holds after a batch. It is a single file, so
    readers see all of it or nothing."""
    result.coalesce(1).withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(path)


def published(like: DataFrame, path: str) -> DataFrame:
    """What the newest batch published at ``path``; ``like`` itself, if none has yet.

    A batch that was run again has published the same rows again, so repeats are dropped.
    """
    table = read_stored(like.sparkSession, path, f"{like.schema.toDDL()}, batch bigint")
    newest = table.agg(F.max("batch")).first()[0]
    return like if newest is None else table.where(F.col("batch") == newest).drop("batch").distinct()


def _publishing_job(spark: SparkSession, source: str, catalogue: DataFrame, path: str, checkpoint: str,
                    result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Publish ``result`` of the catalogue's latest quotes at ``path`` after every batch."""
    series = [e["series"] for e in snapshot.catalogue_entries(catalogue)]

    def refresh(latest: DataFrame, batch_id: int) -> None:
        # At most a row for each catalogue series; reading them again would run the batch again.
        publish(result(snapshot.quote_projection(reliable_checkpoint(latest), catalogue)), path, batch_id)

    latest = snapshot.running_latest(observation_stream(spark, source), series)
    run_to_end(latest.writeStream.outputMode("complete").foreachBatch(refresh), checkpoint)
    nothing = snapshot.running_latest(spark.createDataFrame([], OBSERVATION_SCHEMA), series)
    return published(result(snapshot.quote_projection(nothing, catalogue)), path)


def snapshot_stream_job(spark: SparkSession, source: str, catalogue: DataFrame, root: str) -> DataFrame:
    """Keep the latest snapshot record current in ``root``/snapshot."""
    entries = snapshot.catalogue_entries(catalogue)
    return _publishing_job(spark, source, catalogue, f"{root}/snapshot", f"{root}/checkpoint",
                           lambda quotes: snapshot.snapshot_record(quotes, entries))


def dashboard_stream_job(spark: SparkSession, source: str, catalogue: DataFrame, root: str) -> DataFrame:
    """Keep the dashboard table current in ``root``/dashboard."""
    return _publishing_job(spark, source, catalogue, f"{root}/dashboard", f"{root}/checkpoint",
                           lambda quotes: board.dashboard_table(catalogue, quotes))


def table_source(folder: str) -> str:
    """The observations of a table folder as a stream source. Streams take folders or
    patterns; this pattern matches the table as a single file and as a folder of part files."""
    return f"{folder}/observations.parque[t]"


def dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the folder's observations streamed and emitted once."""
    root = new_work_dir(spark, "dedup_stream")
    return dedup_stream_job(spark, table_source(folder), f"{root}/out", f"{root}/checkpoint")


def daily_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations streamed into the keyed daily table."""
    root = new_work_dir(spark, "daily_latest_stream")
    return daily_latest_stream_job(spark, table_source(folder), f"{root}/table", f"{root}/checkpoint")


def latest_per_series_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations streamed into the latest-per-series table."""
    root = new_work_dir(spark, "latest_per_series_stream")
    return latest_per_series_stream_job(spark, table_source(folder), f"{root}/table", f"{root}/checkpoint")


def validation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations streamed through validation; returns the quarantine."""
    root = new_work_dir(spark, "validation_stream")
    return validation_stream_job(spark, table_source(folder), read_instruments(spark, folder), f"{root}/table",
                                 f"{root}/checkpoint")


def snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations streamed into the published latest snapshot."""
    root = new_work_dir(spark, "snapshot_stream")
    return snapshot_stream_job(spark, table_source(folder), read_catalogue(spark, folder), root)


def dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations streamed into the published dashboard table."""
    root = new_work_dir(spark, "dashboard_stream")
    return dashboard_stream_job(spark, table_source(folder), read_catalogue(spark, folder), root)



# DuckDB statements of what the streams above return once every document has
# arrived, over the tables registered as views under their names; the tests
# compare each stream with its statement.

DEDUP_STREAM_SQL = """
SELECT DISTINCT collection, _id, date, open, high, low, close, volume, rate, unit_name, type, country,
       source, series_id
FROM observations
"""

LATEST_PER_SERIES_STREAM_SQL = """
SELECT series, _id, date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate,
       unit_name
FROM (SELECT lower(collection) AS series, *,
             row_number() OVER (PARTITION BY lower(collection)
                                ORDER BY date DESC NULLS LAST, _id DESC) AS rn
      FROM observations) AS t
WHERE rn = 1
"""
