"""Structured Streaming over the ratings log.

* :func:`incremental_load` moves ratings files into a table in bounded
  micro-batches. The file sink and the checkpoint
  make it exactly-once: a stopped load restarted on the same checkpoint
  resumes where it left off, adding no row twice and losing none.
* :func:`stream_rating_counts` keeps the per-film rating distribution
  current. Each micro-batch writes the counts of its own rows to a partition
  named for the batch, so its work follows the batch's size, a late row still
  counts, and a batch replayed after a failure replaces its own counts.
  :func:`read_rating_counts` adds the batches up.
* :func:`update_current_ratings` keeps each viewer's latest rating of each film
  in a table, and the rows it cannot use in another.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import combine
from marquee.plans import films, rules
from marquee.sources.tables import TableStore, fresh_dir, join_path

log = logging.getLogger(__name__)

#: Bytes of new files up to which they form one batch. Starting and committing a batch takes seconds however
#: small it is, so with a batch for each file the files' number would decide the time.
BATCH_BYTES = 256 << 20


def as_glob(path: str) -> str:
    """``path`` as a glob matching exactly itself.

    A stream's file source takes a folder or a glob; a glob lets one path
    name either a single Parquet file or a folder of part files.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Ratings files at ``source`` as a stream of bounded batches.

    A batch takes in files up to :data:`BATCH_BYTES`, at least one, or
    ``max_files_per_trigger`` files if that is given.
    ``fmt`` is ``parquet`` or ``csv``. CSV files have a header; a line with a
    missing or surplus field or unreadable number fails the load.
    """
    reader = spark.readStream.schema(rules.RATINGS_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.format(fmt).load(as_glob(source))


def start_incremental_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start appending converted ratings from ``source`` to the table at ``target``."""
    stream = films.ratings_with_time(ratings_stream(spark, source, max_files_per_trigger, fmt))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.outputMode("append").start()


def _table_rows(spark: SparkSession, target: str) -> int:
    """Rows in the table at ``target``, from its files' footers; 0 while it has no committed file."""
    try:
        return spark.read.parquet(target).count()
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0
        raise


def incremental_load(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> int:
    """Load everything not yet loaded, then stop; returns the rows that this run added to the table."""
    before = _table_rows(spark, target)
    query = start_incremental_load(spark, source, target, checkpoint, max_files_per_trigger, available_now=True, fmt=fmt)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    added = _table_rows(spark, target) - before
    log.info("loaded %d ratings into %s", added, target)
    return added


def load_ratings_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``ratings`` from the input folder in bounded batches; read the table back."""
    work = fresh_dir(spark, "ratings-incremental")
    target, checkpoint = join_path(work, "ratings"), join_path(work, "checkpoint")
    incremental_load(spark, join_path(tables_dir, "ratings.parquet"), target, checkpoint)
    return spark.read.parquet(target)


def start_rating_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start adding each batch's rating counts to the table at ``target``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = combine.group_count(batch, ["movieId", "rating"], "userId")
        counts.write.mode("overwrite").parquet(join_path(target, f"batch={batch_id}"))

    writer = ratings_stream(spark, source, max_files_per_trigger).writeStream
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_rating_counts(spark: SparkSession, target: str) -> DataFrame:
    """The rating distribution per film over all batches counted so far."""
    total = spark.read.parquet(target).groupBy("movieId", "rating").agg(F.sum("count").alias("count"))
    return combine.pivot_counts(total, "movieId", "rating", "count", rules.RATING_VALUES, rules.RATING_PREFIX)


def stream_rating_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all available ratings, then return the distribution."""
    query = start_rating_counts(spark, source, target, checkpoint, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_rating_counts(spark, target)


def rating_counts_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating distribution per film, kept by a streaming query over ``ratings``."""
    work = fresh_dir(spark, "rating-counts-stream")
    return stream_rating_counts(
        spark, join_path(tables_dir, "ratings.parquet"), join_path(work, "counts"), join_path(work, "checkpoint")
    )


CURRENT_TABLE, REJECTED_TABLE = "current_ratings", "ratings_rejected"


def update_current_ratings(spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all new ratings from ``source`` and return table ``current_ratings``.

    Two queries read the stream. One appends unusable rows, unchanged, to table
    ``ratings_rejected``. The other writes each batch's newest ratings to a
    folder named for the batch, so a batch replayed after a stop replaces its own
    rows. The table is then made from all batches: a late row never hides a newer
    one, and a stop at any point is mended by the next run.
    """
    changes = store.location(f"{CURRENT_TABLE}_changes")

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        films.newest_ratings(batch).write.mode("overwrite").parquet(join_path(changes, f"batch={batch_id}"))

    ratings = ratings_stream(spark, source, max_files_per_trigger)
    rejected = ratings.where(~films.usable_rating()).writeStream.format("parquet").option("path", store.location(REJECTED_TABLE))
    usable = ratings.where(films.usable_rating()).writeStream.foreachBatch(keep_newest)
    for name, writer in ((REJECTED_TABLE, rejected), (CURRENT_TABLE, usable)):
        query = writer.option("checkpointLocation", join_path(checkpoint, name)).trigger(availableNow=True).start()
        query.awaitTermination()
    newest = films.newest_ratings(spark.read.schema("userId long, movieId long, rating double, timestamp long").parquet(changes))
    store.write(films.ratings_with_time(newest).withColumnRenamed("timestamp", "rated_at"), CURRENT_TABLE, "replace")
    return store.read(spark, CURRENT_TABLE)


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's current rating of each film, kept by streaming queries over ``ratings``."""
    work = fresh_dir(spark, "current-ratings")
    return update_current_ratings(spark, join_path(tables_dir, "ratings.parquet"), TableStore(root=work), join_path(work, "checkpoint"))
