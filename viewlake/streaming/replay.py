"""Raw record streams, read from a landing directory or replayed from an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.sources import files
from viewlake.sources.archive import Archive, row_hash
from viewlake.sources.feeds import Feed
from viewlake.sources.pages import BATCH_BYTES
from viewlake.sources.scratch import create_scratch_folder
from viewlake.streaming.jobs import StreamJob


def record_stream(
    spark: SparkSession, landing_dir: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the feed's Parquet files recursively from ``landing_dir``, about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(feed.raw_schema).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)


def replay(
    archive: Archive,
    job: StreamJob,
    fields: Sequence[str] = (),
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay an archive's records through a streaming job and return the job's result.

    Records are hash-partitioned into deliveries regardless of age, so versions of a key arrive out of
    order. The stream stops after each delivery and resumes from its checkpoint, as a scheduled job
    would. ``fields`` lists the record fields that the job reads, to avoid copying the rest.
    """
    spark = archive.spark
    staging_dir = f"{create_scratch_folder(spark, 'replay')}/waiting"
    landing_dir = create_scratch_folder(spark, "inbox")
    columns = [*fields, "ingest_date"] if fields else job.feed.raw_schema.names
    deliveries_df = archive.records(job.feed).select(
        *columns, F.pmod(row_hash(), F.lit(num_deliveries)).alias("delivery")
    )
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)

    writer = job.writer(record_stream(spark, landing_dir, job.feed)).trigger(
        availableNow=True
    )
    for name in files.list_names(spark, staging_dir):
        if name.startswith("delivery="):
            files.rename(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
            writer.start().awaitTermination()
    return job.result()
