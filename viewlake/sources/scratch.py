"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, gone when the application ends.

    Only a single-machine session may leave the setting out; it then uses the temporary folder.
    """
    return files.create_temporary_folder(
        spark, _shared_root(spark), f"viewlake-{label}"
    )


def scoped_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Provide a scratch folder that is deleted when the context exits, for long-running applications."""
    return files.short_lived_folder(spark, _shared_root(spark), f"viewlake-{label}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the context.

    Otherwise shuffle files remain until the driver runs garbage collection, and accumulate across steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(
    rows: DataFrame,
    label: str,
    folder: str | None = None,
    partition_by: str | None = None,
    **write_options: str,
) -> DataFrame:
    """Write a DataFrame to Parquet, by default in a new scratch folder, and read it back.

    This durably truncates the lineage and gives downstream steps column pruning and size statistics.
    Setting ``partition_by`` enables partition pruning on that column and moves it to the end of the schema.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, label)}/{label}"
    rows.write.options(**write_options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
