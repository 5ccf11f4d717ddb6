"""Readers of the input tables.

Each table is a Parquet file or folder ``<folder>/<name>.parquet``.  Readers
apply the explicit schema of :mod:`chatlens.sources.schemas`, so only the
columns a query selects are read (column pruning) and filters reach the
Parquet scan (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of input table ``name`` from ``folder`` with its schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Streaming read of table ``name`` from the Parquet files in ``folder``.

    ``file_pattern`` restricts the files picked up (a glob on file names),
    for folders that hold several tables side by side.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_input_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Input table ``name`` of ``folder`` as a stream of its files.

    A table stored as one file is picked out of its folder by name (the file
    stream source reads folders).  Whether it is one file is found from the
    table's file listing, so any file system works.

    All files that are there form one micro-batch, so the result does not
    depend on how the rows are spread over files.  With
    ``max_files_per_trigger`` the watermark moves between batches, and files
    that are not in time order lose rows as late.
    """
    path = table_path(folder, name)
    files = read_table(spark, folder, name).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        return read_table_stream(spark, folder, name, file_pattern=f"{name}.parquet")
    return read_table_stream(spark, path, name, max_files_per_trigger=max_files_per_trigger)


def chat_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_envelopes")


def chat_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_lines")


def directory_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "directory_pages")


def status_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_archive")


def history_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_requests")


def board_resets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "board_resets")
