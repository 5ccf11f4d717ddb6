"""Where jobs keep their tables: history, latest scores, roster, quarantine.

* **Working folder.**  Jobs write under the folder the cluster names in
  ``spark.checkpoint.dir``, a shared location every executor can reach.  Only
  a local-mode session without that setting gets a fresh temporary folder,
  which is then registered as its checkpoint folder.
* **Batches** (history, consumer records) are Parquet partitioned by
  ``batch_id`` and attempt.  Each write of a batch is a new attempt, and
  readers see only the newest finished one.  A retried or rerun batch thus
  replaces all of its earlier output, also dates it no longer holds.
  Repeated keys across batches are resolved on read.
* **Versioned tables** (latest scores, compacted history, roster) are
  written to a new folder each time.  After the write has succeeded a line
  naming the folder is appended to the table's ``commits`` log, and readers
  follow the newest line, so readers of the previous version are never
  disturbed and switch only after a write has succeeded.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from chatlens.sources import schemas

CHECKPOINT_CONF = "spark.checkpoint.dir"


def working_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="chatlens-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the working root."""
    return f"{working_root(spark)}/chatlens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder (survives executor loss)."""
    working_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_side_output(df: DataFrame, path: str) -> None:
    """Write a side output (quarantine, unanswerable requests) to ``path``.

    The path is a fresh folder of one run, so a plain write suffices; a
    retried task or job rewrites the same folder.
    """
    df.write.mode("overwrite").parquet(path)


def write_run_table(df: DataFrame, path: str, schema: StructType,
                    sort_by: list[str] | None = None) -> DataFrame:
    """Write a table into a run's own fresh folder and return it read back.

    For tables that no other reader follows while they are written, so no
    versioning is needed; a retried job rewrites the same folder.
    """
    out = df.select(*schema.fieldNames())
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table_version(df: DataFrame, root: str, schema: StructType,
                        partition_by: list[str] | None = None,
                        sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root``; return that version."""
    path = write_version(df.select(*schema.fieldNames()), root, partition_by, sort_by)
    return (df.sparkSession.read.schema(schema).option("basePath", path).parquet(path)
            .select(*schema.fieldNames()))


# ----------------------------------------------------------------- batches

_ATTEMPT_SCHEMA = "batch_id LONG, attempt STRING"


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: str, schema: StructType | None = None) -> DataFrame | None:
    """Store ``rows`` as the whole output of one batch of the table at ``path``.

    With the table's ``schema``, returns what was stored, read back.
    """
    spark = rows.sparkSession
    attempt = f"a{time.time_ns():020d}_{uuid.uuid4().hex[:12]}"
    folder = f"{path}/data/batch_id={int(batch_id)}/attempt={attempt}"
    rows.write.partitionBy(partition_by).parquet(folder)
    (spark.createDataFrame([(int(batch_id), attempt)], _ATTEMPT_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{path}/attempts"))
    if schema is not None:
        return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(folder).select(*schema.fieldNames())


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest attempt of every batch of the table at ``path``."""
    newest = (spark.read.schema(_ATTEMPT_SCHEMA).json(f"{path}/attempts")
              .groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    rows = spark.read.schema(StructType([*schema.fields]).add("attempt", "string")).parquet(f"{path}/data")
    return rows.join(newest, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())


def newest_batch(spark: SparkSession, path: str) -> int | None:
    """The greatest batch number stored at ``path`` (None if there is none)."""
    try:
        return spark.read.schema(_ATTEMPT_SCHEMA).json(f"{path}/attempts").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None


def write_history(status: DataFrame, path: str, batch_id: int) -> None:
    """Store status rows as one ``batch_id`` of the history at ``path``.

    Rows are laid out in ranges of ``date, channel``, so a one-channel-one-day
    read touches few files.
    """
    write_batch(status.repartitionByRange("date", "channel", "time").sortWithinPartitions("date", "channel", "time"),
                path, batch_id, "date")


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """Raw history rows at ``path`` (repeats not resolved), explicit schema."""
    return read_batches(spark, path, schemas.STATUS_ARCHIVE)


def write_dated(rows: DataFrame, path: str, only_touched: bool = True) -> None:
    """Write rows partitioned by ``date``; with ``only_touched`` other dates stay."""
    (rows.repartition("date", "channel").sortWithinPartitions("date", "channel", "time")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if only_touched else "static")
     .partitionBy("date").parquet(path))


# ---------------------------------------------------------- versioned tables

_COMMIT_SCHEMA = "version LONG, folder STRING"


def _committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of every committed version, oldest first."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/commits").collect()
    except AnalysisException:
        return []
    return sorted((r.version, r.folder) for r in rows if r.folder)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``root``; returns its folder.

    Each attempt writes to a folder of its own (number and random suffix),
    so a failed attempt is never committed and nothing is overwritten.  Once
    the data write has succeeded, one line naming the folder is appended to
    the ``commits`` table; readers follow the newest line.
    """
    spark = df.sparkSession
    done = _committed_versions(spark, root)
    number = (done[-1][0] + 1) if done else 1
    folder = f"v{number:08d}_{uuid.uuid4().hex[:12]}"
    out = df
    if partition_by:
        out = out.repartition(*partition_by, *(sort_by or [])[:1])
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/data/{folder}")
    (spark.createDataFrame([(number, folder)], _COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{root}/commits"))
    return f"{root}/data/{folder}"


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version under ``root`` (empty if there is none)."""
    versions = _committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    path = f"{root}/data/{versions[-1][1]}"
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


# ------------------------------------------------------------- board resets

RESETS_SCHEMA = "reset_id BIGINT, reset_ts TIMESTAMP, source STRING"


def record_reset(spark: SparkSession, path: str, reset_id: int, at, source: str) -> None:
    """Empty the boards from ``at`` on by appending a row to the resets table.

    History is untouched; boards computed with the resets table count only
    windows that end after the latest reset.
    """
    (spark.createDataFrame([(int(reset_id), at, source)], RESETS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(path))
