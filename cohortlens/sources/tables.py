"""Reading the study tables and laying out written tables."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SCHEMAS

OUTPUT_DIR_KEY = "cohortlens.output.dir"


def table_path(data_dir: str, name: str) -> str:
    """Path of a study table stored as ``<name>.parquet`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a study table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def output_root(spark: SparkSession) -> str:
    """Folder that written tables go to.

    ``cohortlens.output.dir`` if set; else a folder under the session's checkpoint directory;
    else one under the SQL warehouse directory. On a cluster the last two are shared storage.
    """
    conf = spark.conf.get(OUTPUT_DIR_KEY, None)
    if conf:
        return conf
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    base = current or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base.rstrip("/"), "cohortlens-tables")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder for one write of table ``name``; earlier writes are left untouched."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_root(spark), name, f"{stamp}-{uuid.uuid4().hex[:12]}")


def export_order(df: DataFrame) -> Column:
    """Position of each row in the export it was read from: (file path, row index in the file).

    Exports carry meaning in their row order where keys repeat (two rows of the same subject,
    event and repeat instance), so it breaks ties the way a reader of the file would. A DataFrame
    that was not read straight from files has no such order, and the value is null.
    """
    try:
        df.select(F.col("_metadata.file_path"), F.col("_metadata.row_index")).schema
    except AnalysisException:
        return F.lit(None).cast("struct<file_path:string,row_index:bigint>")
    return F.struct(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint directory and continue from the copy.

    Used where a plan reads the same intermediate result several times: it is computed once,
    and the lineage a lost executor would have to replay ends here.
    """
    from cohortlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written_copy(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint directory and continue from the files.

    Like :func:`materialize`, for wide tables that later steps read several times: the copy is compressed,
    and each of those steps reads only the columns it needs.
    """
    from cohortlens.session import ensure_checkpoint_dir

    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "copies", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
