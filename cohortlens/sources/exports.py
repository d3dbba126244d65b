"""Readers of the text exports: tab-separated diary calls and comma-separated tables with headers.

Columnar copies of the exports are read with ``read_table``; these readers take the text form
the services hand out and give the same typed columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.sources.schemas import DIARY_CALLS, SCHEMAS
from cohortlens.sources.tables import fresh_path


def read_diary_calls_text(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated diary calls with a header row into the declared call columns.

    Header names are matched without regard to case. Only the empty string is null, so a
    literal ``NA`` stays text. Numbers that do not parse become null instead of failing the
    read; the two text measures stay text, as in the export.
    """
    raw = spark.read.csv(path, sep="\t", header=True, nullValue="", emptyValue=None, escape='"')
    raw = raw.toDF(*[c.lower() for c in raw.columns])
    cols = []
    for f in DIARY_CALLS.fields:
        c = F.col(f.name) if f.name in raw.columns else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string" else c.cast("string").alias(f.name))
    return raw.select(*cols)


#: Quoted fields may hold separators, doubled quotes and line breaks; nothing is trimmed.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_text_export(spark: SparkSession, path: str, schema: T.StructType, names: Mapping[str, str] | None = None) -> DataFrame:
    """Read a comma-separated export with a header line into the columns of ``schema``.

    ``names`` maps the export's field names to columns; other fields keep their names, and those
    that ``schema`` lacks are left out. A column that the export lacks is null, as are empty text
    and numbers that do not parse. Fields may contain line breaks, so each file is read by one
    task: a large export should come as a folder of many files.
    """
    raw = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)
    names = names or {}
    found = {names.get(c, c): c for c in raw.columns}
    columns = []
    for field in schema.fields:
        text = F.nullif(F.col(f"`{found[field.name]}`"), F.lit("")) if field.name in found else F.lit(None).cast("string")
        columns.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def read_site_prescreens(spark: SparkSession, paths: Mapping[str, str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The prescreen exports of all sites, given as site to path, renamed and stacked with their site."""
    schema = SCHEMAS["prescreens"]
    names = dict(cfg.prescreen_fields)
    sites = [read_text_export(spark, path, schema, names).withColumn("site", F.lit(site)) for site, path in paths.items()]
    return reduce(DataFrame.unionByName, sites, spark.createDataFrame([], schema))


def load_exports(spark: SparkSession, paths: Mapping[str, str], site_paths: Mapping[str, str], cfg: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """Write typed tables of the text exports (table name to path) and the sites' prescreens; read them back."""
    tables = {name: read_text_export(spark, path, SCHEMAS[name]) for name, path in paths.items()}
    tables["prescreens"] = read_site_prescreens(spark, site_paths, cfg)
    out = {}
    for name, df in tables.items():
        path = fresh_path(spark, name)
        df.write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def column_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, filled cells, distinct values and characters of each column, empty tables included.

    All columns are counted in one pass over (column, value) pairs, which are combined before they
    are shuffled, so a value that fills most of a column costs no more than a rare one.
    """
    def text(field: T.StructField):
        # Adding zero makes the two zeros of a floating-point column one value.
        value = F.col(f"`{field.name}`")
        return (value + F.lit(0.0) if field.dataType.typeName() in ("double", "float") else value).cast("string")

    cells = [F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in df.schema.fields]
    values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"), F.sum(F.length("value") * F.col("n")).alias("n_characters"),
    )
    columns = [(table_name, f.name, f.dataType.typeName() == "string") for f in df.schema.fields]
    listed = df.sparkSession.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_filled", "n_distinct")]
    characters = F.when(F.col("is_text"), F.coalesce("n_characters", F.lit(0))).cast("bigint")
    return listed.join(counts, "column_name", "left").select("table_name", "column_name", *filled, characters.alias("n_characters"))
