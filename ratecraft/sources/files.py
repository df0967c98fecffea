"""File sources and sinks beyond Parquet: CSV configuration and reports, per-segment
model JSON files, Arrow IPC (Feather) extracts and deliveries in mixed formats.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ratecraft.sources.tables import nans_to_nulls, new_output_dir, require_columns

MOST_READ_TASKS = 10_000
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, columns: list[str] | None = None) -> DataFrame:
    """Header CSV with a declared schema; lines starting with '#' are comments."""
    df = spark.read.schema(schema).option("header", True).option("comment", "#").csv(path)
    return df.select(*columns) if columns else df


def manifest_columns(spark: SparkSession, path: str, name_col: str = "column_name", flag_col: str = "READ_READY",
                     flag_value: str = "YES") -> list[str]:
    """Column names a CSV manifest marks as ready to read (a short configuration list)."""
    m = spark.read.option("header", True).option("comment", "#").csv(path)
    rows = m.where(F.upper(F.trim(F.col(flag_col))) == F.lit(flag_value)).select(name_col).collect()
    return [r[0] for r in rows]


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a report as header CSV files under ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


MODEL_JSON_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("export_date", T.StringType()),
    T.StructField("rebase_factor", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("deviance", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
])


def read_glm_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(model table, term table) from one JSON document per segment; the file stem is the model key."""
    raw = spark.read.schema(MODEL_JSON_SCHEMA).option("multiLine", True).json(path)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1)
    raw = raw.withColumn("model_key", stem)
    models = raw.select("model_key", "model_name", "family", "link", "formula", "export_date", "rebase_factor",
                        "intercept", "deviance", "aic", "n_obs")
    terms = raw.select("model_key", F.explode("coefficients").alias("term", "estimate"))
    return models, terms


def _open_arrow_file(uri: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow IPC file on any store that Arrow knows; only what is read is fetched."""
    local = uri.removeprefix("file:")
    store, path = pa.fs.FileSystem.from_uri(uri) if "://" in local else (pa.fs.LocalFileSystem(), local)
    return pa.ipc.open_file(store.open_input_file(path.replace("%20", " ")))


def _record_batches(batches):
    for batch in batches:
        for path in batch.column("path").to_pylist():
            n = _open_arrow_file(path).num_record_batches
            yield pa.record_batch({"path": pa.array([path] * n, pa.string()), "number": pa.array(range(n), pa.int32())})


def read_arrow_files(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The columns of ``schema`` from Arrow IPC (Feather) files: a file, a folder or a glob on shared storage.

    Files are split by their record batches, so one large file is read by several tasks. Fails if a file lacks a column.
    """
    shape = spark.createDataFrame([], schema).schema
    wanted = to_arrow_schema(shape)

    def run(batches):
        for batch in batches:
            for uri, number in zip(batch.column("path").to_pylist(), batch.column("number").to_pylist(), strict=True):
                rows = _open_arrow_file(uri).get_batch(number)
                yield pa.RecordBatch.from_arrays([rows.column(f.name).cast(f.type) for f in wanted], schema=wanted)

    # Only names are listed here; the content column is never asked for.
    files = spark.read.format("binaryFile").load(path).select("path")
    parts = files.mapInArrow(_record_batches, "path string, number int")
    return parts.repartition(max(1, min(parts.count(), MOST_READ_TASKS))).mapInArrow(run, shape)


@dataclass
class Delivery:
    """Files of one sender: ``kind`` is parquet, csv or feather."""

    name: str
    kind: str
    path: str


def open_delivery(spark: SparkSession, delivery: Delivery, schema: T.StructType) -> DataFrame:
    """A delivery's rows with the types of ``schema``; columns that it lacks are absent.

    Parquet parts may lie in nested folders. CSV has a header, in any order; quotes are doubled inside quoted text, an
    empty field is NULL and a quoted empty one is empty text. Raises what Spark raises if the files can't be opened.
    """
    types = {f.name: f for f in schema.fields}
    if delivery.kind == "parquet":
        rows = spark.read.option("recursiveFileLookup", True).parquet(delivery.path)
    elif delivery.kind == "csv":
        reader = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                    timestampFormat=CSV_TIME, mode="FAILFAST", nullValue="\0")  # stands for empty fields, so that "" stays text
        names = reader.csv(delivery.path).columns
        rows = reader.schema(T.StructType([types.get(n, T.StructField(n, T.StringType())) for n in names])).csv(delivery.path)
    elif delivery.kind == "feather":
        first = spark.read.format("binaryFile").load(delivery.path).select("path").limit(1).mapInArrow(_column_names, "name string")
        names = [r[0] for r in first.collect()]
        rows = read_arrow_files(spark, delivery.path, T.StructType([f for f in schema.fields if f.name in names]))
    else:
        raise ValueError(f"unknown kind of delivery: {delivery.kind}")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in rows.columns])


def _column_names(batches):
    for batch in batches:
        for path in batch.column("path").to_pylist():
            yield pa.record_batch({"name": pa.array(_open_arrow_file(path).schema.names, pa.string())})


@dataclass
class ImportRun:
    path: str  # the imported table
    report_path: str  # per delivery: rows read, or why it was skipped


def import_deliveries(spark: SparkSession, deliveries: list[Delivery], schema: T.StructType, required: Sequence[str],
                      out_dir: str | None = None) -> ImportRun:
    """Import deliveries in different file formats into one typed table with NaN read as NULL.

    A delivery that can't be opened is skipped and reported by name. One that lacks a required column fails the import.
    ``source`` and ``source_format`` tell where a row came from; other columns that a delivery lacks are NULL.
    """
    out_dir = out_dir or new_output_dir(spark, "import")
    report = []
    for d in deliveries:
        try:
            rows = open_delivery(spark, d, schema)
        except (PySparkException, Py4JJavaError) as e:
            report.append((d.name, d.kind, None, str(e).splitlines()[0][:500]))
            continue
        require_columns(rows, required, f"delivery {d.name}")
        rows = nans_to_nulls(spark.createDataFrame([], schema).unionByName(rows, allowMissingColumns=True))
        path = f"{out_dir}/table/source={d.name}"
        rows.withColumn("source_format", F.lit(d.kind)).write.parquet(path)
        report.append((d.name, d.kind, spark.read.parquet(path).count(), None))
    spark.createDataFrame(report, "delivery string, kind string, rows bigint, skipped string").write.parquet(f"{out_dir}/report")
    if all(r[2] is None for r in report):
        raise ValueError(f"no delivery could be read: {[r[0] for r in report]}")
    return ImportRun(f"{out_dir}/table", f"{out_dir}/report")
