"""File sources and sinks: JSON, CSV, Parquet tables and layered snapshots."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.replies import is_object


def files_of(df: DataFrame) -> DataFrame:
    """The ``file`` paths that ``df`` reads, as Spark listed them for it; nothing is listed again or opened."""
    return df.sparkSession.createDataFrame([(re.sub("^file:/+", "file:/", f),) for f in df.inputFiles()], "file string")


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The ``file`` paths in a folder and its sub-folders, as Spark listed them; no file is opened."""
    return files_of(spark.read.text(path, recursiveFileLookup=True))


def files_not_in(spark: SparkSession, path: str, seen: DataFrame) -> list[str]:
    """Paths of the folder's files that the column ``file`` of ``seen`` lacks, as Spark's readers take them."""
    return [unquote(r["file"]) for r in list_files(spark, path).join(seen.select("file"), "file", "left_anti").collect()]


def _whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return texts.select(F.col("_metadata.file_path").alias("file"), "value")


def read_json_dir(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Whole JSON documents, a row for each file: ``file`` and ``doc`` (VARIANT), null if the file holds no JSON object."""
    doc = F.try_parse_json("value")
    return _whole_files(spark, path).select("file", F.when(is_object(doc), doc).alias("doc"))


#: What tells where an element of a JSON array ends: texts, whose signs don't count, brackets and commas.
_JSON_MARKS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},]', re.DOTALL)


def array_elements(text: str) -> Iterator[str]:
    """The text of each element of a JSON array, valid or not; none if the text holds no array."""
    begin = text.find("[") + 1
    if not begin or text[:begin - 1].strip("\ufeff \t\r\n"):
        return
    depth = 0
    for mark in _JSON_MARKS.finditer(text, begin):
        sign = mark[0]
        if sign == "{" or sign == "[":
            depth += 1
        elif depth == 0 and sign in ",]}":
            yield text[begin:mark.start()]
            begin = mark.end()
            if sign != ",":
                return
        elif sign == "}" or sign == "]":
            depth -= 1
    yield text[begin:]


def read_json_objects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The objects in files that hold one JSON array each: ``file``, ``pos`` in the array from 0, ``item`` (VARIANT).

    Every element is read on its own: elements that are no objects or no valid JSON give no
    row, and cost no other element. Neither do empty files and arrays give rows. The last element of
    a file that was cut off is lost. A file must fit one text value (2 GB).
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, text in zip(batch.column("file"), batch.column("value"), strict=True):
                elements = enumerate(array_elements(text.as_py() or ""))
                while some := list(islice(elements, 10_000)):
                    places, values = zip(*some, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()] * len(some)), pa.array(places, pa.int32()), pa.array(values, pa.string())],
                        ["file", "pos", "value"])

    elements = _whole_files(spark, path).mapInArrow(split, "file string, pos int, value string")
    return elements.select("file", "pos", F.try_parse_json("value").alias("item")).where(is_object("item"))


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The folder's CSV files, grouped by their first line."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), F.ltrim(F.col("value"), F.lit("\ufeff")).alias("value"),
        F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return [[unquote(f) for f in g["files"]] for g in groups]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             na_values: Sequence[str] = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")) -> DataFrame:
    """Headed UTF-8 CSV (a byte-order mark is ignored); common missing-value markers become null.

    Columns go by their names: the files of a folder may order them differently, and a file
    that lacks one gives null. With a ``schema``, all files must hold its columns in its order.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8"))
    groups = _files_by_header(spark, path) if schema is None else []
    if schema is not None:
        df = reader.schema(schema).csv(path)
    elif len(groups) < 2:
        df = reader.csv(path)
    else:
        parts = [reader.option("basePath", path).csv(files) for files in groups]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    markers = list(na_values)
    return df.withColumns({
        f.name: F.when(~F.col(f"`{f.name}`").isin(markers), F.col(f"`{f.name}`"))
        for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """JSON Lines in UTF-8; non-ASCII text is written as is, not escaped."""
    writer = df.write.mode(mode).option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def _flat_for_csv(df: DataFrame) -> DataFrame:
    nested = (T.ArrayType, T.MapType, T.StructType, T.VariantType)
    return df.withColumns({f.name: F.to_json(F.col(f"`{f.name}`"))
                           for f in df.schema.fields if isinstance(f.dataType, nested)})


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
              compression: str = "none") -> None:
    """CSV with a header; nested values are written as JSON text, all text with its padding.

    Files hold at most a million rows, since one task reads a whole file if it is compressed.
    """
    writer = _flat_for_csv(df).write.mode(mode).option("header", True).option("escape", '"')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer = writer.option("compression", compression).option("maxRecordsPerFile", 1_000_000)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    """Write a table in ``fmt`` (parquet by default), optionally partitioned."""
    if fmt == "csv":
        write_csv(df, path, partition_by, mode)
        return
    if fmt == "json":
        write_json(df, path, partition_by, mode)
        return
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of an appended layer; columns added later read as null on old rows."""
    return spark.read.format(fmt).option("mergeSchema", True).load(path)


def append_evolving(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a batch; new columns join the schema when the layer is read back."""
    df.write.mode("append").format(fmt).save(path)


def layer_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


# Snapshot layers: every version is a complete table in its own folder, and a small
# append-only version log names the committed ones. Readers take the newest committed
# version, so a job may read the current version while it writes the next one.

def _version_log(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot under ``root``, or None."""
    try:
        log = spark.read.parquet(_version_log(root))
    except AnalysisException:
        return None
    newest = log.orderBy(F.col("version").desc()).select("path").limit(1).collect()
    return newest[0]["path"] if newest else None


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    path = latest_snapshot(spark, root)
    return None if path is None else spark.read.format(fmt).load(path)


def overwrite_layer(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the layer's new version (rows and schema replaced) and commit it."""
    log = _version_log(root)
    try:
        previous = spark.read.parquet(log).agg(F.max("version")).collect()[0][0] or 0
    except AnalysisException:
        previous = 0
    version = previous + 1
    path = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}"
    write_table(df, path, partition_by=partition_by, mode="errorifexists", fmt=fmt)
    commit = spark.createDataFrame([(version, path)], "version long, path string")
    commit.coalesce(1).write.mode("append").parquet(log)
    return path


def replaced_versions(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Folders of all but the newest ``keep`` versions, oldest first, for whoever cleans the storage.

    Nothing is deleted here: only the caller knows whether a reader still uses an old version.
    """
    log = spark.read.parquet(_version_log(root)).orderBy("version").collect()
    return [r["path"] for r in log[:max(0, len(log) - keep)]]


def publish_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create or replace a catalog table (stored at ``path`` when given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
