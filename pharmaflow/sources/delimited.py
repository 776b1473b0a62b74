"""Delimited text in and out: headed or headerless CSV, custom delimiters, exported row indexes.

Schemas are always declared. What ``write_delimited`` writes, ``read_delimited`` returns exactly:
quotes are doubled, backslashes and blanks are kept, values may hold line breaks of any kind, and
NULL (nothing between the delimiters) differs from empty text (a pair of quotes). In extracts from
elsewhere an empty field therefore reads as NULL, which is what it means there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for empty text while a file is read: two private-use characters around a word.
_EMPTY = "\ue000empty\ue001"
# A file with quoted line breaks can't be split, so large tables are written as many files.
ROWS_PER_FILE = 1_000_000


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True,
                   index_col: str | None = None, mode: str = "PERMISSIVE", line_breaks: bool = True) -> DataFrame:
    """Read delimited text with a declared schema; quoted values may hold delimiters and line breaks.

    ``index_col`` names a leading, unnamed column of an exported row index: it is kept under
    that name as an explicit sequence column (Spark has no row order of its own). Pass a schema
    that starts with that column. Headerless files take their column names from the schema.
    Every file is read by one task, and records end with a newline. ``line_breaks=False`` is for files
    without line breaks inside values: large ones are split, and records may end with CRLF, too.
    """
    reader = spark.read.schema(schema).options(sep=sep, header=header, mode=mode, multiLine=line_breaks,
                                               emptyValue=_EMPTY, **_TEXT_OPTIONS)
    if line_breaks:  # otherwise the first break found, even one inside a value, is taken for all
        reader = reader.option("lineSep", "\n")
    df = reader.csv(path)
    texts = {f.name: F.when(F.col(f"`{f.name}`") == _EMPTY, "").otherwise(F.col(f"`{f.name}`"))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    df = df.withColumns(texts) if texts else df
    return df if index_col is None else df.withColumnRenamed(schema.fieldNames()[0], index_col)


def with_index_column(schema: T.StructType, name: str = "row_index") -> T.StructType:
    """A schema with a leading bigint column for an exported row index."""
    return T.StructType([T.StructField(name, T.LongType(), True), *schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, index_col: str | None = None,
                    mode: str = "overwrite") -> None:
    """Write delimited text, by default with a header; an explicit index column can be written first."""
    out = df if index_col is None else df.select(index_col, *[c for c in df.columns if c != index_col])
    (out.write.mode(mode).options(sep=sep, header=header, maxRecordsPerFile=ROWS_PER_FILE, **_TEXT_OPTIONS)
     .csv(path))


def _line(df: DataFrame) -> F.Column:
    """A row as one comma-delimited record: text in quotes, NULL as nothing."""
    def field(f: T.StructField) -> F.Column:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(value.cast("string"), F.lit(""))

    return F.concat_ws(",", *[field(f) for f in df.schema.fields])


def write_files(tables: dict[str, DataFrame], folder: str, order_by: str) -> None:
    """Write each table as one whole file ``<folder>/<name>`` with a header, sorted by ``order_by``, for hand-off.

    A file is written by one task, which sorts on disk as needed. All files are completed beside the
    folder's own before the first one is switched in, so a failed run leaves the earlier files as
    they were. An empty table gives a file with a header alone. ``read_delimited`` reads them back.
    """
    spark = next(iter(tables.values())).sparkSession
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    building = f"{folder.rstrip('/')}/.building-{uuid.uuid4().hex}"
    for name, df in tables.items():
        header = spark.range(1).select(F.lit(0).alias("kind"), F.lit(None).cast(df.schema[order_by].dataType).alias("key"),
                                       F.lit(",".join(df.columns)).alias("line"))
        lines = header.unionByName(df.select(F.lit(1).alias("kind"), F.col(order_by).alias("key"), _line(df).alias("line")))
        lines.repartition(1).sortWithinPartitions("kind", "key").select("line").write.text(f"{building}/{name}")
    store = fs.Path(building).getFileSystem(conf)
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    for name in tables:
        part = next(f.getPath() for f in store.listStatus(fs.Path(f"{building}/{name}")) if f.getPath().getName().startswith("part-"))
        target = store.makeQualified(fs.Path(f"{folder.rstrip('/')}/{name}"))
        fs.FileContext.getFileContext(target.toUri(), conf).rename(store.makeQualified(part), target, overwrite)
    store.delete(fs.Path(building), True)


def distinct_headers(spark: SparkSession, path: str) -> DataFrame:
    """The distinct first lines of the text files under ``path``, one row per header and its files.

    Used to check that files share the same ordered columns before they are stacked by position.
    """
    lines = spark.read.text(path).withColumn("file", F.input_file_name())
    first = lines.groupBy("file").agg(F.first("value").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
