"""Headed CSV feeds: write and read every column as text, losslessly.

CSV has no NULL and no arrays, so the options below keep the two apart: NULL
is written as an unquoted empty field and '' as a quoted one (""). On reading,
the NULL marker is a control character no feed value holds, so only unquoted
empty fields become NULL while "" stays ''. Values are quoted
with doubled quotes, embedded line breaks survive through multi-line parsing,
and outer white space is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def write_feed_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a feed or catalog table as headed CSV files; arrays become JSON text."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    writer = df.select(*cols).write.mode(mode)
    for k, v in _WRITE_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def write_shard_files(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one headed CSV folder per shard, named by its number (``3.csv``), without the shard column."""
    rows.select(*[F.col(c) if c == shard else F.col(c).cast("string") for c in rows.columns]).write.partitionBy(shard).options(
        **{k: v for k, v in _WRITE_OPTIONS.items() if v is not None}).csv(path)
    spark = rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(f"{shard}="):
            files.rename(status.getPath(), folder.suffix(f"/{name.removeprefix(f'{shard}=')}.csv"))


def read_shard_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All rows of the numbered CSV files or folders below ``path``, each with its ``shard``.

    The files carry no shard column: the number is taken from the name (``3.csv``).
    """
    reader = spark.read.schema(text_schema(columns)).options(recursiveFileLookup="true", **_READ_OPTIONS)
    number = F.regexp_extract("_metadata.file_path", r".*/([0-9]+)\.csv(/[^/]*)?$", 1)
    return reader.csv(path).select(number.cast("int").alias("shard"), *columns)


def read_feed_csv(spark: SparkSession, paths: str | list[str], columns: list[str],
                  drop_index: bool = False) -> DataFrame:
    """Read one or many headed CSV files with a fixed all-text schema.

    ``drop_index`` removes a leading unnamed index column some feeds carry.
    """
    names = ([""] if drop_index else []) + list(columns)
    schema = text_schema(["_index" if n == "" else n for n in names])
    reader = spark.read.schema(schema)
    for k, v in _READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(paths)
    return df.drop("_index") if drop_index else df
