"""Reading text files from a folder by name pattern."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.sources.storage import materialize

FILE_NAME = "file_name"
#: Endings of the files that Spark's text reader decompresses.
COMPRESSED = ["bz2", "deflate", "gz", "lz4", "snappy", "zst"]
#: What opening a small file costs, as bytes read; Spark's own guess of 4 MB makes a task of every 32 files.
OPEN_COST = "spark.sql.files.openCostInBytes"
SMALL_FILE_COST = 65_536


def glob_to_like(pattern: str) -> str:
    """A file-name glob where ``*`` matches any characters (``/`` included) as LIKE."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%").replace("?", "_")


def source_path() -> Column:
    """URL-encoded path of the file that a row was read from."""
    return F.col("_metadata.file_path")


def decoded_path(path: Column) -> Column:
    """A ``source_path`` as it is written in storage."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def source_file() -> Column:
    """Path of the file that a row was read from, as it is written in storage."""
    return decoded_path(source_path())


def _name_in(folder: str) -> Column:
    """Path of the file that a row comes from, relative to ``folder``."""
    path = source_file()
    root = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return F.substring(path, F.instr(path, root) + F.lit(len(root)), F.length(path))


def _read_below(spark: SparkSession, folder: str, pattern: str, value: Column, source: str, **options) -> DataFrame:
    """``file_name`` and ``value`` of what a file source reads below ``folder``, for names that match ``pattern``."""
    fixed = re.split(r"[*?]", pattern)[0].rpartition("/")[0]
    path = f"{folder.rstrip('/')}/{fixed}".rstrip("/")
    try:
        files = spark.read.load(path, source, recursiveFileLookup=True, **options)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], f"{FILE_NAME} string, value string")
    return files.select(_name_in(folder).alias(FILE_NAME), value.alias("value")).where(F.col(FILE_NAME).like(glob_to_like(pattern)))


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*", *, whole: bool = False, **options) -> DataFrame:
    """``file_name`` and ``value`` of the files below ``folder`` whose relative name matches ``pattern``.

    ``value`` is one line (only newlines end a line), or with ``whole`` the
    unchanged text of a file. ``*`` in the pattern matches any characters,
    slashes included. Only the folder before its first wildcard is listed; if
    there is none, there are no rows. ``options`` go to Spark's text reader.
    """
    options |= {"wholetext": True} if whole else {"lineSep": "\n"}
    return _read_below(spark, folder, pattern, F.col("value"), "text", **options)


def store_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The rows of ``read_text_files`` with ``whole``, for very many small files: each is opened once and its text stored.

    The text reader looks up a codec for every file, which takes far longer
    than reading a small one. So only compressed files go through it.
    """
    ending = F.substring_index(FILE_NAME, ".", -1)
    packed = F.col(FILE_NAME).contains(".") & ending.isin(COMPRESSED)
    files = _read_below(spark, folder, pattern, F.col("content").cast("string"), "binaryFile")
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, SMALL_FILE_COST)
    try:
        texts = materialize(files.withColumn("value", F.when(~packed, F.col("value"))), "texts")
    finally:
        spark.conf.set(OPEN_COST, before)
    if texts.where("value is null").isEmpty():
        return texts
    unpacked = read_text_files(spark, folder, pattern, whole=True, pathGlobFilter=f"*.{{{','.join(COMPRESSED)}}}")
    return texts.where("value is not null").unionAll(materialize(unpacked, "texts"))
