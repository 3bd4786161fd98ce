"""Plain text files in and out: corpora, stop lists and ``key<TAB>value`` results.

Text goes through ``read.text`` and ``write.text`` rather than the CSV reader,
which would swallow tabs after quotes and escape quotes on the way out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import path_exists


def refuse_hidden_files(spark: SparkSession, path: str) -> None:
    """Fail if Spark would leave out files below ``path``: those in or under names that start with ``_`` or ``.``.

    Empty files, such as the mark of a finished write, don't matter. Looks at one level of folders at a time.
    """
    jvm = spark.sparkContext._jvm
    level = path.rstrip("/")
    fs = jvm.org.apache.hadoop.fs.Path(level).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/*")):
        for found in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/{{_,.}}*")) or []:
            if found.isDirectory() or found.getLen():
                raise ValueError(f"rename this file or folder, which Spark does not read: {found.getPath()}")
        level += "/*"


def scan_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the files in ``paths``, those in subfolders included: ``text``.

    Lines end with LF, CR or both. A byte order mark that opens a file is not text.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for path in paths:
        refuse_hidden_files(spark, path)
    return spark.read.option("recursiveFileLookup", True).text(paths).withColumnRenamed("value", "text")


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of uploaded files with their origin: ``line_id, file_name, line``.

    ``line_id`` is unique and increases with the line's position within its
    file, so the first bad line of a file is the one with the smallest id.
    This is the input the rating and posting parsers take.
    """
    return scan_text(spark, paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.col("text").alias("line"),
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below ``folder`` with each file's path from there: ``file_name, text``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # Spark gives URIs, in which a plus sign stands for itself.
    full = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    start = F.locate(f"{root.rstrip('/')}/", full) + len(root.rstrip("/")) + 1
    return scan_text(spark, folder).select(F.substr(full, start).alias("file_name"), "text")


def scan_corpora(spark: SparkSession, corpus_a: str | Sequence[str], corpus_b: str | Sequence[str]) -> DataFrame:
    """Lines of two corpora read as text and tagged ``A`` and ``B``: ``corpus, text``."""
    return scan_text(spark, corpus_a).withColumn("corpus", F.lit("A")).unionByName(
        scan_text(spark, corpus_b).withColumn("corpus", F.lit("B"))
    ).select("corpus", "text")


def scan_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw stop-list lines: ``line``. Fails when the list cannot be read."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stop list not found: {path}")
    return spark.read.text(path).withColumnRenamed("value", "line")


# A text reader drops one byte order mark from the start of a file, and only there. Keys that start with
# such marks are therefore written with twice as many: both 2n and 2n - 1 of them are read as n.
_MARKS = "^\ufeff+"


def write_key_value(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines. ``errorifexists`` refuses an existing folder.

    Byte order marks at the start of a key are doubled, for :func:`read_key_value`.
    """
    marked = F.concat(F.regexp_extract(key, _MARKS, 0), F.col(key))
    df.select(F.concat_ws("\t", marked, F.col(value).cast("string")).alias("value")).write.mode(
        mode
    ).text(path)


def read_key_value(spark: SparkSession, path: str, key: str = "word", value: str = "n") -> DataFrame:
    """Read ``key<TAB>value`` lines back, splitting at the first tab; the value as a long."""
    parts = F.split(F.col("value"), "\t", 2)
    word = F.get(parts, 0)
    extra = F.expr("marks div 2")
    lines = spark.read.text(path).select(word.alias(key), F.get(parts, 1).cast("bigint").alias(value))
    marked = lines.withColumn("marks", F.length(F.regexp_extract(key, _MARKS, 0)))
    return marked.select(F.when(F.col("marks") > 0, F.substr(key, extra + 1)).otherwise(F.col(key)).alias(key), value)


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write ``user_id<TAB>item:rating,item:rating...`` lines to a new folder, one per row of ``user_id, items``.

    Item ids are URL-encoded, so that they hold no separator and no line break.
    """
    entries = F.transform("items", lambda i: F.concat(F.url_encode(i["item_id"]), F.lit(":"), i["rating"].cast("string")))
    vectors.select(F.concat(F.col("user_id").cast("string"), F.lit("\t"), F.array_join(entries, ",")).alias("value")).write.text(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`write_vectors` saved: ``user_id, items``, each list by item id and rating."""
    fields = F.split("value", "\t")
    entries = F.transform(
        F.split(F.get(fields, 1), ","),
        lambda e: F.struct(
            F.url_decode(F.substring_index(e, ":", 1)).alias("item_id"), F.substring_index(e, ":", -1).cast("double").alias("rating")
        ),
    )
    return spark.read.text(path).select(F.get(fields, 0).cast("bigint").alias("user_id"), F.sort_array(entries).alias("items"))


def write_tuples(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``(key,value)`` lines, the format of a saved pair collection."""
    df.select(
        F.format_string("(%s,%d)", F.col(key), F.col(value).cast("bigint")).alias("value")
    ).write.mode(mode).text(path)


def read_tuples(spark: SparkSession, path: str, key: str = "word", value: str = "n") -> DataFrame:
    """Read ``(key,value)`` lines back; the key may hold any character but a line feed or a carriage return."""
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value),
    )
