"""Loading the input tables of a folder, reading only the columns each job needs.

Every job reads Parquet through ``spark.read`` so that Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` (``<dir>/<name>.parquet``), optionally projected."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both corpora: ``line_id, corpus, text``."""
    return table(spark, tables_dir, "corpus_lines", "line_id", "corpus", "text")


def stopword_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the stop list: ``line``."""
    return table(spark, tables_dir, "stopword_lines", "line")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings: ``user_id, item_id, rating``."""
    return table(spark, tables_dir, "ratings", "user_id", "item_id", "rating")


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating file lines: ``line_id, file_name, line``."""
    return table(spark, tables_dir, "rating_lines", "line_id", "file_name", "line")


def rec_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users to recommend for: ``user_id`` (may repeat)."""
    return table(spark, tables_dir, "rec_targets", "user_id")


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed postings: ``id, posting_type, parent_id, score, domain``."""
    return table(spark, tables_dir, "postings", "id", "posting_type", "parent_id", "score", "domain")


def posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posting export lines: ``line_id, file_name, line``."""
    return table(spark, tables_dir, "posting_lines", "line_id", "file_name", "line")


def domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered topic list: ``position, domain``."""
    return table(spark, tables_dir, "domains", "position", "domain")
