"""Parsing raw posting lines (``type,id,parent,score[,domain]``) with quarantine.

A line splits at every comma and is valid with at least four fields: a 32-bit
type, a 64-bit id, an empty or 64-bit parent and a 64-bit score, each an
optionally signed run of ASCII digits with no spaces. A non-empty fifth field
is the domain as written; an empty or missing one is null. Any type value is
accepted here; the clustering keeps types 1 and 2.

Bad lines are set aside with the first failing check, in the order
``too_few_fields``, ``bad_type``, ``bad_id``, ``bad_parent``, ``bad_score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.parsing import int32_text, int64_text
from quire.sources.rating_lines import fail_on_first_bad_line


def _field(i: int):
    return F.get(F.col("_f"), i)


def _with_reason(lines: DataFrame) -> DataFrame:
    reason = (
        F.when(F.size("_f") < 4, F.lit("too_few_fields"))
        .when(~int32_text(_field(0)), F.lit("bad_type"))
        .when(~int64_text(_field(1)), F.lit("bad_id"))
        .when((_field(2) != "") & ~int64_text(_field(2)), F.lit("bad_parent"))
        .when(~int64_text(_field(3)), F.lit("bad_score"))
    )
    return lines.withColumn("_f", F.split(F.col("line"), ",")).withColumn("reason", reason)


def parse_posting_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid lines as ``line_id, posting_type, id, parent_id, score, domain``."""
    tagged = _with_reason(lines)
    if strict:
        fail_on_first_bad_line(tagged, "posting")
    return tagged.where(F.col("reason").isNull()).select(
        "line_id",
        _field(0).cast("int").alias("posting_type"),
        _field(1).cast("bigint").alias("id"),
        F.nullif(_field(2), F.lit("")).cast("bigint").alias("parent_id"),
        _field(3).cast("bigint").alias("score"),
        F.nullif(_field(4), F.lit("")).alias("domain"),
    )


def quarantine_posting_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines as ``line_id, file_name, line, reason``."""
    return (
        _with_reason(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line", "reason")
    )


def postings_of(parsed: DataFrame) -> DataFrame:
    """Parsed lines as postings: ``id, posting_type, parent_id, score, domain``."""
    return parsed.select("id", "posting_type", "parent_id", "score", "domain")
