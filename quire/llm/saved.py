"""Intermediate tables in the shared folder, and lookups that withstand hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import scratch_path

# A key is hot if it has at least one row in HOT_SHARE, so there are at most HOT_SHARE such keys.
HOT_SHARE = 1000
MAX_FILTER_ROWS = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    What follows reads the table instead of computing it again, also after the loss
    of an executor. The folder stays, since later work may still read it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_one(rows: DataFrame) -> Column:
    """All columns of ``rows`` as one struct, safe from clashes with the names of added columns."""
    return F.struct(*(F.col(f"`{c}`") for c in rows.columns))


def look_up(rows: DataFrame, by: str, facts: DataFrame, key: str, n_rows: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``facts`` whose string ``key`` equals ``by``; null where there is none.

    ``facts`` has one row per key, with its number of rows in ``n_rows``; ``total`` is
    their sum. The at most :data:`HOT_SHARE` hot keys are broadcast, and only rows with
    other keys are matched by a shuffle, so no key puts many rows in one task.
    """
    others = [c for c in facts.columns if c != key]
    hot = F.col(n_rows) * HOT_SHARE >= F.lit(total)
    few = facts.where(hot).select(F.col(key).alias("_hot"), F.struct(*others).alias("_hot_facts"))
    rest = facts.where(~hot).select(F.col(key).alias("_cold"), F.struct(*others).alias("_cold_facts"))
    met = rows.join(F.broadcast(few), F.col(by) == F.col("_hot"), "left")
    # Rows that need no second match get values of their own, which spread them over the tasks.
    served = F.col("_hot").isNotNull() | F.col(by).isNull()
    alone = F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string"))
    met = met.withColumn("_rest", F.when(served, alone).otherwise(F.col(by)))
    met = met.join(rest, F.col("_rest") == F.col("_cold"), "left")
    found = F.coalesce("_hot_facts", "_cold_facts")
    return met.select(*rows.columns, *(found[c].alias(c) for c in others))


def split_by_membership(rows: DataFrame, key: str, members: DataFrame, member: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the ``members``, and those for which it surely isn't.

    A saved table of members is hashed into bits, 64 to a row, of which at most
    :data:`MAX_FILTER_ROWS` rows are broadcast. More members mean more chance hits among
    the first rows, never a miss, and neither part is shuffled.
    """
    n_rows = min(MAX_FILTER_ROWS, 1 << max(8, (members.count() // 4).bit_length()))

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(64 * n_rows))

    at = members.select(place(member).alias("at"))
    bits = at.groupBy(F.shiftright("at", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("_bits"))
    own = F.call_function("shiftleft", F.lit(1).cast("bigint"), place(key).bitwiseAND(F.lit(63)).cast("int"))
    met = rows.join(F.broadcast(bits), F.shiftright(place(key), 6) == F.col("_word"), "left")
    maybe = F.coalesce(F.col("_bits").bitwiseAND(own) != 0, F.lit(False))
    return met.where(maybe).select(rows.columns), met.where(~maybe).select(rows.columns)
