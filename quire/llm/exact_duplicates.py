"""Exact duplicates of whole texts, of which only suspects are shuffled.

A Bloom filter is built in a first pass from the texts' digests: each digest sets
bits in one 64-bit word, and the filter keeps the bits that were set twice or more.
In the second pass a digest whose bits are not all kept is certainly unique, so
its row passes straight through. Only the rest, real copies and a few chance hits,
is shuffled by digest. The filter is a table of words by word number with a fixed
largest size: more texts mean more chance hits, never a different result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.saved import as_one, look_up, saved
from quire.sources.tables import table

WORDS_PER_TEXT = 0.5  # 32 bits for each text, while the filter may grow
MAX_WORDS = 1 << 21  # of the filter: at most 2 million rows of 16 bytes are broadcast


def text_digest(text: Column) -> Column:
    """The SHA-256 digest, in lower-case hexadecimal, of a text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def _word(digest: Column, n_words: int) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") % n_words


def _bits(digest: Column) -> list[Column]:
    """The numbers, from 0 to 63, of the two bits of a digest."""
    return [F.conv(F.substring(digest, at, 2), 16, 10).cast("int") % 64 for at in (13, 15)]


def repeated_bits(digests: DataFrame, digest: str, n_words: int) -> DataFrame:
    """The filter: ``word`` and the ``mask`` of its bits that two or more rows have set."""
    bits = F.array_distinct(F.array(*_bits(F.col(digest))))
    return (
        digests.select(_word(F.col(digest), n_words).alias("word"), F.explode(bits).alias("bit"))
        .groupBy("word", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    )


def with_suspicion(rows: DataFrame, digest: str, digests: DataFrame) -> DataFrame:
    """``rows`` plus ``suspect``: false if no other row of ``digests`` surely has the same ``digest``.

    ``digests`` is a saved table with the digests of all rows.
    """
    wanted = int(digests.count() * WORDS_PER_TEXT)
    n_words = min(MAX_WORDS, 1 << max(10, wanted.bit_length()))
    filter_ = repeated_bits(digests, digest, n_words).withColumnsRenamed({"word": "_word", "mask": "_mask"})
    first, second = (F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in _bits(F.col(digest)))
    own = first.bitwiseOR(second)
    # At most MAX_WORDS rows are broadcast.
    met = rows.join(F.broadcast(filter_), _word(F.col(digest), n_words) == F.col("_word"), "left")
    return met.select(*rows.columns, F.coalesce(F.col("_mask").bitwiseAND(own) == own, F.lit(False)).alias("suspect"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once every run of white space is one
    space; a null text equals an empty one. Of equal texts the row with the smallest
    key stays, and ``keep_id`` is that key, null only if all keys are. Rows that repeat
    a key and its text all count and share one verdict. An empty table gives an empty
    one, and other columns don't matter.
    """
    digests = saved(docs.select(F.col(key), text_digest(F.col(text)).alias("text_sha256")), "text-digests")
    judged = with_suspicion(digests, "text_sha256", digests)
    suspects = judged.where("suspect")
    groups = suspects.groupBy("text_sha256").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = saved(groups, "text-groups")
    n_suspects = groups.agg(F.sum("group_size")).first()[0] or 0
    columns = [key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    unique = judged.where("not suspect").select("*", F.col(key).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    met = look_up(suspects, "text_sha256", groups, "text_sha256", "group_size", n_suspects)
    return met.select(columns).unionByName(unique.select(columns))


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest key.

    Rows that are surely unique pass straight through. Of the others each task first
    keeps one row per text, so a group of copies of any size shuffles one row per task.
    A null text equals an empty one, null keys come last, and of rows that repeat a
    key and its text one stays.
    """
    rows = docs.select(as_one(docs).alias("row"), text_digest(F.col(f"`{text}`")).alias("digest"))
    judged = with_suspicion(rows, "digest", saved(rows.select("digest"), "text-digests"))
    order = F.struct(F.col("row")[key].isNull(), F.col("row")[key])
    first = judged.where("suspect").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return judged.where("not suspect").select("row.*").unionByName(first.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of exact copies."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
