"""From raw documents to the token ids of a training mix.

Each stage reads what the one before has written, so a run that stops can go on from
the last finished folder, and no stage computes another one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.bpe import encode_and_decode, read_vocabulary
from quire.llm.exact_duplicates import without_exact_duplicates
from quire.llm.importance import of_good_quality, quality_targets
from quire.llm.mixing import mixed
from quire.llm.near_duplicates import without_near_duplicates
from quire.llm.saved import saved
from quire.sources.tables import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    return of_good_quality(docs, quality_targets(table(spark, sf_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often, and in the order, as the mix of sources uses them."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document and their number, with digests of the ids and of the text they decode to."""
    return encode_and_decode(docs, read_vocabulary(), results=("n_tokens", "ids", "ids_sha256", "decoded_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder of tables; what each of them returns is written and read again.

    Null, empty and blank texts pass as one empty text, which is never mixed in, as it has no words. Repeated
    rows count as exact duplicates. Without documents there are no rows. Further columns don't matter.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
