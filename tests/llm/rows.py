"""Made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int, vocabulary: int = 2000) -> list[str]:
    """``n`` invented words; the same seed gives the same ones."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}q" for _ in range(n)]


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "one",
    "a b c d",
    "A  b\tc\nd",
    "Ünïcode   and separators \u0085 stay İ 中文 text 🙂 in words, ΑΣ.",
    "<|endoftext|> is a token, <|startoftext|>here too; it's we're 12 345",
    "same line\nsame line\n\nother line\nsame line \n",
    "x" * 5000,
    " ".join(words(30_000, 1)),
    "Und " * 400,
    "nul \0 byte and $$$ *** &&& <b> | #",
]


def documents(spark: SparkSession, texts: list[str | None] = ODD_TEXTS, **more) -> DataFrame:
    """A table of documents with the given texts, numbered from 0, in three sources and none."""
    rows = [(i, t, "en", [None, "s1", "s2", "s3"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text: str | None) -> list[str]:
    return WORD.findall(text or "")
