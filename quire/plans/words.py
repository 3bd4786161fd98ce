"""Common-words jobs: which non-stop words two corpora share most.

Corpus A is the ``corpus = 'A'`` rows of ``corpus_lines`` and corpus B the
``'B'`` rows; every row counts, repeated lines included. The stop set is the
distinct lower-cased tokens of ``stopword_lines``. A word's shared score is the
smaller of its two counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import sketches
from quire.operators import words as W
from quire.session import path_exists, reliable_checkpoint, scratch_path
from quire.sources import tables as T
from quire.sources.text_files import (
    read_key_value,
    read_tuples,
    scan_corpora,
    scan_files,
    scan_stopword_lines,
    write_key_value,
    write_tuples,
)

TOP_K = 15


@dataclass(frozen=True)
class TextInputs:
    """Plain-text inputs: folders or files of corpus A and B, and the stop-list file."""

    corpus_a: str | list[str]
    corpus_b: str | list[str]
    stop_list: str


def _inputs(spark: SparkSession, tables_dir: str, text: TextInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Corpus lines and stop set, from the line tables or, when given, from plain text files."""
    if text is not None:
        return scan_corpora(spark, text.corpus_a, text.corpus_b), W.stopword_set(scan_stopword_lines(spark, text.stop_list))
    return T.corpus_lines(spark, tables_dir), W.stopword_set(T.stopword_lines(spark, tables_dir))


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as the word jobs use it: ``word``."""
    return W.stopword_set(T.stopword_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token's count per corpus before stop-word removal: ``corpus, word, n``."""
    return W.word_counts(T.corpus_lines(spark, tables_dir))


def content_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stop word's count per corpus: ``corpus, word, n``."""
    return W.content_word_counts(*_inputs(spark, tables_dir))


def tagged_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stop word's counts in A and B side by side: ``word, n_a, n_b``."""
    return W.tagged_word_counts(*_inputs(spark, tables_dir))


def common_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared non-stop word with the smaller of its counts, unlimited: ``word, n``."""
    return W.common_counts(W.tagged_word_counts(*_inputs(spark, tables_dir)))


def top_words_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most frequent non-stop words of each corpus: ``corpus, rank, word, n``."""
    return W.top_words_per_group(W.content_word_counts(*_inputs(spark, tables_dir)), "corpus", TOP_K)


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, tokens before and after stop-word removal: ``line_id, n_tokens, n_content``."""
    return W.line_token_counts(*_inputs(spark, tables_dir))


def vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared, A-only and B-only vocabulary sizes and token totals, one row."""
    return W.vocabulary_overlap(W.tagged_word_counts(*_inputs(spark, tables_dir)))


def common_words(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = TOP_K, text: TextInputs | None = None
) -> DataFrame:
    """The whole job: top ``k`` shared words saved as ``(word,n)`` lines to a new folder.

    Reads the line tables, or the plain-text corpora and stop list in
    ``text``. Fails before writing anything if ``output_dir`` already exists.
    Returns the saved rows, read back: ``word, n``.
    """
    out = output_dir or scratch_path(spark, "common_words")
    top = W.top_words(W.common_counts(W.tagged_word_counts(*_inputs(spark, tables_dir, text))), k)
    write_tuples(top.coalesce(1).sortWithinPartitions(F.col("n").desc(), "word"), "word", "n", out)
    return read_tuples(spark, out)


def index_text_files(spark: SparkSession, text: TextInputs, output_dir: str | None = None) -> DataFrame:
    """Index two folders of text files by word, saved to a new folder: ``word, rank, corpus, file_name, n``.

    ``text`` names one folder per corpus. Returns the saved index, in which :func:`files_with_words` looks words up.
    """
    out = output_dir or scratch_path(spark, "word_index")
    lines = scan_files(spark, text.corpus_a).withColumn("corpus", F.lit(W.CORPUS_A)).unionByName(
        scan_files(spark, text.corpus_b).withColumn("corpus", F.lit(W.CORPUS_B))
    )
    index = W.word_index(lines, W.stopword_set(scan_stopword_lines(spark, text.stop_list)))
    index.sortWithinPartitions("word", "rank").write.parquet(out)
    return spark.read.parquet(out)


def files_with_words(spark: SparkSession, index_dir: str, words: list[str]) -> DataFrame:
    """The saved index's rows for ``words``. As it is sorted by word, only the parts that may hold them are read."""
    return spark.read.parquet(index_dir).where(F.col("word").isin(words))


def common_words_one_pass(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = TOP_K, text: TextInputs | None = None
) -> DataFrame:
    """Single-pass job: both corpora counted in one aggregate, words tagged by corpus.

    Partial counts from every input partition are added, never overwritten, so
    the result does not depend on the input split. Saves ``word<TAB>n`` lines to
    a new folder and returns them read back.
    """
    out = output_dir or scratch_path(spark, "common_words_one_pass")
    top = W.top_words(W.common_counts(W.tagged_word_counts(*_inputs(spark, tables_dir, text))), k)
    write_key_value(top.coalesce(1).sortWithinPartitions(F.col("n").desc(), "word"), "word", "n", out)
    return read_key_value(spark, out)


def common_words_staged(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = TOP_K, text: TextInputs | None = None
) -> DataFrame:
    """The four-stage job, each stage saved as ``word<TAB>count`` lines.

    Stages: ``counts_a`` and ``counts_b`` (non-stop word counts per corpus),
    ``common`` (shared words with the smaller count) and ``top`` (the first
    ``k`` rows in order). Each stage reads the saved output of the one before,
    so a later stage never recomputes an earlier one. Counts are numbers
    throughout, so 100 ranks above 99. If any stage folder already exists, the job
    fails before it writes anything. Returns the ``top`` stage read back: ``word, n``.
    """
    out = output_dir or scratch_path(spark, "common_words_staged")
    existing = [name for name in ("counts_a", "counts_b", "common", "top") if path_exists(spark, f"{out}/{name}")]
    if existing:
        raise FileExistsError(f"{out} already holds {', '.join(existing)}")
    lines, stop = _inputs(spark, tables_dir, text)
    counts = W.content_word_counts(lines, stop)
    for corpus, name in ((W.CORPUS_A, "counts_a"), (W.CORPUS_B, "counts_b")):
        write_key_value(counts.where(F.col("corpus") == corpus), "word", "n", f"{out}/{name}")
    joined = W.join_common_counts(read_key_value(spark, f"{out}/counts_a"), read_key_value(spark, f"{out}/counts_b"))
    write_key_value(joined, "word", "n", f"{out}/common")
    top = W.top_words(read_key_value(spark, f"{out}/common"), k)
    write_key_value(top.coalesce(1).sortWithinPartitions(F.col("n").desc(), "word"), "word", "n", f"{out}/top")
    return read_key_value(spark, f"{out}/top")


def saved_counts_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save per-corpus word counts as ``word<TAB>count`` files and read them back.

    Each corpus goes to its own folder, replacing earlier output there. The
    result, ``corpus, word, n``, equals :func:`content_word_counts`.
    """
    out = output_dir or scratch_path(spark, "saved_counts")
    counts = W.content_word_counts(*_inputs(spark, tables_dir))
    saved = []
    for corpus in (W.CORPUS_A, W.CORPUS_B):
        path = f"{out}/corpus={corpus}"
        write_key_value(counts.where(F.col("corpus") == corpus), "word", "n", path, mode="overwrite")
        saved.append(read_key_value(spark, path).select(F.lit(corpus).alias("corpus"), "word", "n"))
    return saved[0].unionByName(saved[1])


# Expected-result SQL (DuckDB) for the plans above, over views named after the tables.
# DuckDB lower-cases 'İ' (U+0130) to a bare 'i'; the full Unicode mapping used by the
# jobs gives 'i' plus a combining dot above (U+0307), so the SQL spells that out.
TOKENS_CTE = r"""
stop AS (
  SELECT DISTINCT lower(replace(t, 'İ', 'i̇')) AS word
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS t FROM stopword_lines)
),
tokens AS (
  SELECT line_id, corpus, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word
  FROM corpus_lines
),
content AS (
  SELECT corpus, word, count(*)::BIGINT AS n FROM tokens
  WHERE lower(replace(word, 'İ', 'i̇')) NOT IN (SELECT word FROM stop)
  GROUP BY corpus, word
),
tagged AS (
  SELECT word,
         coalesce(sum(n) FILTER (WHERE corpus = 'A'), 0)::BIGINT AS n_a,
         coalesce(sum(n) FILTER (WHERE corpus = 'B'), 0)::BIGINT AS n_b
  FROM content GROUP BY word
),
shared AS (
  SELECT word, least(n_a, n_b)::BIGINT AS n FROM tagged WHERE n_a > 0 AND n_b > 0
)"""

STOPWORD_SET_SQL = "WITH" + TOKENS_CTE + "\nSELECT word FROM stop"

WORD_COUNTS_SQL = "WITH" + TOKENS_CTE + "\nSELECT corpus, word, count(*)::BIGINT AS n FROM tokens GROUP BY corpus, word"

CONTENT_WORD_COUNTS_SQL = "WITH" + TOKENS_CTE + "\nSELECT corpus, word, n FROM content"

TAGGED_WORD_COUNTS_SQL = "WITH" + TOKENS_CTE + "\nSELECT word, n_a, n_b FROM tagged"

COMMON_WORD_COUNTS_SQL = "WITH" + TOKENS_CTE + "\nSELECT word, n FROM shared"

TOP_SHARED_WORDS_SQL = "WITH" + TOKENS_CTE + "\nSELECT word, n FROM shared ORDER BY n DESC, word LIMIT 15"

TOP_WORDS_PER_CORPUS_SQL = (
    "WITH"
    + TOKENS_CTE
    + """
SELECT corpus, rank::INTEGER AS rank, word, n FROM (
  SELECT corpus, word, n, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word) AS rank
  FROM content
) WHERE rank <= 15"""
)

LINE_TOKEN_COUNTS_SQL = (
    "WITH"
    + TOKENS_CTE
    + """
SELECT l.line_id,
       coalesce(c.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(c.n_content, 0)::BIGINT AS n_content
FROM corpus_lines l
LEFT JOIN (
  SELECT line_id, count(*) AS n_tokens,
         count(*) FILTER (WHERE lower(replace(word, 'İ', 'i̇')) NOT IN (SELECT word FROM stop)) AS n_content
  FROM tokens GROUP BY line_id
) c USING (line_id)"""
)

VOCABULARY_OVERLAP_SQL = (
    "WITH"
    + TOKENS_CTE
    + """
SELECT count(*) FILTER (WHERE n_a > 0 AND n_b > 0)::BIGINT AS n_shared,
       count(*) FILTER (WHERE n_a > 0 AND n_b = 0)::BIGINT AS n_only_a,
       count(*) FILTER (WHERE n_a = 0 AND n_b > 0)::BIGINT AS n_only_b,
       coalesce(sum(n_a), 0)::BIGINT AS tokens_a,
       coalesce(sum(n_b), 0)::BIGINT AS tokens_b,
       coalesce(sum(CASE WHEN n_a > 0 AND n_b > 0 THEN least(n_a, n_b) ELSE 0 END), 0)::BIGINT AS shared_tokens
FROM tagged"""
)


def distinctive_words(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` words most typical of each corpus against the other: ``corpus, rank, word, n_a, n_b, score``."""
    return W.distinctive_words(reliable_checkpoint(W.tagged_word_counts(*_inputs(spark, tables_dir))), k)


DISTINCTIVE_WORDS_SQL = (
    "WITH"
    + TOKENS_CTE
    + """,
totals AS (SELECT sum(n_a) AS ta, sum(n_b) AS tb FROM tagged),
scored AS (
  SELECT word, n_a, n_b, CASE WHEN n_a * tb > n_b * ta THEN 'A' WHEN n_a * tb < n_b * ta THEN 'B' END AS corpus,
         2 * (CASE WHEN n_a > 0 THEN n_a * ln(n_a / (ta * (n_a + n_b) / (ta + tb))) ELSE 0 END
              + CASE WHEN n_b > 0 THEN n_b * ln(n_b / (tb * (n_a + n_b) / (ta + tb))) ELSE 0 END) AS score
  FROM tagged, totals WHERE ta > 0 AND tb > 0
)
SELECT corpus, rank::INTEGER AS rank, word, n_a, n_b, score FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY round(score, 9) DESC, word) AS rank
  FROM scored WHERE corpus IS NOT NULL
) WHERE rank <= 15"""
)


def approx_common_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 shared words from bounded-memory lossy counts, within 0.001·N of the truth."""
    return sketches.approx_common_words(*_inputs(spark, tables_dir), k=TOP_K, error=0.001)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users, items and per-corpus words: ``measure, n_distinct``."""
    return sketches.approx_distinct_counts(T.ratings(spark, tables_dir), *_inputs(spark, tables_dir))
