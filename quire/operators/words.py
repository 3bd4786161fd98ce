"""Common-words operators: tokens, stop-word removal, per-corpus counts and their overlap.

Words are compared exactly (case, punctuation and Unicode form count); only the
stop test ignores case, through full Unicode lower-casing. Counting always runs
as a partial (map-side) plus final aggregate, so a hot word or a huge file
never gathers its raw occurrences in one task: only one partial count per word
and input partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import fold_case, split_tokens
from quire.operators.sizing import broadcast_if_small, collect_if_small

CORPUS_A = "A"
CORPUS_B = "B"


def stopword_set(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct lower-cased tokens of the stop-list lines: ``word``.

    Every line is split like corpus text, so a line holding two words gives two
    entries and blank lines give none.
    """
    return (
        lines.select(F.explode(split_tokens(F.col(column))).alias("token"))
        .select(fold_case(F.col("token")).alias("word"))
        .distinct()
    )


def tokenize(lines: DataFrame, text: str = "text", keep: tuple[str, ...] = ("corpus",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns plus ``word``."""
    return lines.select(*keep, F.explode(split_tokens(F.col(text))).alias("word"))


def remove_stopwords(words: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Rows whose ``column``, lower-cased, is not in the stop set (an anti join).

    The stop set is broadcast once its size is measured, so the word side is
    never shuffled for this join.
    """
    stop_side = broadcast_if_small(stop.select(F.col("word").alias("_stop")))
    return words.join(stop_side, fold_case(F.col(column)) == F.col("_stop"), "left_anti")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token per corpus: ``corpus, word, n``."""
    return tokenize(lines).groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """For every non-stop word, the files that hold it: ``word, rank, corpus, file_name, n``.

    ``rank`` numbers a word's files from most to fewest occurrences ``n``, ties by file name. Words are
    range-partitioned once, for the ranks and for saving them in order.
    """
    counts = tokenize(lines, keep=("corpus", "file_name")).groupBy("word", "corpus", "file_name").agg(F.count(F.lit(1)).alias("n"))
    by_count = Window.partitionBy("word").orderBy(F.col("n").desc(), "file_name", "corpus")
    ranked = remove_stopwords(counts, stop).repartitionByRange("word").withColumn("rank", F.row_number().over(by_count).cast("bigint"))
    return ranked.select("word", "rank", "corpus", "file_name", "n")


def content_word_counts(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Occurrences of every non-stop word per corpus: ``corpus, word, n``.

    Counts first, then removes stop words, so the anti join sees one row per
    distinct word instead of one per occurrence.
    """
    return remove_stopwords(word_counts(lines), stop)


def tagged_word_counts(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Each non-stop word's count in corpus A and in corpus B, in one pass: ``word, n_a, n_b``."""
    counts = (
        tokenize(lines)
        .groupBy("word")
        .agg(
            F.count_if(F.col("corpus") == CORPUS_A).alias("n_a"),
            F.count_if(F.col("corpus") == CORPUS_B).alias("n_b"),
        )
        .where((F.col("n_a") + F.col("n_b")) > 0)
    )
    return remove_stopwords(counts, stop)


def common_counts(tagged: DataFrame) -> DataFrame:
    """Words present in both corpora with the smaller count: ``word, n``.

    This is the multiplicity of the word in the bag intersection of the two
    token bags.
    """
    return tagged.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "word", F.least("n_a", "n_b").alias("n")
    )


def join_common_counts(counts_a: DataFrame, counts_b: DataFrame) -> DataFrame:
    """The staged form of :func:`common_counts`: an inner join of two count tables."""
    a = counts_a.select("word", F.col("n").alias("n_a"))
    b = counts_b.select("word", F.col("n").alias("n_b"))
    return a.join(b, "word").select("word", F.least("n_a", "n_b").alias("n"))


def top_words(counts: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` rows by ``n`` descending, then ``word`` by code point.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each partition keeps
    only its best ``k`` rows.
    """
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)


def top_words_per_group(counts: DataFrame, group: str = "corpus", k: int = 15) -> DataFrame:
    """The first ``k`` words of each group with their rank: ``group, rank, word, n``.

    The rank filter lets Spark run a partial per-group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def vocabulary_overlap(tagged: DataFrame) -> DataFrame:
    """Shared and one-sided vocabulary sizes and token totals, as one row."""
    both = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return tagged.agg(
        F.count_if(both).alias("n_shared"),
        F.count_if((F.col("n_a") > 0) & (F.col("n_b") == 0)).alias("n_only_a"),
        F.count_if((F.col("n_a") == 0) & (F.col("n_b") > 0)).alias("n_only_b"),
        F.coalesce(F.sum("n_a"), F.lit(0)).cast("bigint").alias("tokens_a"),
        F.coalesce(F.sum("n_b"), F.lit(0)).cast("bigint").alias("tokens_b"),
        F.coalesce(F.sum(F.when(both, F.least("n_a", "n_b")).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias("shared_tokens"),
    )


def line_token_counts(lines: DataFrame, stop: DataFrame, max_stop_words: int = 100_000) -> DataFrame:
    """Per line, its number of tokens and of non-stop tokens: ``line_id, n_tokens, n_content``.

    Each line's tokens live in one row, so this is a map-only job: the measured
    stop set travels with the plan as a hash set and nothing is shuffled. A stop
    set above ``max_stop_words`` falls back to an exploded anti join.
    """
    stop_words = collect_if_small(stop, "word", max_stop_words)
    tokens = split_tokens(F.col("text"))
    if stop_words is not None:
        return lines.select(
            "line_id",
            F.size(tokens).cast("bigint").alias("n_tokens"),
            F.size(F.filter(tokens, lambda t: ~fold_case(t).isin(stop_words))).cast("bigint").alias("n_content"),
        )
    kept = remove_stopwords(
        lines.select("line_id", F.explode(tokens).alias("word")), stop
    ).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_content"))
    return (
        lines.select("line_id", F.size(tokens).cast("bigint").alias("n_tokens"))
        .join(kept, "line_id", "left")
        .select("line_id", "n_tokens", F.coalesce("n_content", F.lit(0)).cast("bigint").alias("n_content"))
    )


def distinctive_words(tagged: DataFrame, k: int) -> DataFrame:
    """The ``k`` words most typical of each corpus against the other: ``corpus, rank, word, n_a, n_b, score``.

    ``tagged`` holds ``word, n_a, n_b``. A word is typical of the corpus in which it makes up
    the larger share of the words; its ``score`` is the log-likelihood ratio of its
    two counts against equal shares. Ties go to the smaller word by code point. If a
    corpus has no words, nothing is typical.
    """
    total_a, total_b = tagged.agg(F.sum("n_a"), F.sum("n_b")).first()
    if not total_a or not total_b:
        total_a = total_b = 0
    exact = "decimal(38,0)"
    share_a, share_b = F.col("n_a").cast(exact) * F.lit(total_b).cast("decimal(19,0)"), F.col("n_b").cast(exact) * F.lit(total_a).cast("decimal(19,0)")
    corpus = F.when(share_a > share_b, CORPUS_A).when(share_a < share_b, CORPUS_B)
    n = (F.col("n_a") + F.col("n_b")).cast("double")

    def term(count: str, total: int) -> Column:
        expected = n * F.lit(float(total) / max(total_a + total_b, 1))
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.try_divide(F.col(count).cast("double"), expected))).otherwise(0.0)

    scored = tagged.withColumns({"corpus": corpus, "score": 2 * (term("n_a", total_a) + term("n_b", total_b))}).where("corpus is not null")
    best = [
        scored.where(F.col("corpus") == c).orderBy(F.col("score").desc(), "word").limit(k)  # k rows from here on
        for c in (CORPUS_A, CORPUS_B)
    ]
    rank = F.row_number().over(Window.partitionBy("corpus").orderBy(F.col("score").desc(), "word"))
    return best[0].unionAll(best[1]).select("corpus", rank.alias("rank"), "word", "n_a", "n_b", "score")
