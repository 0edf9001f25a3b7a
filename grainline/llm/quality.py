"""Document quality scoring by heuristic rules and similarity to trusted text, using only built-in Spark functions."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from grainline.llm.documents import bind_once, numeric_array_literal, unique_column_name
from grainline.operators.partitioning import collect_at_most

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Additive smoothing for the trusted and the rescaled raw bucket counts, so that rare buckets have little influence.
PSEUDO_COUNT = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
        StructField("log_ratio", DoubleType()),
    ]
)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _split_words() -> Column:
    """Split the text on whitespace. Splitting on a single literal character is several times faster than on a regex."""
    text = _text_or_empty()
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _shift_left(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, F.size(values))


def _with_ngram_hashes(
    words: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the unigram and bigram hashes. The last word is paired with the end of the text."""

    def with_bigrams(unigram_hashes):
        bigram_hashes = F.zip_with(
            unigram_hashes,
            _shift_left(unigram_hashes, 1),
            lambda left, right: F.hash(left, right),
        )
        return bind_once(bigram_hashes, lambda bigrams: func(unigram_hashes, bigrams))

    return bind_once(F.transform(words, lambda word: F.hash(word)), with_bigrams)


def _find_adjacent_duplicates(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that equal a neighbour after sorting. An element may be returned twice."""

    def collect_duplicates(sorted_values):
        equal_pairs = F.zip_with(
            sorted_values,
            _shift_left(sorted_values, 1),
            lambda a, b: F.when(are_equal(a, b), F.array(a, b)),
        )
        return F.flatten(F.array_compact(equal_pairs))

    return bind_once(F.sort_array(values), collect_duplicates)


def _count_repeated_words(
    words: Column, unigram_hashes: Column, bigram_hashes: Column
) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigrams are first sorted as longs (hash in the high bits, start index in the low bits). Only those that share
    a hash are compared as strings.
    """

    def unpack_trigram(packed_key):
        start = packed_key.bitwiseAND((1 << 31) - 1).cast("int")
        trigram = F.concat_ws(" ", *(words[start + offset] for offset in range(3)))
        return F.struct(trigram.alias("words"), start.alias("start"))

    trigram_hashes = F.zip_with(
        F.slice(bigram_hashes, 1, F.size(words) - 2),
        _shift_left(unigram_hashes, 2),
        lambda a, b: a.bitwiseXOR(b),
    )
    starts = F.sequence(F.lit(0).cast("long"), F.size(words) - 3)
    packed_keys = F.zip_with(
        trigram_hashes.cast("array<long>"),
        starts,
        lambda high, low: F.shiftleft(high, 32).bitwiseOR(low),
    )
    candidates = _find_adjacent_duplicates(
        packed_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _find_adjacent_duplicates(
        F.transform(F.array_distinct(candidates), unpack_trigram),
        lambda a, b: a.words == b.words,
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(
        F.split(_text_or_empty(), "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_hash_buckets(docs: DataFrame, num_buckets: int) -> list[int]:
    """Count the ``_with_ngram_hashes`` hashes per bucket. Uses one row per word so that Spark's codegen applies."""
    words = docs.select(_split_words().alias("words")).select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    next_word = F.get("words", F.col("place") + 1)
    ngram_hashes = F.array(
        F.hash("word"),
        F.hash(F.hash("word"), F.when(next_word.isNotNull(), F.hash(next_word))),
    )
    ngrams = words.select(
        F.explode_outer(F.when(F.col("word").isNotNull(), ngram_hashes)).alias("ngram")
    )
    counts = ngrams.groupBy(F.pmod("ngram", F.lit(num_buckets))).count()
    counts = dict(collect_at_most(counts, num_buckets + 1, "buckets"))
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, *, num_buckets: int = 1 << 14
) -> list[float]:
    """Return the log ratio of trusted to raw relative frequency for each bucket of hashed unigrams and bigrams.

    Both DataFrames are counted in full, including duplicate rows. If either has no words, all ratios are 0.
    """
    trusted_counts = _count_hash_buckets(trusted, num_buckets)
    raw_counts = _count_hash_buckets(raw, num_buckets)
    if not any(raw_counts):
        return [0.0] * num_buckets
    scale = sum(trusted_counts) / sum(raw_counts)
    return [
        math.log((n_trusted + PSEUDO_COUNT) / (n_raw * scale + PSEUDO_COUNT))
        for n_trusted, n_raw in zip(trusted_counts, raw_counts)
    ]


def score_quality(
    docs: DataFrame, log_ratios: list[float], *, min_log_ratio: float = -0.1
) -> DataFrame:
    """Add count metrics, ``base_failed``, ``log_ratio`` and ``kept`` to every row, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one) and ``n_repeat_words``. A text fails the base rules if it has fewer than 50 words or over half of them
    are in repeated trigrams, so null and empty texts, whose metrics are all 0, always fail. Any other text is kept if
    its ``log_ratio``, the mean over its unigrams and bigrams, is at least ``min_log_ratio``. The default allows a text
    to be about 10% less likely per n-gram under the trusted distribution than under the raw one.
    """
    ratios = numeric_array_literal(log_ratios, "double")

    def add_ratio(acc, ngram):
        return acc + ratios[F.pmod(ngram, F.lit(len(log_ratios)))]

    def compute_metrics(words, unigram_hashes, bigram_hashes):
        return F.struct(
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(_text_or_empty(), F.lit(SYMBOL_PATTERN)),
            _count_duplicate_lines(),
            _count_repeated_words(words, unigram_hashes, bigram_hashes),
            F.aggregate(F.concat(unigram_hashes, bigram_hashes), F.lit(0.0), add_ratio)
            / F.greatest(2 * F.size(words), F.lit(1)),
        ).cast(METRICS_SCHEMA)

    # A generator is evaluated once, whereas a projection would be re-evaluated for each use in a downstream filter.
    metrics_col = unique_column_name(docs, "figures")
    metrics = F.explode_outer(
        F.transform(
            F.array(_split_words()),
            lambda words: _with_ngram_hashes(words, partial(compute_metrics, words)),
        )
    )
    with_metrics = (
        docs.withColumn(metrics_col, metrics)
        .withColumns({name: F.col(metrics_col)[name] for name in METRICS_SCHEMA.names})
        .drop(metrics_col)
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )
