"""Corpus-wide line deduplication up to edit distance 1, using only built-in Spark functions.

Two lines are within one edit if and only if they are equal, deleting a character from one gives the other, or
deleting the same position from both makes them equal. Lines are therefore joined on hashes of their deletion variants.

Generating a variant per character would multiply the corpus size, so the search has two stages: a blocking stage
deletes one whole segment of the line at a time, then single-character deletions are generated only within segments
whose blocking key matched another line. No other variant can match, so the result equals that of the exhaustive join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.llm.documents import (
    join_documents,
    join_checkpointed,
    bind_once,
    text_fingerprint,
    unique_column_name,
)
from grainline.operators.partitioning import checkpointed

# Lines whose lengths round down to the same multiple of this value share the same segment boundaries.
LENGTH_STEP = 8
# The segment count is about this factor times the cube root of the line length, balancing the cost of the two stages.
SEGMENT_FACTOR = 0.7
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
LINE_POSITION_TYPE = "struct<document: struct<doc_id: long, version: int>, number: int>"


def _document_key() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_fingerprint())


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position in the corpus (``place``) and a 128-bit ``digest``."""

    def enumerate_lines(doc_key):
        return F.transform(
            F.split("text", "\n"),
            lambda line, index: F.struct(F.struct(doc_key, index), line),
        )

    # Expressions outside the generator, such as the text hash, would be recomputed for every line.
    lines = docs.select(
        F.inline(
            bind_once(_document_key(), enumerate_lines).cast(
                f"array<struct<place: {LINE_POSITION_TYPE}, line: string>>"
            )
        )
    )
    non_blank_lines = lines.filter(F.col("line").rlike(NON_WHITESPACE_PATTERN))
    return non_blank_lines.withColumn(
        "digest", F.struct(*(F.xxhash64(F.lit(salt), "line") for salt in (1, 2)))
    )


def _line_segments(line: Column) -> Column:
    """Return the line's segments, each as the number of characters before (``head``) and after (``tail``) it.

    Tails are measured from the end, so an insertion doesn't shift them. A line whose length is a multiple of
    ``LENGTH_STEP`` also gets the segments of lines that are one character shorter.
    """

    def split_into_segments(length):
        def segment_bounds(index, count):
            head, end = (
                (length.cast("long") * boundary / count).cast("int")
                for boundary in (index, index + 1)
            )
            return F.struct(head.alias("head"), (length - end).alias("tail"))

        num_segments = (F.cbrt(length) * SEGMENT_FACTOR).cast("int") + 1
        return bind_once(
            num_segments,
            lambda count: F.transform(
                F.sequence(F.lit(0), count - 1), lambda i: segment_bounds(i, count)
            ),
        )

    def length_buckets(length):
        return F.array_distinct(
            F.array(*(n - n % LENGTH_STEP for n in (length, length - 1)))
        )

    return F.flatten(
        F.transform(bind_once(F.length(line), length_buckets), split_into_segments)
    )


def _blocking_keys(line: Column) -> Column:
    """Hash the line with each segment removed in turn. UTF-32 is fixed-width, so slicing needs no scan for offsets."""

    def hash_without_segment(encoded, segment):
        head = 4 * segment["head"]
        tail = 4 * segment["tail"]
        return F.xxhash64(
            F.substr(encoded, F.lit(1), head), F.substr(encoded, -tail, tail)
        )

    return bind_once(
        F.encode(line, "UTF-32"),
        lambda encoded: F.transform(
            _line_segments(line), lambda x: hash_without_segment(encoded, x)
        ),
    )


def _text_outside_segment(line: Column, segment: Column) -> Column:
    return F.array(F.left(line, segment["head"]), F.right(line, segment["tail"]))


def _text_inside_segment(line: Column, segment: Column) -> Column:
    return F.substr(
        line, segment["head"] + 1, F.length(line) - segment["head"] - segment["tail"]
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that share a blocking key, with the indices of those segments in ``matched``."""
    blocking_keys = distinct_lines.select(
        "place", F.posexplode("coarse_keys").alias("stretch", "key")
    )
    shared_keys = checkpointed(
        blocking_keys.groupBy("key").count().filter(F.col("count") > 1).select("key"),
        "shared-stretches",
    )
    by_line = join_checkpointed(blocking_keys, shared_keys, "key", "left_semi").groupBy(
        "place"
    )
    by_line = by_line.agg(F.collect_list("stretch").alias("matched"))
    by_document = by_line.groupBy("place.document").agg(
        F.collect_list(F.struct("place", "matched")).alias("wanted")
    )
    candidate_positions = checkpointed(by_document, "suspect-places")
    texts = docs.select("doc_id", _document_key().alias("document"), "text")
    texts = join_documents(
        texts, candidate_positions, "document", "inner", stored_id="document.doc_id"
    )

    def attach_line_text(lines):
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", F.get(lines, candidate["place"]["number"])
            ),
        )

    return checkpointed(
        texts.select(
            F.inline_outer(bind_once(F.split("text", "\n"), attach_line_text))
        ),
        "suspect-lines",
    )


def _find_near_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the positions of the distinct lines that are one edit away from an earlier line.

    Lines that share a variant are distinct insertions into it, so the group size is bounded by the variant length
    and the alphabet size, regardless of corpus size. Each line is paired only with its earliest neighbour.
    """
    line = F.col("line")
    segment = F.col("stretch")
    deleted_pos = F.col("deleted")
    matched_segments = bind_once(
        _line_segments(line),
        lambda all_segments: F.transform(
            "matched", lambda index: F.get(all_segments, index)
        ),
    )
    segments = candidates.withColumn(
        "stretch", F.explode_outer(matched_segments)
    ).select(
        "place",
        "stretch",
        F.xxhash64(_text_outside_segment(line, segment)).alias("outside"),
        _text_inside_segment(line, segment).alias("inside"),
    )

    def hash_variant(position):
        return F.xxhash64(
            "outside",
            F.concat(F.left("inside", position - 1), F.substr("inside", position + 1)),
        )

    # Position 0 represents the unmodified line.
    hashes = F.transform(F.sequence(F.lit(0), F.length("inside")), hash_variant)
    variants = segments.select(
        "place", "stretch", F.posexplode(hashes).alias("deleted", "variant")
    )

    variant_window = Window.partitionBy("variant")
    variants = variants.withColumn("lines", F.count("*").over(variant_window)).filter(
        F.col("lines") > 1
    )
    earliest_longer = F.min("place").over(variant_window)
    earliest_shorter = F.min(F.when(deleted_pos == 0, F.col("place"))).over(
        variant_window
    )
    earliest_substituted = F.min("place").over(Window.partitionBy("variant", "deleted"))
    earliest = F.when(deleted_pos == 0, earliest_longer).otherwise(
        F.least(earliest_shorter, earliest_substituted)
    )
    pairs = (
        variants.select("place", "stretch", earliest.alias("earlier"))
        .filter("earlier < place")
        .distinct()
    )

    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), line.alias("other")
    )
    line_pairs = pairs.join(candidates.select("place", "line"), "place").join(
        earlier_lines, "earlier"
    )
    # Spark's bounded Levenshtein distance takes quadratic time, so compare only the segment where the lines differ.
    distance = F.levenshtein(
        _text_inside_segment(line, segment),
        _text_inside_segment(F.col("other"), segment),
        1,
    )
    equal_outside = _text_outside_segment(line, segment) == _text_outside_segment(
        F.col("other"), segment
    )
    return line_pairs.filter(equal_outside & (distance >= 0)).select("place")


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove from every text the lines that are within ``max_edits`` (0 or 1) of an earlier line in the corpus.

    An edit inserts, deletes or replaces one code point. Lines are split on line feeds and ordered by ``doc_id``
    (nulls first) and position. An earlier line counts even if it is itself removed. Blank lines are always kept and
    never match. Exact duplicates match at any length. Near-duplicates match only if both lines have at least
    ``min_chars`` code points, since one edit can turn a short line into an unrelated one.

    Returns every row with its deduplicated ``text``, its original line count (``n_lines``), and the zero-based
    indices of its ``removed_lines``. A null text stays null and has no lines. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by their hash.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    lines = _explode_lines(docs)
    meets_min_length = F.length(F.left("line", F.lit(min_chars))) >= min_chars
    distinct_lines = (
        lines.withColumn(
            "coarse_keys", F.when(meets_min_length, _blocking_keys(F.col("line")))
        )
        .groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("coarse_keys").alias("coarse_keys"),
        )
    )
    distinct_lines = checkpointed(
        distinct_lines if max_edits else distinct_lines.drop("coarse_keys"),
        "distinct-lines",
    )

    # Both sides of the join are plain scans, so Spark can split the skewed partition of a very common line.
    first_occurrences = distinct_lines.filter(F.col("copies") > 1).select(
        "digest", F.col("place").alias("earlier")
    )
    duplicates = (
        lines.drop("line")
        .join(first_occurrences, "digest")
        .filter(F.col("earlier") < F.col("place"))
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(_find_candidate_lines(docs, distinct_lines))
        )

    doc_key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "numbers")
    removals = duplicates.groupBy(F.col("place.document").alias(doc_key_col))
    removals = checkpointed(
        removals.agg(F.sort_array(F.collect_set("place.number")).alias(removed_col)),
        "removed-lines",
    )

    def rebuild_text(all_lines):
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), F.col(removed_col)
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: all_lines[index]), "\n"
        )

    joined = join_documents(
        docs,
        removals,
        _document_key() == F.col(doc_key_col),
        "left",
        stored_id=f"{doc_key_col}.doc_id",
    )
    return joined.withColumns(
        {
            "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
                bind_once(F.split("text", "\n"), rebuild_text)
            ),
            "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast(
                "long"
            ),
            "removed_lines": F.coalesce(
                F.col(removed_col), F.array().cast("array<int>")
            ),
        }
    ).drop(doc_key_col, removed_col)
