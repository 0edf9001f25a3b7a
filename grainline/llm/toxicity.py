"""Score toxicity using weak supervision.

Labelling functions (lexicons and patterns) vote on every document. A generative label model estimates their
accuracies and dependencies from the votes across the whole corpus. A linear classifier is then trained on that
model's posterior labels. Hand labels, when available, add lexicons in the corpus's own languages and
anchor the label model; the classifier is never trained on them directly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.llm.documents import (
    add_computed_columns,
    balanced_sample,
    deterministic_uniform,
)
from grainline.llm.kernels.label_model import (
    LabelModel,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from grainline.llm.kernels.voters import (
    TERM_LENGTHS,
    WORD_LISTS,
    Lexicon,
    extract_terms,
    compute_votes_and_features,
    word_lexicon,
)
from grainline.llm.kernels.words import iter_chunks
from grainline.operators.partitioning import checkpointed, collect_at_most

# Thresholds for adding a term to a lexicon: the number of toxic texts containing it, its lift over the rate in
# clean texts, and the log-likelihood ratio against equal rates. A term's count is capped per text.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 8
MIN_EVIDENCE = 10
MAX_USES_PER_TEXT = 4
MAX_VOTE_ROWS = 1_000_000
RIDGE_PENALTY = 0.3


class ToxicityModel(NamedTuple):
    lexicons: list[Lexicon]
    label_model: LabelModel
    weights: np.ndarray


def _count_terms(batches):
    for chunk in iter_chunks(batches):
        words, keys = extract_terms(chunk["text"])
        for length in TERM_LENGTHS:
            term_freqs = (
                pd.DataFrame({"key": keys[length], "text": words.owners()})
                .value_counts(sort=False)
                .reset_index()
            )
            is_toxic = chunk["toxic"].to_numpy()[term_freqs["text"]]
            counts = term_freqs["count"].clip(upper=MAX_USES_PER_TEXT)
            columns = {
                "toxic": counts * is_toxic,
                "clean": counts * (1 - is_toxic),
                "toxic_texts": is_toxic,
            }
            sums = (
                pd.DataFrame(columns, dtype="int64")
                .groupby(term_freqs["key"], sort=False)
                .sum()
                .reset_index()
            )
            yield pa.RecordBatch.from_pandas(
                sums.assign(length=length), preserve_index=False
            )


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon per term length from terms that are far more frequent in toxic texts than in clean ones."""
    deduplicated = checkpointed(
        examples.groupBy("text").agg(F.min("toxic").alias("toxic")), "labelled-texts"
    )
    bytes_by_label = dict(
        deduplicated.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    top_terms = []
    if bytes_by_label.get(0) and bytes_by_label.get(1):
        base_rate = bytes_by_label[1] / (bytes_by_label[0] + bytes_by_label[1])
        counts = deduplicated.mapInArrow(
            _count_terms,
            "key long, toxic long, clean long, toxic_texts long, length long",
        )
        sums = (F.sum(name).alias(name) for name in ("toxic", "clean", "toxic_texts"))
        counts = counts.where(F.col("key") != 0).groupBy("length", "key").agg(*sums)
        toxic = F.col("toxic")
        clean = F.col("clean") + 0.5
        observed_rate = toxic / (toxic + clean)
        log_likelihood_ratio = toxic * F.log(observed_rate / base_rate) + clean * F.log(
            (1 - observed_rate) / (1 - base_rate)
        )
        is_candidate = (F.col("toxic_texts") >= MIN_TOXIC_TEXTS) & (
            toxic / base_rate >= MIN_LIFT * clean / (1 - base_rate)
        )
        ranked = counts.where(
            is_candidate & (log_likelihood_ratio >= MIN_EVIDENCE)
        ).orderBy(log_likelihood_ratio.desc(), "length", "key")
        top_terms = ranked.take(max_terms)
    return [
        Lexicon(
            n, np.array([row.key for row in top_terms if row.length == n], np.int64)
        )
        for n in TERM_LENGTHS
    ]


def _unpack_matrix(packed: Sequence[bytes], dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(-1, width)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    word_lists: Sequence[str] = WORD_LISTS,
    max_fit_rows: int = 10_000,
    max_terms: int = 5000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on documents and ``labels`` (``doc_id``, ``toxic``), which may be partial or empty.

    The label model is fitted to the votes on all documents. ``max_fit_rows`` caps two samples: the hand-labelled
    texts from which up to ``max_terms`` lexicon terms are learned, and the classifier's training rows. Each entry of
    ``word_lists`` is an additional lexicon of space-separated words. Labels other than 0 and 1, and those with a
    null id, are ignored; a document with conflicting labels is treated as toxic.
    """
    texts = docs.select("doc_id", "text")
    labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    examples = texts.join(
        F.broadcast(balanced_sample(labels, "toxic", max_fit_rows, seed)), "doc_id"
    )
    lexicons = [*map(word_lexicon, word_lists), *_learn_lexicons(examples, max_terms)]
    empty_text_outputs = compute_votes_and_features(pa.array([""]), lexicons)
    num_votes, num_features = (matrix.shape[1] for matrix in empty_text_outputs)

    def compute_votes(chunk):
        votes, features = compute_votes_and_features(chunk["text"], lexicons)
        return [
            [row.tobytes() for row in matrix]
            for matrix in (votes, features.astype(np.float32))
        ]

    votes_df = checkpointed(
        add_computed_columns(
            texts, "votes binary, features binary", compute_votes
        ).drop("text"),
        "votes",
    )
    vote_counts = (
        votes_df.join(labels, "doc_id", "left")
        .groupBy("votes", F.coalesce("toxic", F.lit(-1)))
        .count()
    )
    vote_counts = sorted(
        collect_at_most(vote_counts, MAX_VOTE_ROWS, "distinct rows of votes")
    )
    votes = _unpack_matrix([row[0] for row in vote_counts], bool, num_votes)
    hand_labels, counts = (
        np.array([row[column] for row in vote_counts], float) for column in (1, 2)
    )
    label_model = fit_label_model(
        votes,
        counts,
        np.where(hand_labels < 0, np.nan, hand_labels),
        votes[:, -1].astype(float),
    )

    sample_key = deterministic_uniform("doc_id", "features", F.lit(seed))
    sample = (
        votes_df.where(sample_key * float(counts.sum()) < max_fit_rows)
        .orderBy(sample_key)
        .take(max_fit_rows)
    )
    targets = label_model.posterior(
        _unpack_matrix([row.votes for row in sample], bool, num_votes)
    )
    features = _unpack_matrix(
        [row.features for row in sample], np.float32, num_features
    )
    # Always include the empty text as a clean example, so that a model fitted on no documents flags nothing.
    weights = fit_logistic(
        np.vstack([features, empty_text_outputs[1]]),
        np.append(targets, 0),
        RIDGE_PENALTY,
    )
    return ToxicityModel(lexicons, label_model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    Scoring uses only the full text and needs no shuffle. A null or empty text gets the same score as any
    text that matches no lexicon or pattern.
    """

    def score(chunk):
        scores = sigmoid(
            (
                compute_votes_and_features(chunk["text"], model.lexicons)[1]
                * model.weights
            ).sum(axis=1)
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return add_computed_columns(docs, "score double, predicted int", score)
