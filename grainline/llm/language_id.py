"""Language identification with a byte-level bidirectional GRU."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.llm.documents import (
    add_computed_columns,
    balanced_sample,
    deterministic_uniform,
)
from grainline.llm.kernels.gru import (
    GruNetwork,
    init_network,
    predict_position_probabilities,
    train,
)
from grainline.llm.kernels.words import PAD_BYTE, ranges, to_utf8_buffer

UNDETERMINED_LANGUAGE = "und"
# Texts are split into consecutive windows of this size, so one long text is processed as fast as many short ones.
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64


class LanguageIdModel(NamedTuple):
    languages: list[str]
    network: GruNetwork


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(PAD_BYTE)
    )


def _iter_training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield class-balanced batches of random windows. Some are truncated to mimic the last window of a text."""
    data, offsets = to_utf8_buffer(texts)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), TRAINING_BATCH_SIZE, p=weights / weights.sum()
        )
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - WINDOW_BYTES, text_starts) + 1
        )
        ends = np.minimum(
            text_ends, starts + rng.integers(1, 4 * WINDOW_BYTES, TRAINING_BATCH_SIZE)
        )
        yield _extract_byte_windows(data, starts, ends), labels[indices]


def fit_language_id(
    docs: DataFrame,
    *,
    max_fit_rows: int = 4000,
    excerpt_chars: int = 1024,
    units: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageIdModel:
    """Train the network on documents labelled with ``lang``, ignoring those with no label or no text.

    The training set is bounded: at most ``max_fit_rows`` documents, balanced across languages, each contributing
    an excerpt of ``excerpt_chars`` characters from a random offset. ``units`` is the hidden size per direction;
    increase it and ``steps`` for more than a handful of languages.
    """
    sample = balanced_sample(
        docs.select("doc_id", "text", "lang"), "lang", max_fit_rows, seed
    )
    start = 1 + deterministic_uniform("text") * F.greatest(
        F.length("text") - excerpt_chars, F.lit(0)
    )
    excerpts = sample.select(
        "lang", F.substring("text", start.cast("int"), excerpt_chars).alias("text")
    ).toArrow()
    excerpts = excerpts.filter(pc.field("text") != "").sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )
    languages, labels = np.unique(excerpts["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = init_network(units, len(languages), rng)
    if len(languages) > 1:
        train(
            network,
            _iter_training_batches(excerpts["text"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageIdModel(languages.tolist(), network)


def predict_mean_probabilities(network: GruNetwork, texts: pa.Array) -> np.ndarray:
    """Return the class probabilities of each text, averaged over all its bytes."""
    data, offsets = to_utf8_buffer(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * ranges(0, window_counts)
    sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _extract_byte_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )
        np.add.at(
            sums,
            text_indices[batch],
            predict_position_probabilities(network, windows)
            .sum(axis=0)
            .T.astype(float),
        )
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the most likely language of each row's full text (``lang_pred``) and its probability (``score``).

    Uses only the text column and does not shuffle. Null texts and texts without letters get ``und`` and 0, as do
    all texts if the model has no languages. Ties are broken alphabetically.
    """
    class_names = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)

    def predict_chunk(chunk):
        probabilities = np.zeros((len(chunk), len(class_names)))
        if model.languages:
            probabilities[:, :-1] = predict_mean_probabilities(
                model.network, chunk["text"]
            )
        has_letter = np.array(
            pc.match_substring_regex(chunk["text"], r"\p{L}").fill_null(False)
        )
        return (
            class_names[np.where(has_letter, probabilities.argmax(axis=1), -1)],
            probabilities.max(axis=1) * has_letter,
        )

    return add_computed_columns(docs, "lang_pred string, score double", predict_chunk)
