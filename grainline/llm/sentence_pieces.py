"""Encode text to SentencePiece token ids and decode ids back to text.

The ``sentencepiece`` package supplies the vocabulary and the normalisation rules. Segmentation is done here,
and only for the distinct words in each chunk that the task has not already cached.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from grainline.llm.documents import add_computed_columns
from grainline.llm.kernels.viterbi import ViterbiSegmenter
from grainline.llm.kernels.words import to_utf8_buffer
from grainline.sources.files import read_bytes

# SentencePiece's replacement for a space, which marks the start of a word.
SPACE_MARKER = "▁"
# Protobuf field numbers in the model file, followed by the two supported model type enum values.
TRAINER_SPEC = 2
MODEL_TYPE = 3
UNIGRAM = 1
BPE = 2
CHUNK_BYTES = 2 << 20
# Limit on the total number of ids in a task's cache of segmented words.
MAX_CACHED_IDS = 1_000_000


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field, wire_type = divmod(read_varint(byte), 8)
        size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        yield field, bytes(next(stream) for _ in range(size)) if wire_type else size


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask, indexed by little-endian byte pair, of the character boundaries that no piece spans."""
    splittable = np.arange(1 << 16) >> 14 != 0b10
    splittable[
        [
            first | second << 8
            for piece in pieces
            for first, second in pairwise(piece.encode())
        ]
    ] = False
    return splittable


def _pretokenize(
    normalised: pa.Array, splittable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers. Return the words and each text's offset into them.

    Texts are also split at boundaries that no piece spans, such as before a comma, to reduce the distinct word count.
    """
    data, offsets = to_utf8_buffer(normalised)
    first, second, third = SPACE_MARKER.encode()
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    is_start[1:-1] |= splittable[data[1:].astype(np.uint16) << 8 | data[:-1]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return words, np.searchsorted(starts, offsets)


class SentencePieceModel:
    """A unigram or BPE model whose pieces stay within words. User-defined symbols are treated as ordinary pieces."""

    def __init__(self, serialized: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=serialized)
        trainer_spec = dict(_iter_proto_fields(serialized)).get(TRAINER_SPEC, b"")
        model_type = dict(_iter_proto_fields(trainer_spec)).get(MODEL_TYPE, UNIGRAM)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    pieces[piece] = piece_id, processor.get_score(piece_id)
        if model_type not in (UNIGRAM, BPE) or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "only unigram and BPE models whose pieces stay within words are supported"
            )
        self.surfaces = pa.array(surfaces, pa.binary())
        # Track the pieces whose leading space, at the start of a text, is the normaliser's dummy prefix.
        adds_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self.openers = {
            piece_id
            for piece, (piece_id, _) in pieces.items()
            if adds_prefix and piece.startswith(SPACE_MARKER)
        }
        fallback_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
        # Without byte fallback, a run of unknown characters is a single token and must not be split.
        self.unspanned = _find_splittable_byte_pairs(pieces) & bool(fallback_ids)
        self.segmenter = ViterbiSegmenter(
            pieces, model_type == BPE, fallback_ids, processor.unk_id()
        )
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _segmented(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's piece ids, caching the first words a task sees, which include the frequent ones."""
        indices = np.array(pc.index_in(distinct_words, self.known_words).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        indices[misses] = len(self.known_words) + np.arange(len(misses))
        ids, offsets = self.segmenter.segment(
            distinct_words.take(misses).to_numpy(zero_copy_only=False)
        )
        all_ids = pa.concat_arrays(
            [
                self.known_ids,
                pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)),
            ]
        )
        if len(all_ids.values) <= MAX_CACHED_IDS:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, distinct_words.take(misses)]),
                all_ids,
            )
        return all_ids.take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            (self.processor.normalize(text.as_py() or "") for text in texts),
            pa.large_string(),
        )
        words, text_offsets = _pretokenize(normalised, self.unspanned)
        words = words.dictionary_encode()
        ids_per_word = self._segmented(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        unk_id = self.processor.unk_id()
        flat_ids = ids.values.fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, unk_id
        )
        joined_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(flat_ids)), b""
        )

        def decode_text(text_bytes: pa.Scalar, start: int, end: int) -> str:
            first_id = next(
                (
                    piece_id
                    for piece_id in flat_ids[start:end]
                    if self.surfaces[piece_id].as_py()
                ),
                None,
            )
            return text_bytes.as_py()[first_id in self.openers :].decode(
                errors="replace"
            )

        return pa.array(
            map(decode_text, joined_bytes, offsets, offsets[1:]), pa.string()
        )


def load_piece_model(spark: SparkSession, path: str) -> SentencePieceModel:
    """Load a ``.model`` file from any file system Spark supports. The model is shipped in the task closure."""
    return SentencePieceModel(read_bytes(spark, path))


def encode_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``piece_ids``, their count ``n_pieces``, and ``round_trip`` to each row, without a shuffle.

    The ids match SentencePiece's own output, without BOS and EOS tokens. A null or empty text has no ids.
    ``round_trip`` is true if decoding the ids reproduces the text. It is false if the model's normalisation changes
    the text, or if the text contains the space marker U+2581, which decodes to a space.
    """

    def encode(chunk):
        ids = model.encode(chunk["text"])
        return (
            ids,
            ids.value_lengths(),
            pc.equal(model.decode(ids), chunk["text"].fill_null("")),
        )

    return add_computed_columns(
        docs,
        "piece_ids array<int>, n_pieces long, round_trip boolean",
        encode,
        chunk_bytes=CHUNK_BYTES,
    )


def decode_pieces(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``text``. An empty or null array decodes to an empty string.

    Control tokens produce no output, null or out-of-range ids are treated as the unknown token, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("text", decode(F.col("piece_ids").cast("array<int>")))
