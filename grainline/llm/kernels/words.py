"""Vectorized byte access, word tokenization and hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that a chunk's intermediate arrays fit in a CPU core's cache.
CHUNK_BYTES = 1 << 20

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTES = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PAD_BYTE = 0xFF

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks whose ``text`` exceeds ``max_bytes`` by at most the last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        for start, end in pairwise(
            [*find_run_starts(counts_to_offsets(sizes)[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain the intermediate arrays' pages.
        pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every ``(start, count)`` pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them. Nulls are treated as empty."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts:
    """Texts tokenized into maximal runs of ``word_bytes``. Text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        self.data, self.text_offsets = to_utf8_buffer(texts)
        self.inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.lengths)),
            pa.py_buffer(self.data[self.inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word: the sum of the position-salted hashes of its 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        heads = blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix_hash64(heads + self.lengths.astype(np.uint64) * GOLDEN)
        long_words = np.flatnonzero(self.lengths > 8)
        num_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_tail_blocks)
        offsets = 8 * ranges(1, num_tail_blocks)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix_hash64(tails + offsets.astype(np.uint64) * MIX_FIRST)
        )
        return hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts), NON_WHITESPACE_BYTES)
    offsets = words.first + shingle_size * np.arange(len(words.first))
    padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_hashes[ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingles = mix_hash64(rolling_hashes).view(np.int64)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[offset : offset + count])
        for offset, count in zip(offsets, counts)
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]
