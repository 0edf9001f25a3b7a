"""Lexicon and regex voters (labeling functions) for toxicity, and features for the classifier trained on them."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from grainline.llm.kernels.words import (
    ALPHANUMERIC_BYTES,
    LOW_BYTE_MASKS,
    TokenizedTexts,
    sliding_uint64,
)

# Common English insults, profanity and violent terms.
WORD_LISTS = (
    "clown creep cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum "
    "stupid trash ugly vermin worthless",
    "asshole bastard bitch bullshit crap cunt damn dick fuck fucking piss shit slut whore",
    "exterminate hate kill lynch murder stab strangle",
)
# Name-calling, hostile dismissals, obfuscated profanity and all-caps shouting.
PATTERNS = (
    r"(?i)you(?:'re| are) (?:such |just |so )?(?:an? )?(?:idiot|stupid|dumb|ugly|useless|joke|disgrace|waste)",
    r"(?i)shut up|go to hell|kill yourself|nobody likes you|drop dead",
    r"(?i)f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|[a@]\$\$hole",
    r"[A-Z]{3}!!",
)
# Thresholds as (minimum hit count, minimum fraction of the text's words). Each lexicon votes once per threshold.
EVIDENCE_LEVELS = ((1, 0.002), (2, 0.01))
# Length 0 matches whole words. Other lengths match word prefixes of that many bytes, which covers inflected forms.
TERM_LENGTHS = (0, 4, 5, 6)
# Hit count and fraction of words at which the features saturate.
FULL_HITS, FULL_SHARE = 3, 0.015
WORD_BUCKETS = 32


class Lexicon(NamedTuple):
    term_length: int
    keys: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, dict[int, np.ndarray]]:
    """Return the lowercased words and, for each term length, one key per word (0 if the word is too short)."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_BYTES)
    prefixes = sliding_uint64(words.data)[words.starts]
    keys = {
        length: (
            (prefixes & LOW_BYTE_MASKS[length]) * (words.lengths >= length)
            if length
            else words.hashes()
        ).view(np.int64)
        for length in TERM_LENGTHS
    }
    return words, keys


def word_lexicon(words: str) -> Lexicon:
    return Lexicon(0, extract_terms(pa.array([words]))[1][0])


def compute_votes_and_features(
    texts: pa.Array, lexicons: Sequence[Lexicon]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vote matrix and the feature matrix, each with one row per text.

    Pattern votes come first. Each evidence level then adds one vote per lexicon and one for the union of all
    lexicons, so the last column is the union's vote at the strictest level. The first feature is the intercept.
    """
    words, keys = extract_terms(texts)
    matches = [
        pd.Series(keys[length], copy=False).isin(lexicon_keys).to_numpy()
        for length, lexicon_keys in lexicons
    ]
    matches.append(np.logical_or.reduce(matches))
    text_indices = words.owners()
    word_counts = np.maximum(words.counts, 1)[:, None]
    hits = np.column_stack(
        [np.bincount(text_indices[match], minlength=len(texts)) for match in matches]
    )
    bucket_hits = np.zeros((len(texts), WORD_BUCKETS))
    np.add.at(
        bucket_hits, (text_indices[matches[-1]], keys[0][matches[-1]] % WORD_BUCKETS), 1
    )

    pattern_votes = [
        np.array(pc.match_substring_regex(texts, pattern).fill_null(False))
        for pattern in PATTERNS
    ]
    lexicon_votes = [
        (hits >= min_hits) & (hits >= min_rate * word_counts)
        for min_hits, min_rate in EVIDENCE_LEVELS
    ]
    votes = np.column_stack([*pattern_votes, *lexicon_votes])
    hit_scores = np.minimum(hits / FULL_HITS, 1)
    rate_scores = np.minimum(hits / word_counts / FULL_SHARE, 1)
    bucket_scores = np.minimum(bucket_hits / word_counts / FULL_SHARE, 1)
    return votes, np.column_stack(
        [
            np.ones(len(texts)),
            *pattern_votes,
            hit_scores,
            rate_scores,
            hit_scores * rate_scores,
            bucket_scores,
        ]
    )
