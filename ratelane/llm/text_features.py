"""Text quality features that distinguish prose from junk in any language with space-delimited words."""

import math
import string
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np

SENTENCE_MARKS = b".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_mark": SENTENCE_MARKS,
    "exclamation": b"!?",
    "symbol": string.punctuation.encode().translate(None, SENTENCE_MARKS + b"!?"),
}
_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    float,
)
SHORT_WORD_BYTES = 3


def extract_features(data: bytes) -> dict[str, float]:
    """Compute features over a full UTF-8 text. All values are finite; ratios with a zero denominator are 0."""
    words = data.split()
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    lengths = np.fromiter(map(len, words), float, len(words))
    mean_length = lengths.sum() / n_words
    word_counts = Counter(words)
    byte_shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(
        1, len(data)
    )
    nonzero_shares = byte_shares[byte_shares > 0]
    return {
        "log_words": math.log1p(len(words)),
        "log_words_per_line": math.log1p(len(words) / n_lines),
        "log_word_length": math.log1p(mean_length),
        "log_word_length_variance": math.log1p(
            np.square(lengths - mean_length).sum() / n_words
        ),
        "short_word_share": np.count_nonzero(lengths <= SHORT_WORD_BYTES) / n_words,
        "distinct_word_share": len(word_counts) / n_words,
        "top_word_repeat_share": (max(word_counts.values(), default=1) - 1) / n_words,
        "stutter_share": sum(map(eq, words, words[1:])) / n_words,
        "repeated_pair_share": (n_words - 1 - len(set(pairwise(words)))) / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "finished_line_share": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        "byte_entropy": -(nonzero_shares * np.log2(nonzero_shares)).sum(),
        **{
            f"{name}_share": share
            for name, share in zip(BYTE_CLASSES, _MEMBERSHIP @ byte_shares)
        },
    }


FEATURES = list(extract_features(b""))


def feature_matrix(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.array([list(extract_features(data).values()) for data in texts]).reshape(
        -1, len(FEATURES)
    )
