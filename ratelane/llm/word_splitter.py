"""Normalize and pre-tokenize text into words for BPE encoding, as specified by a tokenizer file.

The ``tokenizers`` library tracks the offset of every character, which makes it ten times slower at this than Python's
string functions. However, the two use different Unicode versions. The Python fast path therefore handles only *stable*
characters, on which both agree, and segments containing any other character fall back to the library.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain

import tokenizers

# Default split pattern of a byte-level pre-tokenizer, unless overridden in the tokenizer file.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unlike the library, Python treats these four separators as whitespace and lowercases sigma by its position in a word.
AMBIGUOUS_CHARS = "\x1c\x1d\x1e\x1f\N{GREEK CAPITAL LETTER SIGMA}"
# A space after a printable ASCII character always starts a new word.
BEFORE_SPACE = re.compile(r"(?<=[!-~])(?= )")
CATEGORY = re.compile(r"\\p\{([A-Z][a-z]?)\}")


class WordSplitter:
    """Apply the normalization and pre-tokenization rules of a parsed tokenizer file."""

    def __init__(self, spec: dict):
        spec_without_vocab = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._categories = _stable_unicode_categories()
        self._is_settled = re.compile(
            f"[{re.escape(''.join(self._categories))}]*"
        ).fullmatch
        self._steps = [
            *map(self._normalising, _list_steps(spec["normalizer"])),
            self._splitting(spec["pre_tokenizer"]),
        ]

    def words(self, text: str) -> Iterable[str]:
        """Normalize the text and split it into words."""
        if all(self._steps) and self._is_settled(text):
            for step in self._steps:
                text = step(text)
            return text
        if len(segments := BEFORE_SPACE.split(text)) > 1:
            return chain.from_iterable(map(self.words, segments))
        text = (
            self.library.normalizer.normalize_str(text)
            if self.library.normalizer
            else text
        )
        return [
            text[start:end]
            for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _normalising(self, step: dict) -> Callable[[str], str] | None:
        match step:
            case {"type": "NFC"}:
                return partial(unicodedata.normalize, "NFC")
            case {"type": "Lowercase"}:
                return str.lower
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                return _collapse_whitespace
        return None

    def _splitting(self, pre_tokenizer: dict) -> Callable[[str], list[str]] | None:
        match _list_steps(pre_tokenizer):
            case [{"type": "ByteLevel", "use_regex": True}]:
                return self._finder(BYTE_LEVEL_PATTERN)
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"use_regex": False},
            ]:
                return self._finder(pattern)
        return None

    def _finder(self, pattern: str) -> Callable[[str], list[str]] | None:
        """Compile the pattern, expanding Unicode categories (unsupported by ``re``) into their stable characters."""

        def expand_category(category: re.Match) -> str:
            return re.escape(
                "".join(
                    char
                    for char, name in self._categories.items()
                    if name.startswith(category[1])
                )
            )

        def to_char_class(match: re.Match) -> str:
            return CATEGORY.sub(
                expand_category,
                match[0] if match[0].startswith("[") else f"[{match[0]}]",
            )

        compiled = re.compile(
            re.sub(rf"\[[^\]]*\]|{CATEGORY.pattern}", to_char_class, pattern)
        )
        return None if compiled.groups else compiled.findall


def _collapse_whitespace(text: str) -> str:
    """Collapse whitespace runs to one space. The brackets stop ``split`` from dropping leading and trailing runs."""
    return " ".join(f"[{text}]".split())[1:-1]


def _list_steps(step: dict | None) -> list[dict]:
    return (
        []
        if step is None
        else step.get("normalizers", step.get("pretokenizers", [step]))
    )


def _stable_unicode_categories() -> dict[str, str]:
    """Map each stable Basic Multilingual Plane character to its Unicode category.

    A character is stable if it and its lowercase form are standalone characters in the same category as in Unicode 3.2.
    """

    def is_stable(char: str) -> bool:
        category = unicodedata.category(char)
        is_standalone = category not in (
            "Cn",
            "Cs",
            "Mn",
            "Mc",
            "Me",
        ) and unicodedata.is_normalized("NFC", char)
        return (
            is_standalone
            and category == unicodedata.ucd_3_2_0.category(char)
            and char not in AMBIGUOUS_CHARS
        )

    candidates = map(chr, range(1 << 16))
    return {
        char: unicodedata.category(char)
        for char in candidates
        if all(map(is_stable, {char, *char.lower()}))
    }
