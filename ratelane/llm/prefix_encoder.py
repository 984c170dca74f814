"""Linear-time byte-pair encoding (BPE) of a single word, without replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, 2023). A word's encoding can therefore be built from the encodings of its prefixes. Each
prefix has exactly one valid last token: the one that ends at that position and is compatible with the last token of the
preceding prefix.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick

NEVER = sys.maxsize
# Code point offset that distinguishes a word-final symbol from the same symbol elsewhere in a word.
WORD_END_SHIFT = 0x200
PAIR_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class Merges:
    """BPE merge tables: each token's text, each pair's rank, and each merged token's (rank, left, right)."""

    spellings: dict[int, str]
    pair_ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    marks_word_ends: bool

    @classmethod
    def of(
        cls, vocab: Mapping[str, int], pairs: Sequence[Sequence[str]], word_suffix: str
    ) -> "Merges":
        """Build merge tables from a byte-level vocabulary, omitting tokens that their own text does not encode to."""
        spellings = {
            token_id: token for token, token_id in vocab.items() if len(token) == 1
        }
        if word_suffix:
            spellings |= {
                vocab[token + word_suffix]: chr(ord(token) + WORD_END_SHIFT)
                for token in spellings.values()
            }
        merges = cls(spellings, {}, {}, bool(word_suffix))
        for rank, (left_text, right_text) in enumerate(pairs):
            left = vocab[left_text]
            right = vocab[right_text]
            merged = vocab[left_text + right_text]
            if (
                left in spellings
                and right in spellings
                and merges.compatible(left, right)
            ):
                spellings[merged] = spellings[left] + spellings[right]
                merges.pair_ranks[left, right] = rank
                merges.origins[merged] = (rank, left, right)
        return merges

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order, checking for a higher-priority merge across the token boundary.
        """
        rank_limit, unmerged = NEVER, (-1, -1, -1)
        while self.pair_ranks.get((left, right), NEVER) >= rank_limit:
            left_rank, _, left_tail = self.origins.get(left, unmerged)
            right_rank, right_head, _ = self.origins.get(right, unmerged)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class PrefixEncoder:
    """BPE word encoder that uses an Aho-Corasick automaton to find the tokens ending at each position."""

    def __init__(self, merges: Merges):
        self._marks_word_ends = merges.marks_word_ends
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(merges.compatible)
        self._automaton = ahocorasick.Automaton()
        for token, spelling in merges.spellings.items():
            self._automaton.add_word(spelling, (token, len(spelling)))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, which must be non-empty and use the vocabulary's byte-level alphabet."""
        if self._marks_word_ends:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)
        last_tokens = [None] * len(word)
        compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                token, length = match
                if length > end or compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        token_ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            token_ids.append(token)
            end -= length
        return token_ids[::-1]
