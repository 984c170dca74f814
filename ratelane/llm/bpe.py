"""Encode text to token ids, and decode ids to text, with a byte-level BPE tokenizer.

The tokenizer is loaded from a ``tokenizers`` JSON file, and results match that library exactly: ``word_splitter``
pre-tokenizes the text and ``prefix_encoder`` maps words to ids. There is no shuffle, and only the file is broadcast.
"""

import json
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.errors import InputError
from ratelane.llm.batches import map_slices
from ratelane.llm.expressions import utf8
from ratelane.llm.frames import with_struct_fields
from ratelane.llm.prefix_encoder import Merges, PrefixEncoder
from ratelane.llm.word_splitter import WordSplitter
from ratelane.sources import files

PACKED_ID = np.dtype("<i4")
# Per-worker token id cache limits: maximum number of words, and maximum word length in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 32

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_CHARACTERS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class _PackedIdCache(dict):
    """A cache of packed token ids by word, populated on first access."""

    def __init__(self, encoder: PrefixEncoder):
        self._encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self._encoder.encode(
            word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        )
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes individual texts, given the contents of a tokenizer JSON file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self._splitter = WordSplitter(spec)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._packed = _PackedIdCache(
            PrefixEncoder(
                Merges.of(model["vocab"], pairs, model["end_of_word_suffix"] or "")
            )
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        vocab = model["vocab"] | self._added
        decoder = self._splitter.library.decoder
        self._tokens = np.full(max(vocab.values()) + 1, None)
        self._tokens[list(vocab.values())] = list(vocab)
        self._join = decoder.decode if decoder else " ".join

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids."""
        packed = []
        for part in self._around_added(data.decode(errors="replace")):
            if part in self._added:
                packed.append(struct.pack("<i", self._added[part]))
            else:
                packed += map(self._packed.__getitem__, self._splitter.words(part))
        return np.frombuffer(b"".join(packed), PACKED_ID)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, keeping special tokens and skipping unknown ids."""
        ids = np.asarray(ids, int)
        return self._join(
            list(
                filter(
                    None,
                    self._tokens[ids[(ids >= 0) & (ids < len(self._tokens))]].tolist(),
                )
            )
        )


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column for the full text, without truncation, padding or surrounding special tokens.

    Special token strings in the text are encoded as those tokens. Null and empty texts yield no ids, and invalid UTF-8
    is read as U+FFFD. Each row is encoded independently, including duplicates. All rows and columns are preserved,
    except that an existing ``token_ids`` column is replaced. Empty input gives empty output.
    """
    ids = _apply_codec(
        docs.sparkSession, tokenizer_path, Codec.encode, "array<int>", utf8(text_col)
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add or replace ``decoded`` using the tokenizer's decoder, or by joining tokens with spaces if it has none.

    Special tokens are kept. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    ids = F.array_compact(F.coalesce(ids_col, F.array()))
    return df.withColumn(
        "decoded",
        _apply_codec(df.sparkSession, tokenizer_path, Codec.decode, "string", ids),
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, adding both the token ids and the text as a model will see it.

    If ``packed``, the ids are one binary value of little-endian 32-bit integers, as in training shards.
    """

    def round_trip(codec: Codec, data: bytes) -> tuple:
        ids = codec.encode(data)
        return ids.tobytes() if packed else ids, codec.decode(ids)

    schema = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    return with_struct_fields(
        docs,
        _apply_codec(
            docs.sparkSession, tokenizer_path, round_trip, schema, utf8(text_col)
        ),
    )


def _apply_codec(
    spark: SparkSession, path: str, func: Callable, return_type: str, column: Column
) -> Column:
    # Workers reuse broadcast values across tasks, so the codec stored here and its cache are reused too.
    broadcast = spark.sparkContext.broadcast(
        {"description": _validate_tokenizer(files.read_text(spark, path))}
    )

    def process_slice(values: list) -> Iterable:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["description"])
        return map(partial(func, broadcast.value["codec"]), values)

    return map_slices(process_slice, return_type, column)


def _validate_tokenizer(description: str) -> str:
    """Return the tokenizer JSON unchanged, or raise ``InputError`` if its encoding cannot be reproduced exactly."""
    spec = json.loads(description)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise InputError(
            "the tokenizer must be a byte-level BPE that adds no leading space"
        )
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if any(map(model.get, options)) or any(
        token[flag] for token in spec["added_tokens"] for flag in flags
    ):
        raise InputError(f"the tokenizer must use none of {', '.join(options + flags)}")
    return description
