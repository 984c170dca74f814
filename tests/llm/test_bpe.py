"""Test encoding and decoding against the tokenizers library, and the prefix encoder against naive BPE merging."""

import json
import os
import random
import struct
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelane.errors import InputError
from ratelane.llm import bpe
from ratelane.llm.prefix_encoder import Merges, PrefixEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "aaaa",
]
FRAGMENTS += [
    "\N{GREEK CAPITAL LETTER SIGMA}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{NO-BREAK SPACE}",
]


@cache
def both(path: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(Path(path).read_text()), Tokenizer.from_file(path)


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS + EDGE_CASE_TEXTS[1:]) | st.text(max_size=6)
    ).map("".join)
)
def test_encode_and_decode_match_reference_tokenizer(path, text):
    codec, reference = both(path)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode(text.encode()).tolist() == ids
    assert codec.decode(ids) == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH])
def test_encode_matches_reference_tokenizer_for_all_bmp_characters(path):
    codec, reference = both(path)
    characters = [
        chr(code_point)
        for code_point in range(1 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f" a{char}{char}1{char}." for char in characters)
    assert (
        codec.encode(text.encode()).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        pair = tuple(rng.choices(list(vocab), k=2))
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            vocab["".join(pair)] = len(vocab)
            merges.append(pair)
    encoder = PrefixEncoder(Merges.of(vocab, merges, ""))
    for _ in range(200):
        tokens = rng.choices("ab", k=rng.randint(1, 25))
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            _, pos = min(candidates)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        assert encoder.encode("".join(tokens)) == [vocab[token] for token in tokens]


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x<|endoftext|>y",
        "ab" * 30_000,
        generate_text(1, 20_000),
        "same",
        "same",
    ]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "token_ids", F.lit("replaced")
    )
    rows = bpe.decode(bpe.encode(docs, WORD_BPE_PATH), WORD_BPE_PATH).collect()
    packed = {
        row.text: row
        for row in bpe.encode_and_decode(docs, WORD_BPE_PATH, packed=True).collect()
    }
    assert len(rows) == len(texts)
    assert_extra_columns_preserved([*rows, *packed.values()])
    _, reference = both(WORD_BPE_PATH)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (
            row.decoded
            == packed[row.text].decoded
            == reference.decode(row.token_ids, skip_special_tokens=False)
        )
        assert packed[row.text].token_ids == struct.pack(
            f"<{len(row.token_ids)}I", *row.token_ids
        )


def test_decode_skips_null_and_unknown_ids(spark):
    docs = documents(spark, [(None,), ([None, 0, 10**9, -1],)], "token_ids array<int>")
    assert sorted(row.decoded for row in bpe.decode(docs, WORD_BPE_PATH).collect()) == [
        "",
        "!",
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_and_decode(documents(spark, []), WORD_BPE_PATH).collect() == []


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(Path(WORD_BPE_PATH).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(InputError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "dropout.json"))
