"""Test the streaming tokenizer against the ``tokenizers`` library. The edge-case texts are synthetic."""

import hashlib
import json
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortmill.llm import bpe, queries
from cohortmill.llm.bpe_transducer import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead,
)
from tests.llm.support import (
    documents,
    collect_sorted,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support.frames import assert_same_rows

WORDS = queries.TOKENIZER_FILE
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'sTrevmld 019!.<|>\n\t\x00\x1c\x85\xa0᠎ ßİΣ½²ﬁ語😀",
    *("é", "̣", "̸", "ᄀ", "ᅡ", "ᆨ", "'ll", "'re", "</w>", "<|endoftext|>"),
    *(
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        " " * 9,
        "!" * 9,
        "internationalisation",
    ),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers_for(name):
    return Vocabulary(get_tokenizer_path(name).read_text()), Tokenizer.from_file(
        str(get_tokenizer_path(name))
    )


def encode_streaming(encoder, chunks):
    return np.frombuffer(
        b"".join([*map(encoder.feed, chunks), encoder.feed("", last=True)]), "<u4"
    ).tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    step=st.integers(1, 30),
)
def test_encoding_and_decoding_match_reference_for_any_chunk_size(name, text, step):
    vocabulary, reference = tokenizers_for(name)
    ids = encode_streaming(
        Encoder(vocabulary),
        [text[start : start + step] for start in range(0, len(text), step)],
    )
    assert ids == reference.encode(text, add_special_tokens=False).ids
    decoder = Decoder(vocabulary)
    decoded = "".join(
        [*(decoder.feed([token]) for token in ids), decoder.feed([], last=True)]
    )
    assert decoded == reference.decode(ids, skip_special_tokens=False)
    assert name == WORDS or decoded == text


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("alphabet", ["a", "ha", "etaoinshr", "!.-=", "é語", " ", "12"])
def test_very_long_word_is_encoded_with_bounded_buffer(name, alphabet):
    vocabulary, reference = tokenizers_for(name)
    word = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = Encoder(vocabulary)
    packed = b""
    for start in range(0, len(word), 97):
        packed += encoder.feed(word[start : start + 97])
        assert encoder.held <= vocabulary.lookahead + max(vocabulary.sizes) + 25
    ids = np.frombuffer(packed + encoder.feed("", last=True), "<u4").tolist()
    assert ids == reference.encode(word, add_special_tokens=False).ids


def test_lookahead_covers_merge_chain_where_last_letter_determines_first_token():
    letters = "abcdefghijklmnopqrstuvwxyz"
    spec = json.loads(get_tokenizer_path(BYTES).read_text())
    merges = [list(pair) for pair in pairwise(letters)][::-1]
    tokens = [*list(spec["model"]["vocab"])[:256], *map("".join, merges)]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
    }
    tokenizer_json = json.dumps({**spec, "added_tokens": []})
    vocabulary = Vocabulary(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert reference.encode(letters).ids[0] != reference.encode(letters[:-1]).ids[0]
    assert vocabulary.lookahead == len(letters)
    for text in (letters * 3, letters[:-1] * 3):
        assert encode_streaming(Encoder(vocabulary), text) == reference.encode(text).ids


def test_rejects_non_streamable_merges_and_settings():
    with pytest.raises(ValueError, match="earlier merge"):
        compute_lookahead([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(
            json.dumps(
                {
                    **json.loads(get_tokenizer_path(BYTES).read_text()),
                    "normalizer": {"type": "NFKC"},
                }
            )
        )


def test_decoder_buffers_incomplete_utf8_character():
    vocabulary, reference = tokenizers_for(BYTES)
    *prefix_ids, last_id = reference.encode("😀").ids
    decoder = Decoder(vocabulary)
    assert [
        decoder.feed(prefix_ids),
        decoder.feed([last_id]),
        decoder.feed(prefix_ids, last=True),
    ] == ["", "😀", "�"]


def test_sample_token_digests_match_reference(spark, sample_dir):
    _, reference = tokenizers_for(WORDS)

    def compute_digests(row):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    assert_same_rows(
        queries.compute_token_digests(spark, sample_dir),
        map(compute_digests, table(sample_dir, "documents")),
    )


def test_edge_case_rows_round_trip(spark):
    vocabulary = bpe.load_vocabulary(spark, str(get_tokenizer_path(BYTES)))
    texts = [
        None,
        "",
        " ",
        "".join(FRAGMENTS),
        "same",
        "same",
        generate_text(1, 200_000),
        "x" * 100_000,
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["token_ids", "decoded", "_spare", "a.b"], lit("own"))
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_same_rows(
        decoded_df, [(n, "own", "own", text or "") for n, text in enumerate(texts)]
    )
    assert (
        "Exchange" not in get_executed_plan(decoded_df)
        and bpe.round_trip(docs.limit(0), vocabulary).isEmpty()
    )


def test_decode_restores_words_and_skips_invalid_token_ids(spark):
    vocabulary, reference = tokenizers_for(WORDS)
    rows = [(0, [None, -1, *reference.encode("Héllo,  world").ids, 10**6]), (1, None)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"),
        vocabulary,
        restore=True,
    )
    assert [row["decoded"] for row in collect_sorted(decoded_df)] == [
        "héllo , world ",
        "",
    ]
