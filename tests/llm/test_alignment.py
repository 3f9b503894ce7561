"""Test cross-tokenizer alignment against a reference that runs both libraries on full texts and counts each link."""

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortmill.llm import alignment, queries
from tests.llm.support import (
    DOCUMENT_TYPES,
    documents,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support.frames import assert_same_rows, create_dataframe

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in queries.ALIGNED_FILES
]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

# Synthetic fragments that, when concatenated, the two tokenizers split at different boundaries.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "\0",
    "the",
    "in",
    "'s",
    "é",
    "日本",
    "😀",
    "12",
    "!",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    " a",
    "a▁b c",
    "<|endoftext|> <s></s><unk> <0x41>",
    "�",
    "﻿a",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return alignment.load_tokenizers(
        spark, *(f"file:{path}" for path in TOKENIZER_PATHS)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def reference_alignment(text):
    """Return both tokenizers' token counts, the aligned groups and the links for a text."""
    tokenizer_a, tokenizer_b = libraries()
    ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    pieces = [(tokenizer_b.is_byte(n), tokenizer_b.id_to_piece(n)) for n in ids[1]]
    token_bytes = (
        [bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(n))) for n in ids[0]],
        [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte
                else piece.replace("▁", " ").encode()
            )
            for is_byte, piece in pieces
        ],
    )
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return 0, 0, [], []
    byte_to_token = (
        [position for position, token in enumerate(side) for _ in token]
        for side in token_bytes
    )
    links = [(ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token))]
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    boundaries = set(end_offsets[0]) & set(end_offsets[1])
    serialized = (
        "".join(f"{n}{';' if end in boundaries else ','}" for n, end in zip(*side))
        for side in zip(ids, end_offsets)
    )
    return (
        len(ids[0]),
        len(ids[1]),
        list(map("|".join, zip(*(groups.split(";")[:-1] for groups in serialized)))),
        links,
    )


def reference_scores_and_pairs(rows):
    """Return the expected rows of ``LinkIndex.scores`` and ``LinkIndex.pairs``."""
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in alignments for link in links)
    doc_counts = Counter(link for *_, links in alignments for link in set(links))
    max_counts = Counter()
    for (_, b), n in counts.items():
        max_counts[b] = max(max_counts[b], n)
    is_best = {pair: n == max_counts[pair[1]] for pair, n in counts.items()}
    scores = [
        (
            *doc_fields,
            len(groups),
            len(links),
            ";".join(groups),
            sum(map(is_best.get, links)),
            sum(map(counts.get, links)),
        )
        for *doc_fields, groups, links in alignments
    ]
    return scores, [
        (*pair, doc_counts[pair], n, is_best[pair]) for pair, n in counts.items()
    ]


def test_sample_documents_match_reference(spark, tiny_dir):
    scores, _ = reference_scores_and_pairs(
        [(row["doc_id"], row["text"]) for row in table(tiny_dir, "documents")]
    )
    expected = [
        (*row[:5], *row[6:], row[5] and sha256(row[5].encode()).hexdigest())
        for row in scores
    ]
    assert_same_rows(queries.compute_token_alignment(spark, tiny_dir), expected)


def test_edge_cases_duplicates_and_ties_with_and_without_broadcast(
    spark, tokenizers, no_broadcast
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts]),
        (3, "a "),
        (3, "another"),
        (None, "nameless"),
    ]
    docs = create_dataframe(spark, DOCUMENT_TYPES, rows).withColumns(
        dict.fromkeys(["ordinal", "key", "groups"], lit("own"))
    )
    index, (scores, pairs) = alignment.index(
        docs.repartition(3), tokenizers
    ), reference_scores_and_pairs(rows)
    assert_same_rows(index.pairs, pairs)
    assert_same_rows(index.scores(), scores)
    shuffled_df = index.scores(broadcast_pairs=0)
    assert_same_rows(shuffled_df, scores)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert max(Counter(b for _, b, *_, is_best in pairs if is_best).values()) > 1


def test_index_handles_many_bit_planes_and_blocks_sharing_a_word(
    spark, tokenizers, monkeypatch
):
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", 300)
    rows = list(
        enumerate(
            [
                *(generate_text(n, 20) for n in range(100)),
                "the " * 70_000 + generate_text(0, 5000),
            ]
        )
    )
    index, (scores, pairs) = alignment.index(
        create_dataframe(spark, DOCUMENT_TYPES, rows), tokenizers
    ), reference_scores_and_pairs(rows)
    assert index.postings.select("block").distinct().count() > 20
    assert_same_rows(index.pairs, pairs)
    assert_same_rows(index.scores(), scores)


def test_merged_bitmaps_return_documents_containing_token(spark, tokenizers):
    texts = [generate_text(n, 3) for n in range(300)]
    token_id = reference_alignment(texts[0])[3][0][1]
    matched_df = alignment.index(documents(spark, texts), tokenizers).documents_linking(
        col("b") == token_id
    )
    expected = [
        (n,)
        for n, text in enumerate(texts)
        if any(b == token_id for _, b in reference_alignment(text)[3])
    ]
    assert_same_rows(matched_df.select("doc_id"), expected)


@pytest.mark.parametrize("texts", [[], [None, ""], ["▁"]])
def test_input_without_tokens_has_zero_scores_and_no_pairs(spark, tokenizers, texts):
    index = alignment.index(documents(spark, texts), tokenizers)
    assert_same_rows(
        index.scores(), [(n, 0, 0, 0, 0, "", 0, 0) for n in range(len(texts))]
    )
    assert index.pairs.isEmpty()
