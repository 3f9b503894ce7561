"""Running a byte-level tokenizer (A) and a SentencePiece one (B) over the same words, inside a task.

Neither makes a token across a space that follows a visible character. Texts are cut there, and each distinct
word of a batch is tokenized once, with the space before it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_SEPARATOR = re.compile(r" (?<=\S )(?!\Z)")

_SPACE_MARK = "▁"
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Tokens:
    """The ``ids`` of one tokenizer for a row of words, and the byte offset at which each token ``ends``."""

    ids: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of A's JSON file and of B's model file. B must put a space before a text by itself."""

    byte_level: str
    pieces: bytes

    def encode(self, words: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both sides' tokens for the words in a row, and the offset at which each word ends.

        A word whose tokens on either side do not spell it has no tokens and no length.
        """
        phrases = list(_batch_words(words))
        encoded = list(
            chain.from_iterable(map(self._faithful, phrases, *self._ids(phrases)))
        )
        lengths = [
            len(word.encode()) + 1 if a else 0
            for phrase, a, _ in encoded
            for word in phrase
        ]
        sides = []
        for side, spellings in enumerate(self._spellings, 1):
            ids = np.fromiter(
                chain.from_iterable(phrase[side] for phrase in encoded), np.int32
            )
            sides.append(
                Tokens(ids, np.cumsum(np.fromiter(map(len, spellings), np.int64)[ids]))
            )
        return *sides, np.cumsum(lengths, dtype=np.int64)

    def _faithful(
        self, phrase: list[str], a: list[int], b: list[int]
    ) -> list[tuple[list[str], list[int], list[int]]]:
        """The phrase with its ids, or its single words with theirs if one of them does not come back unchanged."""
        wanted = f" {' '.join(phrase)}".encode()
        if all(
            b"".join(map(own.__getitem__, ids)) == wanted
            for own, ids in zip(self._spellings, (a, b))
        ):
            return [(phrase, a, b)]
        if len(phrase) == 1:
            return [(phrase, [], [])]
        singles = [[word] for word in phrase]
        return list(
            chain.from_iterable(map(self._faithful, singles, *self._ids(singles)))
        )

    def _ids(
        self, phrases: list[list[str]]
    ) -> tuple[Iterator[list[int]], Iterator[list[int]]]:
        (a, b), texts = self._models, [" ".join(phrase) for phrase in phrases]
        by_a = (
            a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
            for text in texts
        )
        return by_a, map(b.encode, texts)

    @cached_property
    def _models(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        a = Tokenizer.from_str(self.byte_level)
        a.encode_special_tokens = True
        a.no_truncation()
        a.no_padding()
        return a, SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def _spellings(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes that each id stands for, on either side."""
        a, b = self._models
        pieces = [b.id_to_piece(number) for number in range(b.get_piece_size())]
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError(
                "The SentencePiece model has pieces that span words, which is not supported."
            )
        # A byte-level vocabulary writes each invisible byte as the next free character from U+0100 on.
        hidden = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        shown = {256 + place: byte for place, byte in enumerate(hidden)}
        entries = (a.id_to_token(number) or "" for number in range(a.get_vocab_size()))
        return [
            entry.translate(shown).encode("latin-1", "replace") for entry in entries
        ], [
            (
                bytes.fromhex(piece[3:5])
                if b.is_byte(number)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for number, piece in enumerate(pieces)
        ]


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    """Runs of words that can be tokenized in one call. White space at a word's end would merge with the next."""
    phrase = []
    for word in words:
        phrase.append(word)
        if len(phrase) == _WORDS_PER_CALL or word[-1].isspace():
            yield phrase
            phrase = []
    if phrase:
        yield phrase
