"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of the text length.

Appending text can change earlier tokens, but only within a bounded distance: each step back requires a
merge of a higher rank than the previous one (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
``compute_lookahead`` computes that bound, and the encoder emits the tokens that precede the lookahead window.
"""

import codecs
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import Any

import regex

# The pattern implied by a ByteLevel pre-tokenizer with ``use_regex`` enabled.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The supported word patterns look at most this many characters past a word, as in 'll.
_PATTERN_LOOKAHEAD = 3

# Matches the last character that NFC can neither reorder nor compose with preceding characters.
_LAST_STARTER = regex.compile(r"(?rV1)[\p{ccc=0}&&\p{NFC_QC=Y}]")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], sizes: Sequence[int]
) -> int:
    """Return how many bytes before a chunk boundary may be tokenized differently depending on later input.

    ``merges`` holds (left, right, merged) in rank order, and ``sizes`` holds each token's length in bytes.
    ``max_distance[token]`` is how far before the boundary the first affected token can start if it is ``token``.
    """
    max_distance = [0] * len(sizes)
    merge_inputs = set()
    for left, right, merged in merges:
        if merged in merge_inputs:
            raise ValueError(
                "A merge makes a token that an earlier merge needs, so no lookahead is known to suffice."
            )
        merge_inputs.update((left, right))
        max_distance[left] = max(max_distance[left], max_distance[right] + sizes[left])
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance)


class Vocabulary:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    Token ids are *packed* into a bytes object as unsigned 32-bit little-endian integers.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        _validate_tokenizer_spec(spec)
        normalizers = [
            step["type"] for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ]
        patterns = [
            step["pattern"]["Regex"]
            for step in _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")[:-1]
        ]
        self.composes = "NFC" in normalizers
        self.lowers = "Lowercase" in normalizers
        self.word_pattern = regex.compile(
            patterns[0] if patterns else _PRETOKENIZER_PATTERN
        )
        self.has_decoder = spec["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alphabet = _build_byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        vocab_size = max([*ids.values(), *self.special_ids.values()]) + 1
        self.spellings = [b""] * vocab_size
        self.contents = [b""] * vocab_size
        self.sizes = [0] * vocab_size
        for token, token_id in ids.items():
            stem = token.removesuffix(word_suffix)
            self.spellings[token_id], self.sizes[token_id] = token.encode(), len(stem)
            self.contents[token_id] = bytes(map(char_to_byte.get, stem)) + b" " * (
                stem != token
            )
        for token, token_id in self.special_ids.items():
            self.spellings[token_id] = self.contents[token_id] = token.encode()

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._inner_ids = [ids[char] for char in alphabet]
        self._final_ids = [ids[char + word_suffix] for char in alphabet]
        # Add one byte, since the last byte seen may turn out to be the end of a word.
        self.lookahead = compute_lookahead(self._merges, self.sizes) + 1
        self.packed_words = _WordCache(self)

    def normalize(self, text: str) -> str:
        """Apply the configured normalization. Lowercasing is per character, so it never produces a final sigma."""
        text = unicodedata.normalize("NFC", text) if self.composes else text
        return text.replace("Σ", "σ").lower() if self.lowers else text

    def merge(self, word_bytes: bytes, ends_word: bool) -> list[int]:
        """Tokenize all or part of a word, applying the lowest-ranked merge first and the leftmost on ties."""
        tokens = [*map(self._inner_ids.__getitem__, word_bytes), None]
        if ends_word:
            tokens[-2] = self._final_ids[word_bytes[-1]]
        get_rank, sizes = self._ranks.get, self.sizes
        prev_positions = list(range(-1, len(word_bytes)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = self._merges[rank]
            if tokens[pos] != left or tokens[right_pos := pos + sizes[left]] != right:
                continue
            prev_pos = prev_positions[pos]
            next_pos = pos + sizes[merged]
            tokens[pos], tokens[right_pos], prev_positions[next_pos] = merged, None, pos
            if (rank := get_rank((tokens[prev_pos], merged))) is not None:
                heapq.heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, tokens[next_pos]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


class _WordCache(dict):
    """A cache of packed token ids for complete words, cleared entirely when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        packed = _pack(self._vocabulary.merge(word.encode(), ends_word=True))
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class Encoder:
    """Incrementally encodes text chunks into packed token ids. The output is independent of chunk boundaries.

    Between calls it buffers the lookahead, one token and a few characters. Only a contiguous run of
    combining marks is buffered in full, because normalization may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._special_reach = max(map(len, vocabulary.special_ids), default=1) - 1
        self._raw = ""
        self._unsplit = ""
        self._open_word = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._unsplit) + len(self._open_word)

    def feed(self, text: str, last: bool = False) -> bytes:
        """Encode a chunk and return the tokens that are now stable. The encoder resets after the ``last`` chunk."""
        *parts, remainder = self._vocabulary.special_pattern.split(self._raw + text)
        packed = []
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            packed += self._split(plain_text, last=True), _pack(
                [self._vocabulary.special_ids[special_token]]
            )
        stable_end = len(remainder)
        if not last:
            starter = _LAST_STARTER.search(
                remainder, 0, max(len(remainder) - self._special_reach, 0)
            )
            stable_end = starter.start() if starter else 0
        self._raw = remainder[stable_end:]
        return b"".join([*packed, self._split(remainder[:stable_end], last)])

    def _split(self, raw_text: str, last: bool) -> bytes:
        text = self._unsplit + self._vocabulary.normalize(raw_text)
        words = self._vocabulary.word_pattern.findall(text)
        pending_start, partial_word = len(text), ""
        while words and not last:
            word_start = text.rfind(words[-1], 0, pending_start)
            if word_start + len(words[-1]) <= len(text) - _PATTERN_LOOKAHEAD:
                break
            pending_start = word_start
            partial_word = words.pop()
        self._unsplit = text[pending_start:]

        packed = b""
        if self._open_word and words:
            word_tail, self._open_word = (
                self._open_word + words.pop(0)[_PATTERN_LOOKAHEAD:].encode(),
                b"",
            )
            packed = _pack(self._vocabulary.merge(word_tail, ends_word=True))
        packed += b"".join(map(self._vocabulary.packed_words.__getitem__, words))
        return (
            packed + self._advance(partial_word)
            if len(partial_word) > 2 * _PATTERN_LOOKAHEAD
            else packed
        )

    def _advance(self, word: str) -> bytes:
        """Emit the stable tokens of a partial word.

        A long word is a run of a single character class, so the pattern only needs to see its prefix and suffix.
        """
        tail_start = len(word) - _PATTERN_LOOKAHEAD
        word_bytes = (
            self._open_word
            + word[_PATTERN_LOOKAHEAD if self._open_word else 0 : tail_start].encode()
        )
        self._unsplit = word[:_PATTERN_LOOKAHEAD] + self._unsplit[tail_start:]
        stable_tokens = []
        emitted_bytes = 0
        stable_end = len(word_bytes) - self._vocabulary.lookahead
        for token in (
            self._vocabulary.merge(word_bytes, ends_word=False)
            if stable_end > 0
            else ()
        ):
            if emitted_bytes + self._vocabulary.sizes[token] > stable_end:
                break
            stable_tokens.append(token)
            emitted_bytes += self._vocabulary.sizes[token]
        self._open_word = word_bytes[emitted_bytes:]
        return _pack(stable_tokens)


class Decoder:
    """Incrementally decodes token ids into text, buffering only the bytes of an incomplete character.

    With ``restore``, or if the tokenizer declares a decoder, tokens decode to their bytes and the end-of-word
    suffix to a space. Otherwise the token strings are joined with spaces, as in the ``tokenizers``
    library. Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, restore: bool = False):
        restore = restore or vocabulary.has_decoder
        tokens = vocabulary.contents if restore else vocabulary.spellings
        self._bytes_of = dict(enumerate(tokens)).get
        self._separator = b"" if restore else b" "
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Decode ids and return the characters that are now complete. The decoder resets after the ``last`` chunk."""
        content = self._separator.join(filter(None, map(self._bytes_of, ids)))
        if content and self._started:
            content = self._separator + content
        self._started = not last and (self._started or bool(content))
        return self._characters.decode(content, last)


def _pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(fallbacks)
        for byte in range(256)
    ]


def _get_stage_steps(
    stage: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return stage.get(steps_key, [stage]) if stage else []


def _validate_tokenizer_spec(spec: dict[str, Any]) -> None:
    """Raise ``ValueError`` for unsupported settings, which would otherwise silently produce the wrong tokens."""
    model = spec["model"]
    split_steps = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    settings = [
        (step["type"], step.get("behavior"), step.get("invert"), step.get("use_regex"))
        for step in split_steps
    ]
    drops_spaces = settings == [
        ("Split", "Removed", True, None),
        ("ByteLevel", None, None, False),
    ]
    known_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if drops_spaces:
        known_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in known_normalizers
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ),
        "pre_tokenizer": (drops_spaces or settings == [("ByteLevel", None, None, True)])
        and not split_steps[-1]["add_prefix_space"],
        "added_tokens": not any(
            token[flag] for token in spec["added_tokens"] for flag in token_flags
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"Unsupported tokenizer settings in: {', '.join(unsupported)}."
        )
