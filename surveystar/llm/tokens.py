"""Document tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from surveystar.llm.batches import PieceCache, iter_chunks, bytes_isin, pack_binary

# Token ids are stored in Spark as binary values of packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that never start a whitespace character in UTF-8.
_NON_WHITESPACE_BYTES = bytes(
    sorted(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
)
# ASCII punctuation, excluding the brackets and connectors used in special tokens.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'
# Latin, Greek, Cyrillic and Armenian: Unicode normalisation never composes adjacent letters in these scripts.
_UNJOINED_ALPHABETS = range(0x590)
_PROBE_TEXT = (
    "It's  one of the best, isn't it? Yes:\n 12 y...\t\xa0 é z!\n\nΣΑΣ end. x"
    + "x".join(_PUNCTUATION.decode())
)


class Encoder:
    """Encodes each text as token ids, without adding special tokens, and appends ``end_id``.

    Most tokenization time is spent on repeated words, so texts are split at pre-tokenizer
    boundaries and each distinct piece is encoded once per worker and cached. Falls back to
    encoding whole texts if the tokenizer doesn't split at those boundaries.
    """

    def __init__(self, tokenizer_path: str | Path, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self.end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts, returning one binary value of :data:`TOKEN_ID_DTYPE` ids per text."""
        if self._cuts_at_words:
            ids = self._memo.apply(texts, _word_starts)
        else:
            ids = _as_binary(map(self._ids, texts.to_pylist()))
        end_token, separator = pa.array(
            [np.array(self.end_id, TOKEN_ID_DTYPE).tobytes(), b""], ids.type
        )
        return pc.binary_join_element_wise(ids, end_token, separator)

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Encode batches of documents, yielding the ``doc_id`` and token id arrays for each chunk."""
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"]):
                yield batch["doc_id"].slice(offset, len(texts)), self(texts)
                offset += len(texts)

    @cached_property
    def largest_id(self) -> int:
        """Inclusive upper bound on the token ids in the output."""
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    @cached_property
    def _cuts_at_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            map(_breaks_word_splitting, added_tokens)
        ):
            return False
        return self._pre_tokens(_PROBE_TEXT) == [
            word
            for piece in _split_at_word_starts(_PROBE_TEXT)
            for word in self._pre_tokens(piece)
        ]

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern[str], dict[int, str]]:
        """A regex for pieces that form a single pre-token, and a table translating them to model input."""
        char_map = {}
        for letter in filter(str.isalpha, map(chr, _UNJOINED_ALPHABETS)):
            pre_tokens = self._pre_tokens(letter)
            if len(pre_tokens) == 1 and self._pre_tokens(f"a{letter}a") == [
                f"a{pre_tokens[0]}a"
            ]:
                char_map[letter] = pre_tokens[0]
        first, *rest = self._pre_tokens(" a")
        if rest or not char_map:
            return re.compile("(?!)"), {}
        return re.compile(f" ?[{''.join(char_map)}]+"), str.maketrans(
            char_map | {" ": first.removesuffix("a")}
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Encode pieces. Plain words bypass the other tokenizer stages, which take twice as long as the model."""
        (word_pattern, char_map), tokenize = (
            self._plain_words,
            self._tokenizer.model.tokenize,
        )
        return _as_binary(
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if word_pattern.fullmatch(piece)
                else self._ids(piece)
            )
            for piece in pieces
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the lowercase word BPE encoder (end token id 1). ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )


def byte_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE encoder (end token id 2). ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=2,
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark split points: a space or newline before a word, a word after a newline, and punctuation after a letter."""
    is_boundary = np.zeros(len(data), bool)
    before = data[:-1]
    after = data[1:]
    precedes_word = bytes_isin(after, _NON_WHITESPACE_BYTES)
    is_boundary[:-1] = ((before == ord(" ")) | (before == ord("\n"))) & precedes_word
    is_boundary[1:] |= (before == ord("\n")) & precedes_word
    is_boundary[1:] |= bytes_isin(before, string.ascii_letters.encode()) & bytes_isin(
        after, _PUNCTUATION
    )
    return is_boundary


def _split_at_word_starts(text: str) -> list[str]:
    data = np.frombuffer(text.encode(), np.uint8)
    return [
        piece.tobytes().decode()
        for piece in np.split(data, np.flatnonzero(_word_starts(data)))
    ]


def _breaks_word_splitting(token: AddedToken) -> bool:
    """Return whether an added token could span a split point or match inside a plain word."""
    return (
        token.lstrip
        or token.rstrip
        or token.content.isalpha()
        or len(_split_at_word_starts(f"{token.content}x")) > 1
    )


def _as_binary(encoded: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for sequence in encoded:
        ids += sequence
        offsets.append(len(ids))
    return pack_binary(
        np.array(ids, TOKEN_ID_DTYPE), TOKEN_ID_DTYPE.itemsize * np.array(offsets)
    )
