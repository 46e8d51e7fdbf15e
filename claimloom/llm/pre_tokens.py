"""Split texts into pre-tokens: substrings that a tokenizer encodes identically regardless of context.

A small set of pre-tokens makes up most of a corpus, so encoding each one once saves most of the tokenization work.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimloom.llm.arrays import (
    Spans,
    decode_spans,
    non_whitespace_mask,
    mask_to_spans,
    texts_to_buffer,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE_MARKER = "▁"
_PROBE_TEXT = (
    f" It's  of the\tfirst 12 345,\n line  {_SPACE_MARKER} été .\r\n\n  中文 ́x "
)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, to be sent to the executors."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the tokenizer file at ``path``. Relative paths are resolved against TOKENIZER_DIR if it is set.

        Raises ``ValueError`` if the tokenizer's tokens can span the spaces between words.
        """
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        tokenizer_file = cls(file.read_bytes(), file.suffix == ".model")
        if not encoder_for(tokenizer_file).splits_safely():
            raise ValueError(
                f"{file} does not encode words independently of their neighbours"
            )
        return tokenizer_file


class Encoder:
    """Splits texts before each space that follows a visible character, and encodes the resulting pre-tokens."""

    # Number of bytes to skip at each split point because the tokenizer reinserts them.
    skipped = 0

    def pre_tokens(self, texts: pa.Array) -> tuple[np.ndarray, Spans]:
        """Return the byte buffer of ``texts`` and the spans of its pre-tokens."""
        data, offsets = texts_to_buffer(texts)
        space_idx = np.flatnonzero(data == ord(" "))
        # Non-ASCII whitespace and the space marker start with byte C2, E1, E2 or E3. Skipping a split is always safe.
        may_follow_whitespace = (data.take(space_idx - 2, mode="wrap") == 0xC2) | (
            data.take(space_idx - 3, mode="wrap") - np.uint8(0xE1) < 3
        )
        split_points = space_idx[
            (data[space_idx - 1] > ord(" "))
            & (data[space_idx + 1] != ord("\n"))
            & ~may_follow_whitespace
        ]
        is_non_empty = np.diff(offsets) > 1
        start = np.sort(
            np.concatenate([offsets[:-1][is_non_empty], split_points + self.skipped]),
            kind="stable",
        )
        end = np.sort(
            np.concatenate([split_points, offsets[1:][is_non_empty] - 1]), kind="stable"
        )
        return data, Spans(start, end, np.searchsorted(start, offsets))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece, without adding special tokens."""
        raise NotImplementedError

    def splits_safely(self) -> bool:
        """Check that a probe text of edge cases encodes to the same ids with and without splitting."""
        data, spans = self.pre_tokens(pa.array([_PROBE_TEXT]))
        return np.array_equal(
            self.encode(decode_spans(data, spans.start, spans.end))[0],
            self.encode([_PROBE_TEXT])[0],
        )


class _SentencePieceEncoder(Encoder):
    skipped = 1

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def encode(self, pieces):
        encoded = self._model.encode(pieces, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def splits_safely(self):
        vocabulary = self._model.id_to_piece(list(range(self._model.vocab_size())))
        return super().splits_safely() and not any(
            _SPACE_MARKER in token.lstrip(_SPACE_MARKER) for token in vocabulary
        )


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes):
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._drops_white_space = np.array_equal(
            self.encode(["\ta\x0b\x0c b\r\n"])[0], self.encode(["a", "b"])[0]
        )

    def pre_tokens(self, texts):
        if not self._drops_white_space:
            return super().pre_tokens(texts)
        data, offsets = texts_to_buffer(texts)
        return data, mask_to_spans(non_whitespace_mask(data), offsets)

    def encode(self, pieces):
        encoded = self._model.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            np.array(encoded.word_ids, int), minlength=len(pieces)
        )


@lru_cache(maxsize=2)
def encoder_for(file: TokenizerFile) -> Encoder:
    """Load the encoder for ``file``. Each worker caches it across tasks."""
    return (_SentencePieceEncoder if file.is_sentencepiece else _JsonEncoder)(
        file.content
    )
