"""Wrappers for public tokenizers that encode per pre-token so that results can be cached.

Text is split into pre-tokens before each space that follows a non-whitespace character. No token
in the supported vocabularies crosses such a boundary, so a text's token ids are the concatenation
of its pre-tokens' ids. A corpus has far fewer distinct pre-tokens than total words.
"""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from roadflow.functions.segments import lengths_to_offsets
from roadflow.llm.pretoken_cache import ID_TYPE, PretokenCache
from roadflow.llm.text import TextBatch

_PRETOKENS_PER_RUN = 64
_SPACE = ord(" ")
# Non-ASCII Unicode whitespace, and SentencePiece's space marker.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_SPACE_MARK = "▁"
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in (*map(chr, _UNICODE_SPACES), _SPACE_MARK)
]
_PROBE_TEXT = " It's  one of the\n 2 tests ,\t é "


class Tokenizer(ABC):
    """A tokenizer with a bounded cache of encoded pre-tokens, picklable for use on executors."""

    def __init__(self, model: bytes):
        self._model = model
        self._adds_leading_space = False
        self._open()

    def __getstate__(self) -> dict:
        return vars(self) | {"library": None, "_cache": None}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._open()

    def _open(self) -> None:
        self.library = self._load()
        self._cache = PretokenCache()

    @abstractmethod
    def _load(self):
        """Load the backend tokenizer from the serialized model."""

    @abstractmethod
    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Encode full texts with the backend, without special tokens, truncation or padding."""

    @abstractmethod
    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text."""

    def _encode_pretokens(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning flattened token ids and per-pre-token offsets."""
        return _flatten_token_ids(self.encode_whole(pretokens))

    def pretokens(self, texts: TextBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into pre-tokens, returning them in order with per-text offsets."""
        if self._adds_leading_space:
            texts = _add_leading_spaces(texts)
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        suffixes = (
            data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
        )
        is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = TextBatch(texts.data, boundaries).to_arrow().dictionary_encode()
        return pretokens, np.searchsorted(boundaries, texts.offsets)

    def pretoken_ids(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token, calling the backend only on cache misses."""
        return self._cache.ids(pretokens, self._encode_missed)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning flattened token ids and per-text offsets."""
        pretokens, offsets = self.pretokens(texts)
        ids = self.pretoken_ids(pretokens.dictionary).take(pretokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _encode_missed(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pretoken_bytes = pretokens.to_numpy(zero_copy_only=False)
        return self._encode_pretokens(
            [pretoken.decode(errors="replace") for pretoken in pretoken_bytes]
        )


class _JsonTokenizer(Tokenizer):
    def __init__(self, model: bytes):
        super().__init__(model)
        self._spellings = _spellings(self.library)

    def _load(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self._model)
        backend.no_truncation()
        backend.no_padding()
        return backend

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        if self._spellings is None:
            return self.library.decode(list(ids), skip_special_tokens=False)
        token_bytes = self._spellings.take(np.asarray(ids, np.int64))
        return TextBatch.of(token_bytes).data.decode(errors="replace")

    def _encode_pretokens(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens in concatenated chunks where possible, to amortize per-call overhead.

        The resulting token ids are mapped back to their pre-tokens by byte offset.
        """
        if self._spellings is None:
            return super()._encode_pretokens(pretokens)
        pairs = enumerate(pairwise(pretokens), start=1)
        required_splits = [
            index
            for index, (left, right) in pairs
            if right[0] != " " or left[-1].isspace()
        ]
        boundaries = sorted(
            {
                *required_splits,
                *range(0, len(pretokens), _PRETOKENS_PER_RUN),
                len(pretokens),
            }
        )
        chunks = ["".join(pretokens[start:end]) for start, end in pairwise(boundaries)]
        ids, _ = _flatten_token_ids(self.encode_whole(chunks))
        byte_offsets = TextBatch.of(pa.array(pretokens, pa.large_string())).offsets
        return ids, np.searchsorted(
            TextBatch.of(self._spellings.take(ids)).offsets, byte_offsets
        )


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, model: bytes):
        super().__init__(model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
            raise ValueError("The vocabulary has tokens that span several words")
        self._adds_leading_space = self.library.normalize("a").startswith(_SPACE_MARK)
        word_ids, word_and_space_ids = self.encode_whole(["a", "a "])
        self._lone_space = word_and_space_ids[len(word_ids) :]

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        return self.library.decode(list(map(int, ids)))

    def _encode_pretokens(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self._adds_leading_space:
            return super()._encode_pretokens(pretokens)
        # Strip each pre-token's leading space. SentencePiece adds it back unless the rest is empty.
        encoded = zip(
            pretokens, self.encode_whole([pretoken[1:] for pretoken in pretokens])
        )
        return _flatten_token_ids(
            [self._lone_space if text == " " else ids for text, ids in encoded]
        )


def load_tokenizer(file: str, directory: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` .json or a SentencePiece .model file. Only the driver needs the file.

    A relative ``file`` is resolved against ``directory``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)
    tokenizer_classes = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
    if path.suffix not in tokenizer_classes:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    tokenizer = tokenizer_classes[path.suffix](path.read_bytes())
    probe_ids, _ = tokenizer.encode(TextBatch.of(pa.array([_PROBE_TEXT])))
    if [probe_ids.tolist()] != tokenizer.encode_whole([_PROBE_TEXT]):
        raise ValueError(
            f"{path} does not encode each word independently of its neighbours"
        )
    return tokenizer


def _add_leading_spaces(texts: TextBatch) -> TextBatch:
    is_nonempty = texts.lengths > 0
    data = np.insert(
        np.frombuffer(texts.data, np.uint8), texts.offsets[:-1][is_nonempty], _SPACE
    )
    return TextBatch(data.tobytes(), lengths_to_offsets(texts.lengths + is_nonempty))


def _spellings(backend: tokenizers.Tokenizer) -> pa.Array | None:
    """Return the bytes for each token id, or ``None`` if encoding may not be lossless."""
    pre_tokenizer = backend.pre_tokenizer
    vocabulary = backend.get_vocab()
    added_tokens = backend.get_added_tokens_decoder()
    if (
        backend.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return None
    strips_spaces = any(token.lstrip or token.rstrip for token in added_tokens.values())
    if strips_spaces or not set(ByteLevel.alphabet()) <= set(vocabulary):
        return None
    # Printable bytes map to themselves; code points from 256 up map to the remaining bytes.
    char_to_byte = {
        ord(char): ord(char) for char in ByteLevel.alphabet() if ord(char) < 256
    }
    char_to_byte |= dict(
        enumerate(sorted(set(range(256)) - set(char_to_byte)), start=256)
    )
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        if token_id in added_tokens:
            token_bytes[token_id] = token.encode()
        else:
            token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(token_bytes, pa.large_binary())


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
