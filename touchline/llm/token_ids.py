"""Subword token id encoders that cache results so each distinct word is tokenized only once.

Tokenizer libraries are imported lazily, so other operators can run without them.
"""

import json
import os
from abc import ABC, abstractmethod
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm import arrays

# The word cache is cleared once the cached words exceed this many bytes.
MEMORY_BYTES = 16 << 20

_PUNCTUATION = b",.;:!?"
_BYTES = np.arange(256)
_IS_PUNCTUATION = np.isin(_BYTES, list(_PUNCTUATION))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# The four listed values are the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BE_SPACE = (_BYTES <= ord(" ")) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)

# SentencePiece's space marker.
_SPACE_MARK = "\u2581"


def read_tokenizer(path: str) -> str:
    """Load a tokenizer's JSON definition and validate that `WordwiseEncoder` supports it."""
    from tokenizers import Tokenizer

    definition = Tokenizer.from_file(path).to_str()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_bytes = "".join(token["content"] for token in config["added_tokens"]).encode()
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["model"]["type"] != "BPE"
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
        or set(added_bytes) & set(b" \n" + _PUNCTUATION)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def read_piece_model(path: str) -> bytes:
    """Load a serialized SentencePiece model and validate that `PieceEncoder` supports it.

    The model must have byte fallback, have no pieces containing a newline, and leave text
    unchanged apart from adding a leading space.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    probe = f"  {''.join(map(chr, range(1, 0xD800)))}  "
    if (
        model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or "<0x0A>" not in pieces
        or any("\n" in piece for piece in pieces)
    ):
        raise ValueError(
            f"{path} is not a lossless SentencePiece model that splits at line ends."
        )
    return model.serialized_model_proto()


class Encoder(ABC):
    """Caching encoder that produces the same ids as tokenizing full texts, several times faster.

    Texts are split into words only where the tokenizer always splits, so a word's ids are
    independent of its context and can be cached. `spellings` holds the bytes of each token id.
    """

    def __init__(self, spellings: list[bytes]):
        self.spellings = pa.array(spellings, pa.large_binary())
        self.token_bytes = np.array([len(spelling) for spelling in spellings])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (zero for nulls)."""
        data, text_offsets = arrays.raw_bytes(texts)
        word_offsets = self._cuts(np.frombuffer(data, np.uint8), text_offsets)
        words = _slices(data, word_offsets).dictionary_encode()
        cache_indices = self._recall(words.dictionary)[words.indices.to_numpy()]
        counts = self._counts[cache_indices]
        ids = self._ids[
            arrays.concat_ranges(
                arrays.counts_to_offsets(self._counts)[cache_indices], counts
            )
        ]
        return ids, np.diff(
            arrays.counts_to_offsets(counts)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    @abstractmethod
    def _cuts(self, byte_values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all word boundaries, including the text boundaries."""

    @abstractmethod
    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `words`, returning the concatenated ids and the token count per word."""

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, tokenizing and caching any misses."""
        if self._words.nbytes > MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids, counts = self._tokenize(new_words := words.take(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._counts = np.append(self._ids, ids), np.append(
                self._counts, counts
            )
        return cache_indices

    def _tokens_before(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(arrays.counts_to_offsets(self.token_bytes[ids]), offsets)


class WordwiseEncoder(Encoder):
    """An `Encoder` for byte-level BPE tokenizers loaded by `read_tokenizer`.

    If `plain_text` is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, plain_text: bool = False):
        from tokenizers import Tokenizer

        # Disable parallelism, as a task has one core. Also disable the tokenizer's own word cache,
        # which would outlive the tokenizer in every thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.model._resize_cache(0)
        self._tokenizer.encode_special_tokens = plain_text
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        spellings = [b""] * (max(*vocabulary.values(), *added_tokens) + 1)
        for token, token_id in vocabulary.items():
            spellings[token_id] = token.translate(_BYTE_OF_CHARACTER).encode(
                "latin-1", "replace"
            )
        self._opens_word = ~_MAY_BE_SPACE
        for token_id, token in added_tokens.items():
            spellings[token_id] = token.content.encode()
            # Whitespace before an added token is split as if it were at the end of a text.
            self._opens_word[spellings[token_id][0]] = False
        super().__init__(spellings)

    def _cuts(self, byte_values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        return _word_bounds(byte_values, text_offsets, self._opens_word)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Concatenate words that start with a space to reduce the number of tokenizer calls.
        data, offsets = arrays.raw_bytes(words)
        byte_values = np.frombuffer(data + b" ", np.uint8)
        can_merge = (byte_values[offsets[:-1]] == ord(" ")) & self._opens_word[
            byte_values[offsets[:-1] + 1]
        ]
        can_merge &= np.diff(offsets) > 1
        can_merge[::256] = False
        strings = (
            _slices(data, offsets[np.append(~can_merge, True)])
            .cast(pa.large_string())
            .tolist()
        )
        encoded = (
            encoding.ids
            for start in range(0, len(strings), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + 256], add_special_tokens=False
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.diff(self._tokens_before(ids, offsets))


class PieceEncoder(Encoder):
    """An `Encoder` for SentencePiece models loaded by `read_piece_model`.

    The caller must add the model's leading space. Text is split between two characters whenever
    the byte pair at their boundary does not occur in any piece.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        super().__init__([self._spelling(*entry) for entry in enumerate(pieces)])
        data, offsets = arrays.raw_bytes(self.spellings)
        inner_pairs = np.delete(
            _byte_pairs(np.frombuffer(data, np.uint8)), offsets[1:-1] - 1
        )
        self._is_cut = np.tile(_BYTES >> 6 != 0b10, 256)
        self._is_cut[inner_pairs] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # SentencePiece does not distinguish a literal space marker from a space.
        return super().encode(pc.replace_substring(texts, _SPACE_MARK, " "))

    def _spelling(self, piece_id: int, piece: str) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _cuts(self, byte_values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._is_cut[_byte_pairs(byte_values)]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Put each word on its own line, and drop the leading space the model adds to each string.
        data, offsets = arrays.raw_bytes(words)
        lines = np.insert(
            np.frombuffer(data, np.uint8), offsets[:-1], ord("\n")
        ).tobytes()
        offsets = offsets + np.arange(len(offsets))
        strings = _slices(lines, np.append(offsets[:-1:32], len(lines))).cast(
            pa.large_string()
        )
        encoded = (self._model.encode(string)[1:] for string in strings.tolist())
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        line_starts = self._tokens_before(ids, offsets)
        return np.delete(ids, line_starts[:-1]), np.diff(line_starts) - 1


def _byte_pairs(byte_values: np.ndarray) -> np.ndarray:
    return byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]


def _word_bounds(
    byte_values: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Split before a word's leading space, around a newline before a word, and before punctuation."""
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[text_offsets] = True
    # Treat each text as followed by a space, so lookahead never crosses into the next text.
    next_bytes = np.append(byte_values[1:], np.uint8(ord(" ")))[: len(byte_values)]
    next_bytes[text_offsets[text_offsets > 0] - 1] = ord(" ")
    separators = np.flatnonzero((byte_values == ord(" ")) | (byte_values == ord("\n")))
    separators = separators[starts_word[next_bytes[separators]]]
    is_boundary[separators] = True
    is_boundary[separators[byte_values[separators] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[next_bytes])
    is_boundary[
        before_punctuation[_IS_ALPHANUMERIC[byte_values[before_punctuation]]] + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _slices(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
