"""Batch tokenisation, with a word-level cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthcast.llm.arrays import to_list_array, offsets
from hearthcast.llm.token_shards import required_bits
from hearthcast.llm.words import Words

# Each worker caches the token ids of about this many distinct words, at roughly 50 bytes per word.
REMEMBERED_WORDS = 1_500_000

_CACHE_SLOTS = 1 << 23
_WORDS_PER_TEXT = 64
_SEPARATOR_WORD = "^"
_TRAILING_PUNCTUATION = list(b"!,.:;?")
_PROBE_TEXT = "It's  a Test:\tnaïve 12\n\nwords , 're-read. Yes, Mr. Unheardofname; etc. Why? Oh! "


@dataclass(frozen=True)
class Encoding:
    """A serialised tokenizer from the ``tokenizers`` library, and the end-of-document token id.

    Attributes:
        definition: the contents of the tokenizer's JSON file, so executors do not need the file itself.
        by_word: encode each distinct word only once. This is many times faster, and produces the same
            ids if the tokenizer discards whitespace and never uses context across it.
    """

    definition: str
    end_id: int
    bits: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Self:
        """Load a tokenizer. Raises ValueError if ``by_word`` would change how it encodes a probe text."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and not _rewrite_preserves_ids(tokenizer, list):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(tokenizer.to_str(), end_id, required_bits(max_id + 1), by_word)

    def encoder(self) -> Callable[[list[bytes]], pa.ListArray]:
        """Return a function that maps UTF-8 texts to token ids, without the end id. It caches words if ``by_word`` is set."""
        # Each task has one core, so extra threads would only add stack and heap overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if not self.by_word:
            return lambda texts: _encode(tokenizer, _decode_utf8(texts))
        encode = _CachingWordEncoder(tokenizer)
        # Normalise for more cache hits: a third of distinct words differ only by an initial capital or trailing punctuation.
        return (
            (lambda texts: encode(_normalise_texts(texts)))
            if _rewrite_preserves_ids(tokenizer, _normalise_texts)
            else encode
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encode = tokenizer.encode_batch_fast
    ids = [
        encoded.ids
        for batch in batched(texts, 256)
        for encoded in encode(batch, add_special_tokens=False)
    ]
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32),
        [len(token_ids) for token_ids in ids],
    )


def _decode_utf8(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _rewrite_preserves_ids(
    tokenizer: Tokenizer, rewrite: Callable[[list[bytes]], list[bytes]]
) -> bool:
    """Check whether a probe text produces the same ids when its words are rewritten and encoded individually."""
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return (
        _encode(tokenizer, [probe]).values
        == _encode(tokenizer, _decode_utf8(rewrite(probe.encode().split()))).values
    )


def _normalise_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase the first letter of each word and insert a space before trailing punctuation."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8).copy()
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    data[1:][is_whitespace[:-1] & (data[1:] - ord("A") < 26)] += ord("a") - ord("A")
    last_byte_idx = np.flatnonzero(is_whitespace[2:] & (data[:-2] - ord("a") < 26)) + 1
    punctuation_idx = last_byte_idx[np.isin(data[last_byte_idx], _TRAILING_PUNCTUATION)]
    normalised = np.insert(data, punctuation_idx, ord(" ")).tobytes()
    bounds = offsets([len(text) + 1 for text in texts])
    return [
        normalised[start:end]
        for start, end in pairwise(
            (bounds + punctuation_idx.searchsorted(bounds)).tolist()
        )
    ]


def _encode_joined(tokenizer: Tokenizer, words: list[bytes]) -> pa.ListArray:
    """Encode words in separator-delimited batches, which is cheaper than encoding them individually."""
    separator_ids = tokenizer.encode(_SEPARATOR_WORD, add_special_tokens=False).ids
    ids = []
    sizes = []
    for batch in batched(words, _WORDS_PER_TEXT):
        text = _decode_utf8([f" {_SEPARATOR_WORD} ".encode().join([*batch, b""])])
        token_ids = np.array(
            tokenizer.encode_batch_fast(text, add_special_tokens=False)[0].ids,
            np.uint32,
        )
        if len(separator_ids) == 1 and len(
            ends := np.flatnonzero(token_ids == separator_ids[0]).tolist()
        ) == len(batch):
            ids.append(token_ids[token_ids != separator_ids[0]])
            sizes += [end - start - 1 for start, end in zip([-1, *ends], ends)]
        else:
            ids_per_word = _encode(tokenizer, _decode_utf8(batch))
            ids.append(ids_per_word.values.to_numpy())
            sizes += ids_per_word.value_lengths().to_pylist()
    return to_list_array(np.concatenate([np.empty(0, np.uint32), *ids]), sizes)


class _ByteStringBuffer:
    """An append-only list of byte strings stored in a contiguous buffer."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(8)

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    def extend(self, data: bytes, sizes: np.ndarray) -> None:
        self._bounds += (len(self._data) + offsets(sizes)[1:]).tobytes()
        self._data += data

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(places)


class _CachingWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        # Each slot holds the index of the last word that hashed to it, and initially points to the empty word.
        self._words, self._ids, self._slots = (
            _ByteStringBuffer(),
            _ByteStringBuffer(),
            np.zeros(_CACHE_SLOTS, np.int32),
        )
        self._learn([b""])

    def _learn(self, words: list[bytes]) -> None:
        ids = _encode_joined(self._tokenizer, words)
        self._words.extend(b"".join(words), np.fromiter(map(len, words), int))
        self._ids.extend(
            ids.values.to_numpy().tobytes(), 4 * ids.value_lengths().to_numpy()
        )

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = Words(texts)
        word_bytes = words.spelling(np.arange(len(words)))
        slots = words.hashes.view(np.int64) & _CACHE_SLOTS - 1
        cache_idx = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(cache_idx), word_bytes)
        ).to_numpy()
        new_words = word_bytes.take(misses).dictionary_encode()
        self._slots[slots[misses]] = cache_idx[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        self._learn(new_words.dictionary.to_pylist())

        _, byte_bounds, ids = self._ids.take(cache_idx).buffers()
        bounds = np.frombuffer(byte_bounds, np.int64)[words.bounds] // 4
        return to_list_array(np.frombuffer(ids, np.uint32, bounds[-1]), np.diff(bounds))
