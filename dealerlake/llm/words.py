"""Word splitting and dictionary encoding, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealerlake.llm.arrays import (
    byte_view,
    from_bytes,
    from_values,
    list_view,
    lengths_to_offsets,
    batch_ranges,
)

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Non-ASCII punctuation and whitespace in UTF-8: (lead byte, min second byte, max second byte, length).
_MULTIBYTE_SEPARATORS = (
    (0xC2, 0x80, 0xBF, 2),  # U+0080 to U+00BF
    (0xE2, 0x80, 0x81, 3),  # U+2000 to U+207F
    (0xE3, 0x80, 0x80, 3),  # U+3000 to U+303F
)

# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


@dataclass(frozen=True)
class WordSpans:
    """Dictionary-encoded words (runs of letters and digits) in a batch of texts.

    Word ``i`` spans bytes ``starts[i]`` to ``ends[i]``, and its lowercase form is ``vocabulary[codes[i]]``. ``offsets``
    delimits the words of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the word spans of the UTF-8 texts delimited by ``offsets`` in ``data``."""
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, min_second_byte, max_second_byte, length in _MULTIBYTE_SEPARATORS:
        matches = np.flatnonzero(data == lead_byte)
        matches = matches[
            (data[matches + 1] >= min_second_byte)
            & (data[matches + 1] <= max_second_byte)
        ]
        in_word[matches[:, None] + np.arange(length)] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = from_bytes(
        data[in_word], lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    return WordSpans(
        pc.utf8_lower(words.dictionary),
        words.indices.to_numpy(),
        starts,
        ends,
        starts.searchsorted(offsets),
    )


class CachedWordEncoder:
    """Tokenizes texts word by word, with a least-frequently-used (LFU) cache of token ids limited to ``max_bytes``.

    Texts are split before a space or line feed followed by non-whitespace, and between an ASCII letter and a period
    or comma. The result is exact for tokenizers that never merge across these boundaries.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 40 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = byte_view(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        boundaries[spaces] = _IS_NON_SPACE_BYTE[data[spaces + 1]]
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        boundaries[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
        # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
        boundaries[offsets - 1] = False
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids, word_offsets = list_view(self._ids.take(cache_indices).take(words.indices))
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_least_used()
        return from_values(ids, word_offsets[boundaries.searchsorted(offsets)])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = [
            self._encode_words(misses[start:end].to_pylist())
            for start, end in batch_ranges(byte_view(misses)[1], 1 << 14)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return cache_indices

    def _forget_least_used(self) -> None:
        retained = np.argsort(self._uses, kind="stable")[(len(self._uses) + 2) // 3 :]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )
