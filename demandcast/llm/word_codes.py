"""Numbers for the words of many texts at once, exact and without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def coded_words(data: np.ndarray, borders: np.ndarray, parting: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Code of every word, the distinct words by code, and the byte at which each word starts.

    Words are runs of bytes for which ``parting`` (an entry for each byte value)
    is false; they end at the ``borders`` between texts too.
    """
    solid = ~parting[data]
    apart = np.zeros(len(data) + 1, bool)
    apart[borders] = True
    starts = np.flatnonzero(solid & (apart[:-1] | np.r_[True, ~solid[:-1]][: len(data)]))
    letters = data[solid]
    before = np.cumsum(solid, dtype=np.int64) - solid
    offsets = np.r_[before[starts], len(letters)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))]
    ).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, starts
