"""Helpers for columns of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters or bytes that are worked on together.
CHUNK = 300_000


def chunks(texts: pa.Array, empty: str | bytes = "", size: int = CHUNK) -> Iterator[list]:
    """The values in order, in lists of about ``size`` characters; a null is ``empty``. A long text is a list of its own."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text.as_py() or empty)
        held += len(chunk[-1]) + 1
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def word_ranges(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of many texts in one byte array.

    Returns the bytes, with one separator before and after every word, where
    words start and end, and for each text its first word and number of words.
    A text without words has one empty word.
    """
    data = np.frombuffer(b"\n" + b"\n".join(b" ".join(t.split()) for t in texts) + b"\n", np.uint8)
    breaks = np.flatnonzero((data == 32) | (data == 10))
    starts, ends = breaks[:-1] + 1, breaks[1:]
    last = np.flatnonzero(data[ends] == 10)
    first = np.concatenate([[0], last[:-1] + 1])
    return data, starts, ends, first, last - first + 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), 0)
