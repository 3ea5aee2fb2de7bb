"""Flat numpy views of Arrow batches, for the work inside tasks.

Ragged data is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_SIZE = 1 << 21
# The odd multiplier of Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, with offsets, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list array, with offsets. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which is several times slower on short integer arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs between ASCII white space, with offsets that tell each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(filled).dictionary_encode(),
        lengths_to_offsets(filled)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word, computed once per distinct word."""
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[words.indices.to_numpy()]


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """The hashes of ordered pairs, from the unsigned 64-bit hashes of their members."""
    mixed = first * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _GOLDEN_RATIO_64
    return mixed


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PairHashTable:
    """A map from pairs of 31-bit numbers to numbers, for whole arrays: open addressing in numpy."""

    def __init__(self, values: Mapping[tuple[int, int], int], missing: int):
        bits = (8 * len(values) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.array(
            [*(left << 32 | right for left, right in values), -1], np.int64
        )
        self._values = np.array([*values.values(), missing], np.int32)
        slots = [-1] * ((1 << bits) + len(values))
        for entry, slot in enumerate(self._first_slots(self._keys[:-1]).tolist()):
            slots[slots.index(-1, slot)] = entry
        self._slots = np.array(slots, np.int32)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, or ``missing``."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._first_slots(keys)
        entries = self._slots.take(slots)
        probing = np.flatnonzero((entries >= 0) & (self._keys.take(entries) != keys))
        while len(probing):
            slots[probing] += 1
            found = entries[probing] = self._slots[slots[probing]]
            probing = probing[(found >= 0) & (self._keys[found] != keys[probing])]
        return self._values.take(entries)

    def to_dict(self) -> dict[tuple[int, int], int]:
        """The same map, for one pair at a time."""
        pairs = (divmod(key, 1 << 32) for key in self._keys[:-1].tolist())
        return dict(zip(pairs, self._values.tolist()))


def _iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    numbers = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def map_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    returns: str,
    size: int = MAX_CHUNK_SIZE,
) -> Column:
    """Apply an array function to a column of texts or lists, giving one result per row.

    The function sees about ``size`` bytes or elements at a time, so its working memory does not
    depend on the session's batch size. A row is never divided.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, _iter_chunks(batch, size))

    # Unmarked, it would run twice, in two workers, when a query both filters on it and keeps it.
    return F.arrow_udf(apply, returns).asNondeterministic()(values)
