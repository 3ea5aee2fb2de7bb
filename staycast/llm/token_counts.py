"""Exact byte-level BPE token counts for every prefix of a text, using dynamic programming.

Dropping the last token of an encoding gives the encoding of the shorter text, so storing the last
token at each position describes all prefixes. That token is derived from the last tokens at earlier
positions, and the count is one more than the count at its start. Each task vectorizes the
computation over the distinct pre-tokens of a chunk.

Counts are not monotonic: one more letter can complete a word and lower the count. The prefix table
therefore gives the longest prefix within a token budget, which truncating at a token boundary
cannot.
"""

import json
import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from staycast.errors import InputError
from staycast.llm.batches import (
    PairHashTable,
    build_binary_array,
    to_code_points,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    map_in_chunks,
    build_struct_array,
)
from staycast.llm.columns import sanitize_text, expand_struct

# Vectorization only pays off while many pre-tokens are active. Longer ones use the scalar path.
MAX_VECTORIZED_STEPS = 512

_NUM_BYTE_VALUES = 256
_NO_MERGE = (1 << 31) - 1
_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary with token ids assigned in merge order."""

    merges: PairHashTable
    right_parts: np.ndarray
    lengths: np.ndarray
    specials: re.Pattern


def load_byte_bpe(path: str) -> ByteBpe:
    """Load a plain byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise InputError(f"{path} is not a plain byte-level BPE")

    # The file maps printable bytes to themselves, and the rest to consecutive characters from U+0100.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    remapped_chars = map(chr, range(_NUM_BYTE_VALUES, 2 * _NUM_BYTE_VALUES))
    tokens = [
        chr(byte) if chr(byte) in alphabet else next(remapped_chars)
        for byte in range(_NUM_BYTE_VALUES)
    ]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    tokens += map("".join, pairs)
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    if len(token_to_id) < len(tokens):
        raise InputError(f"{path} makes a token by more than one merge")
    id_pairs = [(token_to_id[left], token_to_id[right]) for left, right in pairs]
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return ByteBpe(
        merges=PairHashTable(
            {
                pair: token_id
                for token_id, pair in enumerate(id_pairs, _NUM_BYTE_VALUES)
            },
            _NO_MERGE,
        ),
        right_parts=np.array(
            [*range(_NUM_BYTE_VALUES), *(right for _, right in id_pairs)], np.int32
        ),
        lengths=np.array([len(token) for token in tokens]),
        specials=re.compile("|".join(map(re.escape, special_tokens)) or "(?!)"),
    )


def _merge_leftward(
    vocabulary: ByteBpe, left_tokens: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Merge each token with its left neighbor, given the last token of the preceding text.

    As merges are applied, the preceding text ends in each node on the right spine of the merge tree
    of ``left_tokens``, from leaf to root. The token merges with the earliest of these that is not
    consumed by a higher-priority merge.
    """
    result = vocabulary.merges.get(left_tokens, tokens)
    rows = np.arange(len(tokens))
    while len(
        active := np.flatnonzero(left_tokens > np.maximum(tokens, _NUM_BYTE_VALUES - 1))
    ):
        rows = rows[active]
        parents = left_tokens[active]
        tokens = tokens[active]
        left_tokens = vocabulary.right_parts.take(parents)
        merged = vocabulary.merges.get(left_tokens, tokens)
        higher_priority = np.flatnonzero(merged < parents)
        result[rows[higher_priority]] = merged[higher_priority]
    return result


def _count_prefix_tokens_scalar(
    data: bytes, merges: dict, right_parts: list, lengths: list
) -> list[int]:
    """Evaluate the ``_count_prefix_tokens`` recurrence for one long pre-token, in linear time."""
    last_tokens, counts = [0], [0]
    for end, candidate in enumerate(data, 1):
        while candidate != _NO_MERGE:
            token, candidate = candidate, _NO_MERGE
            start = end - lengths[token]
            parent, left_token = _NO_MERGE, last_tokens[start]
            while start and parent > token and parent >= _NUM_BYTE_VALUES:
                if (merged := merges.get((left_token, token), _NO_MERGE)) < parent:
                    candidate = merged
                parent = left_token
                left_token = right_parts[left_token]
        last_tokens.append(token)
        counts.append(counts[start] + 1)
    return counts[1:]


def _count_prefix_tokens(
    vocabulary: ByteBpe, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the token count of the pre-token prefix ending at each byte."""
    last_tokens = data.astype(np.int32)
    counts = np.ones(len(data), np.int32)
    is_long = np.diff(offsets) > MAX_VECTORIZED_STEPS
    starts = offsets[:-1][~is_long]
    ends = offsets[1:][~is_long]
    for step in range(1, (ends - starts).max(initial=0)):
        is_active = starts + step < ends
        starts, ends = starts[is_active], ends[is_active]
        positions = starts + step
        tokens = last_tokens[positions]
        prev_positions = positions - 1
        while len(positions):
            counts[positions] = counts[prev_positions] + 1
            tokens = _merge_leftward(vocabulary, last_tokens[prev_positions], tokens)
            merged_indices = np.flatnonzero(tokens != _NO_MERGE)
            positions = positions[merged_indices]
            tokens = tokens[merged_indices]
            last_tokens[positions], counts[positions] = tokens, 1
            lengths = vocabulary.lengths.take(tokens)
            pending = np.flatnonzero(lengths <= step)
            positions, tokens, prev_positions = (
                positions[pending],
                tokens[pending],
                (positions - lengths)[pending],
            )

    if is_long.any():
        lookup_tables = vocabulary.right_parts.tolist(), vocabulary.lengths.tolist()
        merges = vocabulary.merges.to_dict()
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            counts[start:end] = _count_prefix_tokens_scalar(
                data[start:end].tobytes(), merges, *lookup_tables
            )
    return counts


def _compute_count_deltas(
    vocabulary: ByteBpe, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count delta for each character of each pre-token, with offsets."""
    encoded = pre_tokens.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    char_boundaries = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    counts = _count_prefix_tokens(vocabulary, data, offsets)[char_boundaries[1:] - 1]
    offsets = np.searchsorted(char_boundaries, offsets)
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return flatten_lists(build_list_array(deltas, offsets).take(encoded.indices))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points as letter, number, symbol or space, per the tokenizer's Unicode tables."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    counts = np.bincount(code_points)
    class_lookup = np.full(len(counts), _SPACE, np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
            if len(pre_tokenize(example + chr(code_point))) == 1:
                class_lookup[code_point] = char_class
    return class_lookup.take(code_points)


def _pre_tokenize(
    text: str, forced_splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pre-token boundaries, honoring forced splits, and those inside whitespace runs."""
    code_points = to_code_points(text)
    classes = _classify_code_points(code_points)
    is_space = classes == _SPACE
    is_boundary = forced_splits.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before other text. A plain space joins that text.
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~forced_splits[1:-1])
    run_splits = last_spaces[~is_boundary[last_spaces]]
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    for match in _CONTRACTION_PATTERN.finditer(text):
        start, end = match.span()
        if is_boundary[start] and not (
            forced_splits[start + 1] or forced_splits[end - 1]
        ):
            is_boundary[start + 1], is_boundary[end] = False, True
    return np.flatnonzero(is_boundary), run_splits


def _build_prefix_table(
    vocabulary: ByteBpe, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of the prefix ending at each character of each text, with offsets."""
    data, offsets = flatten_bytes(texts)
    text = data.tobytes().decode()
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = np.searchsorted(char_to_byte, offsets)

    # A special token is treated as ordinary text until the prefix includes its last character.
    spans = pairwise(offsets.tolist())
    special_spans = [
        match.span()
        for span in spans
        for match in vocabulary.specials.finditer(text, *span)
    ]
    forced_splits = np.zeros(len(text) + 1, bool)
    forced_splits[
        [*offsets, *(end - shift for _, end in special_spans for shift in (0, 1))]
    ] = True

    boundaries, run_splits = _pre_tokenize(text, forced_splits)
    deltas = _compute_count_deltas(
        vocabulary, build_binary_array(data, char_to_byte[boundaries])
    )[0].copy()

    # A prefix splits differently from the full text in three cases. 1. Trailing whitespace is not split.
    if len(run_splits):
        run_starts = boundaries[np.searchsorted(boundaries, run_splits) - 1]
        run_boundaries = np.column_stack([run_starts, run_splits + 1]).ravel()
        run_deltas, run_offsets = _compute_count_deltas(
            vocabulary, build_binary_array(data, char_to_byte[run_boundaries])[::2]
        )
        deltas[run_splits + 1] += deltas[run_splits] - run_deltas[run_offsets[1:] - 1]
        deltas[run_splits] = run_deltas[run_offsets[1:] - 1]
    # 2. An incomplete contraction splits into an apostrophe and a letter.
    for start in boundaries[:-1][
        (np.diff(boundaries) == 3) & (data[char_to_byte[boundaries[:-1]]] == ord("'"))
    ]:
        if _CONTRACTION_PATTERN.match(text, start):
            deltas[start + 1 : start + 3] = 1, deltas[start + 1] + deltas[start + 2] - 1
    # 3. A complete special token counts as one token.
    for start, end in special_spans:
        deltas[end - 1] = 1 - deltas[start : end - 1].sum()

    cumulative = np.cumsum(np.insert(deltas, 0, 0), dtype=np.int32)
    return (
        cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _count_tokens_batch(vocabulary: ByteBpe, budget: int, texts: pa.Array) -> pa.Array:
    counts, offsets = _build_prefix_table(vocabulary, texts)
    totals = np.where(np.diff(offsets) > 0, np.insert(counts, 0, 0)[offsets[1:]], 0)
    valid_ends = np.flatnonzero(np.insert(counts <= budget, 0, True))
    last_valid_ends = valid_ends[np.searchsorted(valid_ends, offsets[1:], "right") - 1]
    return build_struct_array(
        n_tokens=totals.astype(np.int64),
        fitting_chars=np.maximum(last_valid_ends - offsets[:-1], 0),
    )


def count_tokens(
    docs_df: DataFrame, vocabulary: ByteBpe, budget: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix within ``budget``.

    Both are derived from the prefix table within each task. Counts match the ``tokenizers`` library
    with ``add_special_tokens=False``; a special token in the text counts as one token. Null and
    empty texts yield 0 for both. Each row, including duplicates, is processed independently in time
    linear in its length. Other columns are preserved unless an output column replaces them, and
    empty input yields an empty result.
    """
    count_batch = partial(_count_tokens_batch, vocabulary, budget)
    return_type = "struct<n_tokens: bigint, fitting_chars: bigint>"
    return expand_struct(
        docs_df, map_in_chunks(count_batch, sanitize_text(text_col), return_type)
    )


def prefix_counts(
    docs_df: DataFrame,
    vocabulary: ByteBpe,
    text_col: str = "text",
    output_col: str = "prefix_counts",
) -> DataFrame:
    """Add an array whose element ``i`` (1-based) is the token count of the first ``i`` characters.

    Store this prefix table to use ``count_prefix_tokens`` and ``longest_prefix_length`` later
    without a tokenizer. Null and empty texts yield an empty array.
    """

    def build_prefix_tables(texts: pa.Array) -> pa.Array:
        return build_list_array(*_build_prefix_table(vocabulary, texts))

    return docs_df.withColumn(
        output_col,
        map_in_chunks(build_prefix_tables, sanitize_text(text_col), "array<int>"),
    )


def count_prefix_tokens(prefix_table: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if shorter."""
    return F.zeroifnull(
        F.get(
            prefix_table, F.least(F.lit(n_chars), F.size(prefix_table)).cast("int") - 1
        )
    )


def longest_prefix_length(prefix_table: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    lengths = F.transform(prefix_table, lambda count, i: F.when(count <= budget, i + 1))
    return F.zeroifnull(F.array_max(lengths))
