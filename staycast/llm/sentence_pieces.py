"""SentencePiece BPE encoding and decoding using vectorized merge rounds.

Each task flattens the distinct words in a chunk of texts into one symbol array. In each round, a
segmented minimum finds every word's best-ranked pair, those pairs are merged at once, and the
array is compacted, dropping words with no mergeable pairs left. The sentencepiece library is only
used to load the model file.
"""

import heapq
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from staycast.errors import InputError
from staycast.functions.scalars import named
from staycast.llm.batches import (
    PairHashTable,
    build_binary_array,
    to_code_points,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    map_in_chunks,
    lengths_to_offsets,
)
from staycast.llm.columns import sanitize_text

# Each merge takes one round, so the cost is quadratic in word length. Words with more symbols
# than this use a heap, which applies the same merges in the same order.
MAX_ROUNDS = 1024

# Keep chunks small, because a round trip keeps two Python workers alive per task.
_BYTES_PER_SLICE = 1 << 20
_IDS_PER_SLICE = 1 << 18
_SPACE_MARK = "▁"
_NO_SYMBOL = -1
_NO_RANK = (1 << 31) - 1
_NUM_CODE_POINTS = 0x110000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieceModel:
    """An array-backed vocabulary. A symbol is a piece id, or ``size`` plus an out-of-vocabulary code point.

    ``pairs`` maps two symbols to their merged piece id, or to -1 (no merge), which ranks last.
    """

    size: int
    unknown_id: int
    surfaces: pa.Array
    is_control: np.ndarray
    opens_word: np.ndarray
    byte_ids: np.ndarray
    char_points: np.ndarray
    char_ids: np.ndarray
    joining_ids: np.ndarray
    pairs: PairHashTable
    ranks: np.ndarray


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a ``.model`` file, which must be BPE with byte fallback and no text normalization."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    all_ids = list(range(processor.get_piece_size()))
    is_control = np.array(processor.is_control(all_ids))
    is_text = ~(is_control | processor.is_byte(all_ids) | processor.is_unknown(all_ids))
    texts = [
        piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
    ]
    vocab = {texts[piece_id]: piece_id for piece_id in all_ids if is_text[piece_id]}
    chars = [text for text in vocab if len(text) == 1]
    mergeable_chars = {char for text in vocab if len(text) > 1 for char in text}
    pairs = {
        (vocab[text[:split_pos]], vocab[text[split_pos:]]): piece_id
        for text, piece_id in vocab.items()
        for split_pos in range(1, len(text))
        if text[:split_pos] in vocab and text[split_pos:] in vocab
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    spans_words = any(" " in text.lstrip(" ") for text in vocab)
    if (
        processor.unk_id() in byte_ids
        or spans_words
        or not mergeable_chars <= vocab.keys()
    ):
        raise InputError(
            f"{path} needs byte fallback and pieces that stay within words"
        )

    surfaces = [
        text.encode() if is_text_piece else b""
        for text, is_text_piece in zip(texts, is_text)
    ]
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    _, ranks = np.unique(-np.array(processor.get_score(all_ids)), return_inverse=True)
    model = SentencePieceModel(
        size=len(all_ids),
        unknown_id=processor.unk_id(),
        surfaces=pa.array(surfaces, pa.large_binary()),
        is_control=is_control,
        opens_word=is_text & [text.startswith(" ") for text in texts],
        byte_ids=np.array(byte_ids, np.int32),
        char_points=np.array([ord(char) for char in chars]),
        char_ids=np.array([vocab[char] for char in chars]),
        joining_ids=np.array(sorted(vocab[char] for char in mergeable_chars)),
        pairs=PairHashTable(pairs, _NO_SYMBOL),
        ranks=np.append(ranks, _NO_RANK),
    )
    probe = "  Unnormalised Ａﬁ  pretokenisations,\t2048 "
    if _encode_batch(model, pa.array([probe])).to_pylist() != [processor.encode(probe)]:
        raise InputError(f"{path} is not a BPE model that leaves text unnormalised")
    return model


def _merge_by_heap(symbols: list[int], pairs: dict, ranks: list[int]) -> list[int]:
    """Apply BPE merges to one long word in O(n log n), leaving -1 in vacated positions."""
    symbols = [*symbols, _NO_SYMBOL]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap = []

    def get_merged_piece(pos: int) -> int | None:
        return pairs.get((symbols[pos], symbols[next_pos[pos]]))

    def push_candidate(pos: int) -> None:
        if pos >= 0 and (piece := get_merged_piece(pos)) is not None:
            heapq.heappush(heap, (ranks[piece], pos, piece))

    for pos in range(len(symbols) - 1):
        push_candidate(pos)
    while heap:
        _, pos, piece = heapq.heappop(heap)
        if get_merged_piece(pos) == piece:
            symbols[pos], symbols[next_pos[pos]] = piece, _NO_SYMBOL
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return symbols[:-1]


def _merge_in_rounds(
    model: SentencePieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply vectorized BPE merges to words of the given lengths, leaving -1 in vacated positions."""
    result = np.full(len(symbols), _NO_SYMBOL, np.int32)
    original_pos = np.arange(len(symbols), dtype=np.int32)
    starts = lengths_to_offsets(lengths)[:-1]
    pieces = model.pairs.get(symbols, np.roll(symbols, -1))
    pieces[starts + lengths - 1] = _NO_SYMBOL
    while len(symbols):
        # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
        best_pairs = np.minimum.reduceat(
            model.ranks[pieces] << 32 | np.arange(len(pieces)), starts
        )
        has_merge = best_pairs >> 32 != _NO_RANK
        merge_pos = best_pairs[has_merge] & 0xFFFFFFFF
        keep_mask = np.repeat(has_merge, lengths)
        result[original_pos[~keep_mask]] = symbols[~keep_mask]
        symbols[merge_pos] = pieces[merge_pos]
        keep_mask[merge_pos + 1] = False

        pos_in_word = merge_pos - starts[has_merge]
        symbols = symbols[keep_mask]
        pieces = pieces[keep_mask]
        original_pos = original_pos[keep_mask]
        lengths = lengths[has_merge] - 1
        starts = lengths_to_offsets(lengths)[:-1]
        merge_pos = starts + pos_in_word
        pieces[merge_pos] = _NO_SYMBOL
        stale_pos = np.concatenate(
            [merge_pos[pos_in_word > 0] - 1, merge_pos[pos_in_word < lengths - 1]]
        )
        pieces[stale_pos] = model.pairs.get(symbols[stale_pos], symbols[stale_pos + 1])
    return result


def _apply_bpe_merges(
    model: SentencePieceModel, symbols: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Apply BPE merges per word. Unmergeable characters also split words, as in unspaced scripts."""
    is_unmergeable = ~np.isin(symbols, model.joining_ids, kind="table")
    is_boundary = np.append(is_unmergeable, True) | np.insert(is_unmergeable, 0, True)
    is_boundary[word_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(boundaries)
    is_long_word = lengths > MAX_ROUNDS

    result = np.empty_like(symbols)
    in_short_word = np.repeat(~is_long_word, lengths)
    result[in_short_word] = _merge_in_rounds(
        model, symbols[in_short_word], lengths[~is_long_word]
    )
    if is_long_word.any():
        pairs = model.pairs.to_dict()
        ranks = model.ranks.tolist()
        for start, end in zip(
            boundaries[:-1][is_long_word], boundaries[1:][is_long_word]
        ):
            result[start:end] = _merge_by_heap(
                symbols[start:end].tolist(), pairs, ranks
            )
    return result


def _encode_words(model: SentencePieceModel, words: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(words)
    is_char_start = data & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_char_start)
    code_point_to_symbol = np.arange(
        model.size, model.size + _NUM_CODE_POINTS, dtype=np.int32
    )
    code_point_to_symbol[model.char_points] = model.char_ids
    merged = _apply_bpe_merges(
        model,
        code_point_to_symbol[to_code_points(data.tobytes().decode())],
        char_offsets[offsets],
    )

    # Emit each piece at its first byte. Out-of-vocabulary characters fall back to one id per byte.
    symbol_by_byte = merged[char_offsets[1:] - 1]
    is_oov = symbol_by_byte >= model.size
    emits_id = is_oov | (is_char_start & (symbol_by_byte != _NO_SYMBOL))
    ids = np.where(is_oov, model.byte_ids[data], symbol_by_byte)[emits_id]
    return build_list_array(ids, lengths_to_offsets(emits_id)[offsets])


def _encode_batch(model: SentencePieceModel, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)

    is_space = data == ord(" ")
    is_boundary = np.append(is_space, True) & np.insert(~is_space, 0, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = build_binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = flatten_lists(
        _encode_words(model, words.dictionary).take(words.indices)
    )
    return build_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])


def _decode_with_replacement(data: bytes) -> str:
    """Decode UTF-8 with one replacement character per invalid byte, matching SentencePiece."""
    return _ESCAPED_BYTE_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
    )


def _decode_batch(model: SentencePieceModel, id_lists: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
    ids = np.where((ids >= 0) & (ids < model.size), ids, model.unknown_id)

    # Control pieces produce no output, but a multi-byte character cannot span one.
    control_pos = np.flatnonzero(model.is_control[ids])
    next_pos = control_pos[control_pos < len(ids) - 1] + 1
    ids[next_pos[np.isin(ids[next_pos], model.byte_ids[0x80:0xC0])]] = model.byte_ids[
        0xFF
    ]
    ids = np.delete(ids, control_pos)
    offsets = offsets - np.searchsorted(control_pos, offsets)

    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    has_prefix_space = np.diff(offsets) > 0
    has_prefix_space[has_prefix_space] = model.opens_word[
        ids[offsets[:-1][has_prefix_space]]
    ]
    boundaries = byte_offsets[offsets]
    texts = build_binary_array(
        np.delete(data, boundaries[:-1][has_prefix_space]),
        boundaries - lengths_to_offsets(has_prefix_space),
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(map(_decode_with_replacement, texts.to_pylist()), pa.string())


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add each full text's token ids, matching the sentencepiece library, without BOS or EOS ids.

    Null and empty texts produce no ids. Among pairs of equal rank, the leftmost merges first. Each
    row, including duplicates, is encoded independently, with no length limit and no shuffle.
    Other columns are preserved unless the output overwrites them. Empty input gives empty output.
    """
    ids = map_in_chunks(
        partial(_encode_batch, model),
        sanitize_text(text_col),
        "array<int>",
        _BYTES_PER_SLICE,
    )
    return docs.withColumn(output_col, ids)


def decode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each list of token ids, matching the sentencepiece library.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as
    the unknown piece.
    """
    texts = map_in_chunks(
        partial(_decode_batch, model), named(ids_col), "string", _IDS_PER_SLICE
    )
    return docs.withColumn(output_col, texts)
