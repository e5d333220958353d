"""Executor-side steps of ``collocations``: partition suffixes by prefix and build subtrees.

A suffix starts at every word and runs to the end of its segment (delimited by punctuation or a
line break), up to ``depth`` words. Its prefix starts as its first word and is extended one word at
a time while it is in ``splits``, which holds one hash filter per prefix length. The rest of the
suffix is its tail.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lauda.llm import arrays
from lauda.llm.hash_filters import might_contain

NODE_SCHEMA = "lang string, phrase binary, words int, count long"
BRANCH_SCHEMA = "lang string, phrase binary, words int, tails binary"

# Word delimiters, and delimiters that also end a segment.
_BLANKS, _STOPS = b" \t", b".,;:!?\n\v\f\r"
_IN_WORD, _BLANK, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _BLANK * (byte in _BLANKS) + _STOP * (byte in _STOPS) for byte in range(256)
)
_SPACE, _NEW_LINE = (
    pa.scalar(separator, pa.large_binary()) for separator in (b" ", b"\n")
)
# Same seed as Spark's xxhash64, so phrase hashes computed here match Spark's.
_HASH_SEED = 42


class EncodedWords(NamedTuple):
    """Dictionary-encoded words.

    For each word, ``ids`` holds its index into ``spellings``, ``rows`` its source row, and
    ``left`` the number of words remaining in its segment, including itself.
    """

    spellings: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    left: np.ndarray


class Prefixes(NamedTuple):
    """The distinct prefixes of one length, and the prefix id of each suffix in ``starts``."""

    length: int
    distinct: pa.RecordBatch
    is_split: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


def count_prefixes(
    block: pa.RecordBatch, splits: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count words or, given ``splits``, the one-word extensions of the longest split prefixes."""
    *_, longest = _iter_prefixes(block["lang"], _split_words(block["text"]), splits)
    yield longest.distinct.append_column("count", pa.array(np.bincount(longest.ids)))


def cut_branches(
    block: pa.RecordBatch, splits: Sequence[np.ndarray], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per unsplit prefix, with its non-empty ``tails`` joined by newlines."""
    words = _split_words(block["text"])
    for level in _iter_prefixes(block["lang"], words, splits):
        tail_lengths = np.minimum(words.left[level.starts], depth) - level.length
        selected = np.flatnonzero((tail_lengths > 0) & ~level.is_split[level.ids])
        selected = selected[np.argsort(level.ids[selected])]
        tail_lengths = tail_lengths[selected]
        tail_counts = np.bincount(level.ids[selected])
        positions = np.repeat(
            level.starts[selected] + level.length, tail_lengths
        ) + arrays.offsets(tail_lengths)
        tails = _join_by_group(
            words.spellings.take(words.ids[positions]), tail_lengths, _SPACE
        )
        joined_tails = _join_by_group(tails, tail_counts[tail_counts > 0], _NEW_LINE)
        yield level.distinct.take(np.flatnonzero(tail_counts)).append_column(
            "tails", joined_tails
        )


def find_frequent_nodes(branches: pa.Table, min_count: int) -> Iterator[pa.RecordBatch]:
    """Build the subtrees under a group's prefixes and yield nodes with ``min_count``+ leaves."""
    batch = branches.combine_chunks().to_batches()[0]
    lang_ids, phrase_ids = (
        _dictionary_encode(batch[name])[1] for name in ("lang", "phrase")
    )
    _, first_indices, roots = np.unique(lang_ids * len(batch) + phrase_ids, True, True)
    lines = pc.split_pattern(batch["tails"].cast(pa.large_binary()), b"\n")
    tails = pc.split_pattern(lines.flatten(), b" ")
    vocab, word_ids = _dictionary_encode(tails.flatten())
    offsets = tails.offsets.to_numpy()

    # Insert all tails level by level. Each tail counts as a leaf of the node where it ends.
    nodes = roots[pc.list_parent_indices(lines).to_numpy()]
    positions = offsets[:-1]
    ends = offsets[1:]
    levels = []
    while len(nodes):
        parents, labels, nodes = _expand_nodes(nodes, word_ids[positions], len(vocab))
        has_next = positions + 1 < ends
        levels.append(
            (parents, labels, np.bincount(nodes[~has_next], minlength=len(parents)))
        )
        nodes = nodes[has_next]
        positions = positions[has_next] + 1
        ends = ends[has_next]
    for (parents, _, leaf_counts), (_, _, parent_leaf_counts) in zip(
        levels[:0:-1], levels[-2::-1]
    ):
        np.add.at(parent_leaf_counts, parents, leaf_counts)

    # A frequent node always has a frequent parent, so only frequent nodes need their phrase built.
    phrases = batch.select(["lang", "phrase", "words"]).take(first_indices)
    frequent = np.arange(len(first_indices))
    for parents, labels, leaf_counts in levels:
        frequent_parents = frequent
        frequent = np.flatnonzero(leaf_counts >= min_count)
        phrases = phrases.take(np.searchsorted(frequent_parents, parents[frequent]))
        phrases = _extend_phrases(phrases, vocab.take(labels[frequent]))
        yield phrases.append_column("count", pa.array(leaf_counts[frequent]))


def _split_words(texts: pa.Array) -> EncodedWords:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    text_ends = np.cumsum([len(text) + 1 for text in raw_texts])
    data = b"\n".join([*raw_texts, b""]).lower()
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes == _IN_WORD, prepend=False))
    starts = boundaries[::2]
    offsets = np.concatenate([[0], np.cumsum(boundaries[1::2] - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(None, _BLANKS + _STOPS)),
    ]
    vocab, word_ids = _dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    )

    segment_ends = np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
    words_remaining = np.repeat(
        segment_ends, np.diff(segment_ends, prepend=0)
    ) - np.arange(len(starts))
    row_indices = arrays.get_group_indices(
        np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )
    return EncodedWords(vocab, word_ids, row_indices, words_remaining)


def _iter_prefixes(
    langs: pa.Array, words: EncodedWords, splits: Sequence[np.ndarray]
) -> Iterator[Prefixes]:
    distinct_langs, lang_ids = _dictionary_encode(langs)
    prefixes = pa.record_batch({"lang": distinct_langs})
    starts = np.arange(len(words.ids))
    nodes = lang_ids[words.rows]
    for length in range(1, len(splits) + 2):
        next_word_ids = words.ids[starts + length - 1]
        parents, labels, nodes = _expand_nodes(
            nodes, next_word_ids, len(words.spellings)
        )
        prefixes = _extend_phrases(prefixes.take(parents), words.spellings.take(labels))
        is_split = np.zeros(len(prefixes), bool)
        if length <= len(splits):
            hashes = map(
                xxhash.xxh64_intdigest,
                prefixes["phrase"].to_pylist(),
                repeat(_HASH_SEED),
            )
            is_split = might_contain(splits[length - 1], np.fromiter(hashes, np.uint64))
        yield Prefixes(length, prefixes, is_split, starts, nodes)
        should_extend = is_split[nodes] & (words.left[starts] > length)
        starts = starts[should_extend]
        nodes = nodes[should_extend]


def _expand_nodes(
    nodes: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance each node by one word.

    Returns the parent and word id of each distinct child, and the child id for each input node.
    """
    edges, child_ids = _dictionary_encode(pa.array(nodes * vocab_size + word_ids))
    return *np.divmod(edges.to_numpy(), max(vocab_size, 1)), child_ids


def _extend_phrases(phrases: pa.RecordBatch, words: pa.Array) -> pa.RecordBatch:
    """Append one word to each phrase, or start new phrases if there is no ``phrase`` column."""
    lengths = np.ones(len(words), np.int32)
    if "phrase" in phrases.column_names:
        words = pc.binary_join_element_wise(
            phrases["phrase"].cast(words.type), words, _SPACE
        )
        lengths += phrases["words"].to_numpy()
    columns = {
        "lang": phrases["lang"],
        "phrase": words.cast(pa.binary()),
        "words": lengths,
    }
    return pa.record_batch(columns)


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _join_by_group(
    values: pa.Array, group_sizes: np.ndarray, separator: pa.Scalar
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(group_sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values), separator)
