"""Executor-side steps of substring deduplication, each operating on one Arrow batch."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from revwatch.llm.fm_index import END, FMIndex

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def anchored_passages(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Group each `text`'s consecutive sliding windows that share an anchor into passages.

    A window's anchor is the minimum hash of its n-grams, with n about a third of the window size
    (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). It depends only on the window's words.
    """
    words = [text.split() for text in docs["text"].to_pylist()]
    word_counts = np.array([len(doc_words) for doc_words in words])
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    ngram_size = window // 3 + 1
    ngram_hashes = _rolling_hashes(np.pad(word_hashes, (0, window)), ngram_size)
    anchors, anchor_positions = _sliding_minima(ngram_hashes, window - ngram_size + 1)

    doc_indices = np.repeat(np.arange(len(words)), word_counts)
    word_offsets = (
        np.arange(len(word_hashes))
        - (np.cumsum(word_counts) - word_counts)[doc_indices]
    )
    full_window_starts = np.flatnonzero(
        word_offsets + window <= word_counts[doc_indices]
    )
    run_starts = np.flatnonzero(
        np.diff(anchor_positions[full_window_starts], prepend=-1)
    )
    passage_starts = full_window_starts[run_starts]
    return pa.record_batch(
        {
            "owner": docs["owner"].take(doc_indices[passage_starts]),
            "start": word_offsets[passage_starts].astype(np.int32),
            "length": (
                np.diff(run_starts, append=len(full_window_starts)) + window - 1
            ).astype(np.int32),
            "anchor": anchors[passage_starts].view(np.int64),
        }
    )


def _rolling_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def _sliding_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of size `width` and its first position."""
    positions = np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        positions = np.where(right_is_smaller, positions[step:], positions[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return values, positions


def passage_texts(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per `wanted` passage of each `text`, with its words joined by spaces."""
    passages = docs["wanted"].flatten()
    doc_indices = pc.list_parent_indices(docs["wanted"])
    words = [text.split() for text in docs["text"].to_pylist()]
    ranges = (doc_indices, passages.field("start"), passages.field("length"))
    texts = [
        b" ".join(words[doc_index][start : start + length])
        for doc_index, start, length in zip(
            *(column.to_numpy().tolist() for column in ranges)
        )
    ]
    return pa.record_batch(
        {
            "owner": docs["owner"].take(doc_indices),
            "start": passages.field("start"),
            "anchor": passages.field("anchor"),
            "words": pa.array(texts, pa.binary()),
        }
    )


def repeated_intervals(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Find repeated substrings in a shard's distinct passages using an FM-index.

    Returns the maximal intervals `[first, end)` of at least `window` words that occur more than once.
    """
    words = pc.split_pattern(shard["words"], b" ")
    passage_ends = np.cumsum(pc.list_value_length(words).to_numpy())
    token_ids = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1, passage_ends, END
    )
    index = FMIndex(token_ids, shard["copies"].to_numpy() > 1)
    match_lengths = index.matching_statistics(token_ids, window)

    match_starts = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.roll(match_lengths, 1))
    )
    passage_starts = np.concatenate([[0], np.flatnonzero(token_ids == END) + 1])
    passage_indices = np.searchsorted(passage_starts, match_starts, side="right") - 1
    offsets = (match_starts - passage_starts[passage_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "anchor": shard["anchor"].take(passage_indices),
            "digest": shard["digest"].take(passage_indices),
            "first": offsets,
            "end": offsets + match_lengths[match_starts],
        }
    )


def without_spans(docs: pa.StructArray) -> pa.StructArray:
    """Remove the sorted, possibly overlapping word `spans` from each `text`."""
    spans = docs.field("spans")
    bounds = np.stack(
        [column.to_numpy() for column in spans.flatten().flatten()], axis=1
    )
    span_counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    cleaned_docs = map(
        _remove_spans,
        docs.field("text").to_pylist(),
        np.split(bounds, np.cumsum(span_counts)[:-1]),
    )
    span_type = pa.struct({"first": pa.int32(), "end": pa.int32()})
    fields = {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "removed": pa.list_(span_type),
    }
    return pa.array(list(cleaned_docs), pa.struct(fields))


def _remove_spans(
    text: bytes, spans: np.ndarray
) -> tuple[bytes, int, list[tuple[int, int]]]:
    if not len(spans):
        return text, len(text.split()), []
    starts = spans[:, 0]
    max_ends = np.maximum.accumulate(spans[:, 1])
    has_gap = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = max_ends[np.append(has_gap, True)]
    merged_spans = list(zip(starts.tolist(), ends.tolist()))

    in_word = _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    boundaries = [0, *chain.from_iterable(merged_spans), len(word_bounds)]
    retained_spans = [
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]
    # Preserve the trailing whitespace of every retained span except the last.
    parts = [
        text[word_bounds[start, 0] : word_bounds[end, 0]]
        for start, end in retained_spans[:-1]
    ]
    parts += [
        text[word_bounds[start, 0] : word_bounds[end - 1, 1]]
        for start, end in retained_spans[-1:]
    ]
    return b"".join(parts), len(word_bounds), merged_spans
