"""Encode text with a tokenizer file into byte strings of little-endian uint32 token ids."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID = np.dtype("<u4")

Encoder = Callable[[list[bytes]], list[bytes]]

_CACHE_BYTES = 24 << 20
_CACHE_SLOTS = 1 << 22
_SPACING_PROBE = b" It's 12\tO'Clock,\n\nnow.\x0b(ok)\x0c-\rend  "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with no truncation, padding or parallelism (each task has only one core)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, so texts can be encoded word by word."""
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text_ids, *word_ids = _encode_each(
        tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    return text_ids == b"".join(word_ids) and all(
        token.split() == [token] for token in added_tokens
    )


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids up to a memory limit.

    Frequent words tend to appear early, so entries are never evicted from their hash slots. Words
    and ids are stored in Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, encode_words: Encoder, max_cache_bytes: int = _CACHE_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._budget = max_cache_bytes
        self._entries = pa.record_batch({"word": [b""], "ids": [b""]})
        self._entry_of_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        values = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, values), np.int64) % _CACHE_SLOTS
        entries = self._entries.take(self._entry_of_slot[slots])
        is_miss = pc.not_equal(entries["word"], words).to_numpy(zero_copy_only=False)
        ids = pa.array(self._encode_words(values[is_miss].tolist()), pa.binary())
        self._remember(
            pa.record_batch({"word": words.filter(is_miss), "ids": ids}), slots[is_miss]
        )
        return pc.replace_with_mask(entries["ids"], is_miss, ids)

    def _remember(self, new_entries: pa.RecordBatch, slots: np.ndarray) -> None:
        is_free = self._entry_of_slot[slots] == 0
        new_entries = new_entries.filter(is_free)
        if self._entries.nbytes + new_entries.nbytes <= self._budget:
            self._entry_of_slot[slots[is_free]] = len(self._entries) + np.arange(
                len(new_entries)
            )
            self._entries = pa.concat_batches([self._entries, new_entries])


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encoder:
    """Build an encoder backed by the `tokenizers` library, cached per worker across tasks.

    No special tokens are added. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    tokenizer = load_tokenizer(definition)
    if not drops_white_space(tokenizer):
        return lambda texts: _encode_each(tokenizer, texts)
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    return CachedWordEncoder(lambda words: _encode_lines(tokenizer, words))


def _encode_each(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    decoded = [text.decode(errors="replace") for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return [np.array(encoding.ids, ID).tobytes() for encoding in encodings]


def _encode_lines(
    tokenizer: Tokenizer, words: list[bytes], batch_size: int = 64
) -> list[bytes]:
    """Encode newline-joined words to amortise call overhead, then split on the newline token."""
    texts = [
        b"\n".join([*words[i : i + batch_size], b""])
        for i in range(0, len(words), batch_size)
    ]
    ids = b"".join(_encode_each(tokenizer, texts))
    ends = (
        np.flatnonzero(np.frombuffer(ids, ID) == tokenizer.token_to_id("\n"))
        * ID.itemsize
    )
    return [
        ids[prev_end + ID.itemsize : end]
        for prev_end, end in pairwise([-ID.itemsize, *ends.tolist()])
    ]
