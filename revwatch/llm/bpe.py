"""Byte-pair encoding (BPE) with forced-boundary splitting, and the corresponding decoding.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token can never
be merged and always have a token boundary between them. Words are split at these boundaries, the
fragments are encoded independently, and their ids are concatenated. Fragments are shorter than
words and repeat more often, which improves the cache hit rate.

Merging is implemented here. Encoding uses the tokenizers library only for the normaliser and
pre-tokenizer declared in the tokenizer file, so both implementations handle Unicode identically.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from revwatch.llm.corpus import read_corpus, unique_column_name, to_utf8_bytes
from revwatch.llm.tasks import slice_udf
from revwatch.llm.tokenizing import (
    ID,
    CachedWordEncoder,
    broadcast_tokenizer,
    drops_white_space,
    load_tokenizer,
)

_FRAGMENT_CACHE_SIZE = 1 << 17
_MAX_CACHED_LENGTH = 64
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from JSON, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._joinable = {
            pair for token in self._ids for pair in map(add, token, token[1:])
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._packed = [
            i.to_bytes(ID.itemsize, "little") for i in range(max(id_to_token) + 1)
        ]

        tokenizer = load_tokenizer(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self._merge_cached = lru_cache(_FRAGMENT_CACHE_SIZE)(self._merge)
        use_word_cache = drops_white_space(tokenizer)
        self._encode = (
            CachedWordEncoder(self._encode_each)
            if use_word_cache
            else self._encode_each
        )

    def fragments(self, word: str) -> list[str]:
        """Split a word (one character per byte) at every boundary that no token can span."""
        pairs = list(map(add, word, word[1:]))
        if self._joinable.issuperset(pairs):
            return [word]
        boundaries = [
            pos for pos, pair in enumerate(pairs, 1) if pair not in self._joinable
        ]
        return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 byte strings as lists of token ids."""
        encoded = self._encode(texts.to_pylist())
        offsets = np.cumsum([0, *map(len, encoded)]) // ID.itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text. Tokens are space-joined if no decoder is declared."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=out_of_range))
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        unknown_idx = pc.indices_nonzero(tokens.is_null()).to_numpy()
        offsets -= unknown_idx.searchsorted(offsets)
        known_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(known_tokens, " ")
        return pa.array(
            map(self._decoder.decode, known_tokens.to_pylist()), pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        return [self._encode_text(text.decode(errors="replace")) for text in texts]

    def _encode_text(self, text: str) -> bytes:
        ids = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                ids.append(self._packed[self._added[part]])
                continue
            for word, _ in self._split(self._normalize(part)):
                *leading_fragments, last_fragment = self.fragments(word)
                merge = (
                    self._merge_cached
                    if len(word) <= _MAX_CACHED_LENGTH
                    else self._merge
                )
                ids += [merge(fragment, "") for fragment in leading_fragments]
                ids.append(merge(last_fragment, self._word_end))
        return b"".join(ids)

    def _merge(self, fragment: str, suffix: str) -> bytes:
        """Apply merges in rank order, leftmost first. A heap keeps this fast on long fragments."""
        symbols = [
            *map(self._ids.__getitem__, [*fragment[:-1], fragment[-1] + suffix]),
            None,
        ]
        get_merge = self._merges.get
        heap = [
            (merge, i)
            for i, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapify(heap)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        while heap:
            merge, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_merge((symbols[pos], symbols[second_pos])) is not merge:
                continue
            symbols[pos], symbols[second_pos] = merge[1], None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if left_merge := get_merge((symbols[left], symbols[pos])):
                heappush(heap, (left_merge, left))
            if right_merge := get_merge((symbols[pos], symbols[right])):
                heappush(heap, (right_merge, pos))
        return b"".join(
            [self._packed[symbol] for symbol in symbols if symbol is not None]
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"]) and all(
        byte + suffix in model["vocab"]
        for byte in ByteLevel.alphabet()
        for suffix in suffixes
    )
    if model.get("type") != "BPE" or not is_byte_level:
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {sorted(set(unsupported))}")


_get_codec = lru_cache(maxsize=1)(BytePairCodec)


def _apply_codec(method: Callable, tokenizer_json: str, values: pa.Array) -> pa.Array:
    return method(_get_codec(tokenizer_json), values)


def _codec_udf(
    spark: SparkSession, tokenizer_path: str | None, method: Callable, return_type: str
) -> Callable[[Column], Column]:
    broadcast = broadcast_tokenizer(spark, tokenizer_path)
    _check_supported(json.loads(broadcast.value))
    return slice_udf(
        spark, lambda batch: _apply_codec(method, broadcast.value, batch), return_type
    )


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `token_ids` column by encoding the full `text` with the tokenizer at `tokenizer_path`.

    Null or empty text yields an empty list. Special tokens are never inserted, but are recognised
    in the text. Invalid UTF-8 is read as replacement characters. Rows are encoded independently.
    """
    encode_udf = _codec_udf(
        docs.sparkSession, tokenizer_path, BytePairCodec.encode, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(to_utf8_bytes("text")))


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `decoded` column by decoding `token_ids`, including special tokens.

    A null list is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    decode_udf = _codec_udf(
        df.sparkSession, tokenizer_path, BytePairCodec.decode, "string"
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF."""
    schema = "token_ids array<int>, decoded string"
    temp_col = unique_column_name(docs, "both")
    round_trip_udf = _codec_udf(
        docs.sparkSession, tokenizer_path, BytePairCodec.round_trip, schema
    )
    return (
        docs.withColumn(temp_col, round_trip_udf(to_utf8_bytes("text")))
        .withColumns({name: F.col(temp_col)[name] for name in ("token_ids", "decoded")})
        .drop(temp_col)
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = round_trip(read_corpus(spark, data_dir, "documents"))
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
