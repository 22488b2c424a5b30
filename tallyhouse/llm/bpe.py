"""Byte-pair encoding and decoding of whole documents, matching the output of the ``tokenizers`` library.

Each task merges its uncached words in one batch, using an index from each mergeable pair to its positions.
Merges are applied in ascending rank order, vectorized across all positions, and only the pairs adjacent
to a merge are reindexed. The library provides only the tokenizer file's normalizer and pre-tokenizer.
No shuffle is required.
"""

import heapq
import json
import re
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm import ragged
from tallyhouse.llm.documents import limit_arrow_batch_size, valid_utf8_text
from tallyhouse.llm.texts import Texts, map_in_batches
from tallyhouse.llm.tokens import (
    ENCODE_BATCH_BYTES,
    TOKEN_DTYPE,
    WordCache,
    serialize_token_ids,
    concat_binary_groups,
    load_tokenizer,
    broadcast_word_cache,
    read_tokenizer_definition,
)

_REMOVED_SYMBOL = -1
# Kept small because a task that also decodes runs two Python workers.
_MAX_CACHE_BYTES = 24 * 2**20


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, serialized in the binary format defined in `tokens`.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty text
    produces no ids. Rows are encoded independently, so duplicate rows and rows with null ids are preserved.
    """
    cache = broadcast_word_cache(
        docs.sparkSession,
        _read_bpe_definition(tokenizer_file),
        lambda definition: BpeEncoder(definition).cached(),
    )

    @arrow_udf("binary")
    def bpe_encode(column: pa.Array) -> pa.Array:
        return map_in_batches(cache().encode, column, size=ENCODE_BATCH_BYTES)

    return limit_arrow_batch_size(docs).withColumn(
        "ids", bpe_encode.asNondeterministic()(valid_utf8_text())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null ids decode to an empty string,
    unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    definition = df.sparkSession.sparkContext.broadcast(
        _read_bpe_definition(tokenizer_file)
    )

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = partial(
            _decode_ids, *_build_decode_table(json.loads(definition.value))
        )
        for column in batches:
            yield map_in_batches(decode_batch, column.fill_null(b""))

    return limit_arrow_batch_size(df).withColumn("decoded", bpe_decode("ids"))


class BpeEncoder:
    """BPE encoder built from the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        spec = json.loads(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._inner, self._final = np.full(
            (2, sys.maxunicode + 1), _REMOVED_SYMBOL, np.int32
        )
        for token, token_id in vocabulary.items():
            if len(token) == 1:
                self._inner[ord(token)] = token_id
            if token[1:] == suffix:
                self._final[ord(token[0])] = token_id

        self._merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in _parse_merges(spec)
        ]
        pairs = np.array(
            [left << 32 | right for left, right, _ in self._merges], np.int64
        )
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)

    def cached(self) -> WordCache:
        """Wrap this encoder in a cache of previously encoded words."""
        return WordCache(self.encode, self._added, _MAX_CACHE_BYTES)

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each string. Added tokens are keyed by id, and words by their text."""
        entry_index: dict[int | str, int] = {
            token_id: index for index, token_id in enumerate(self._added.values())
        }
        indices, bounds = [], [0]
        for text in texts:
            for segment_index, segment in enumerate(self._added_pattern.split(text)):
                if segment_index % 2:
                    indices.append(entry_index[self._added[segment]])
                else:
                    for word, _ in self._split(self._normalize(segment)):
                        indices.append(entry_index.setdefault(word, len(entry_index)))
            bounds.append(len(indices))

        added_ids = serialize_token_ids(
            np.array(list(self._added.values())), np.arange(len(self._added) + 1)
        )
        word_ids = self._encode_words(list(entry_index)[len(self._added) :])
        return concat_binary_groups(
            pa.concat_arrays([added_ids, word_ids]).take(np.array(indices, np.int64)),
            np.array(bounds),
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bounds = ragged.lengths_to_bounds([len(word) for word in words])
        symbols = self._inner[code_points].astype(np.int64)
        symbols[bounds[1:] - 1] = self._final[code_points[bounds[1:] - 1]]
        symbols, bounds = _compact_symbols(symbols, bounds)
        self._merge(symbols, bounds)
        return serialize_token_ids(*_compact_symbols(symbols, bounds))

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Apply all merges in place. Each word is a linked list, and a merge sets its right symbol to `_REMOVED_SYMBOL`."""
        next_pos = np.arange(1, len(symbols) + 2)
        prev_pos = np.arange(-1, len(symbols))
        next_pos[bounds - 1], prev_pos[bounds] = _REMOVED_SYMBOL, _REMOVED_SYMBOL
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs_at(positions: np.ndarray) -> None:
            positions = positions[next_pos[positions] != _REMOVED_SYMBOL]
            pairs = symbols[positions] << 32 | symbols[next_pos[positions]]
            pair_indices = self._pairs.searchsorted(pairs)
            is_mergeable = self._pairs[pair_indices] == pairs
            sorted_keys = np.sort(
                self._ranks[pair_indices[is_mergeable]] << 32 | positions[is_mergeable]
            )
            ranks = sorted_keys >> 32
            positions = sorted_keys & 0xFFFFFFFF
            rank_bounds = ragged.group_bounds(ranks)
            for rank, start, end in zip(
                ranks[rank_bounds[:-1]].tolist(),
                rank_bounds.tolist(),
                rank_bounds[1:].tolist(),
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

        index_pairs_at(np.arange(len(symbols)))
        while rank_heap:
            min_rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[min_rank]
            merge_pos = np.concatenate(positions_by_rank.pop(min_rank))
            merge_pos = merge_pos[
                (symbols[merge_pos] == left) & (symbols[next_pos[merge_pos]] == right)
            ]
            if left == right:
                # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
                merge_pos = np.sort(merge_pos)
                indices = np.arange(len(merge_pos))
                run_start = np.maximum.accumulate(
                    np.where(prev_pos[merge_pos] == np.roll(merge_pos, 1), 0, indices)
                )
                merge_pos = merge_pos[(indices - run_start) % 2 == 0]
            if len(merge_pos):
                after = next_pos[next_pos[merge_pos]]
                symbols[next_pos[merge_pos]], symbols[merge_pos] = (
                    _REMOVED_SYMBOL,
                    merged,
                )
                next_pos[merge_pos], prev_pos[after] = after, merge_pos
                before = prev_pos[merge_pos]
                index_pairs_at(
                    np.concatenate(
                        [
                            merge_pos,
                            before[
                                (before != _REMOVED_SYMBOL)
                                & (symbols[before] != merged)
                            ],
                        ]
                    )
                )


def _compact_symbols(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = symbols != _REMOVED_SYMBOL
    return symbols[keep_mask], ragged.lengths_to_bounds(keep_mask)[bounds]


def _parse_merges(spec: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]


def _read_bpe_definition(path: str) -> str:
    """Read the tokenizer JSON, rejecting any option that would make the output differ from the library's."""
    definition = read_tokenizer_definition(path)
    spec = json.loads(definition)
    model = spec["model"]
    if model.get("type") != "BPE" or not spec["pre_tokenizer"]:
        raise ValueError(f"{path} is not a BPE tokenizer that splits into words")
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        spec["normalizer"]
    )
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    merges = _parse_merges(spec)
    rank_by_token = {a + b: rank for rank, (a, b) in enumerate(merges)}
    if len(rank_by_token) < len(merges) or any(
        rank_by_token.get(part, -1) > i
        for i, pair in enumerate(merges)
        for part in pair
    ):
        unsupported.append("merges that repeat a token or precede their parts")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return definition


def _build_decode_table(spec: dict) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table, with a trailing null for unknown ids, and the token separator."""
    # A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    unprintable_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    code_point_to_byte = {
        256 + index: byte for index, byte in enumerate(unprintable_bytes)
    }
    bytes_by_id = {
        token_id: (
            token.translate(code_point_to_byte).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()), (
        b"" if spec["decoder"] else b" "
    )


def _decode_ids(spellings: pa.Array, separator: bytes, column: pa.Array) -> pa.Array:
    ids = Texts.of(column)
    tokens = spellings.take(np.minimum(ids.data.view(TOKEN_DTYPE), len(spellings) - 1))
    bounds = ids.bounds // TOKEN_DTYPE.itemsize
    if tokens.null_count:
        tokens, bounds = (
            tokens.drop_null(),
            ragged.lengths_to_bounds(tokens.is_valid().to_numpy(zero_copy_only=False))[
                bounds
            ],
        )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(bounds.astype(np.int32), tokens), separator
    )
    return pa.array(
        [data.decode(errors="replace") for data in decoded.to_pylist()], pa.string()
    )
