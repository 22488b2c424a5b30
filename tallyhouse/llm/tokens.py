"""Tokenizer loading, and a cache that encodes each distinct word only once per Python worker.

Token ids are stored in binary columns as little-endian uint32, so a trainer can memory-map them.
"""

import os
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.texts import Texts

TOKEN_DTYPE = np.dtype("<u4")

# Larger than the default batch size, to amortize the per-batch cost of looking up distinct words.
ENCODE_BATCH_BYTES = 2**23

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# UTF-8 lead byte of the accented Latin-1 letters, and the continuation bytes of the multiplication and division signs.
_ACCENTED, _NOT_LETTERS = 0xC3, (0x97, 0xB7)

_PROBE_TEXT = "It's  a\ttest, isn't it?\n\n 12 345 Café. Of e.g. the,the site.com.\nAnd...  \n end. "


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read the JSON of a ``tokenizers`` file. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_at_word_ends(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, returning the flattened segments and the per-text offsets.

    Splitting is conservative: it happens before a space or line feed known to follow non-whitespace,
    and before a comma or full stop known to follow a letter.
    """
    texts = Texts.of(column)
    data = texts.data
    delimiter_idx = np.flatnonzero(_is_in(data[1:], b" \n,.")) + 1
    prev_byte = data[delimiter_idx - 1]
    second_prev_byte = data[delimiter_idx - 2]
    follows_non_space = (prev_byte > 32) & ~(
        (prev_byte > 127) & _is_in(second_prev_byte, _UNICODE_SPACE_PREFIX_BYTES)
    )
    follows_letter = ((prev_byte | 32) - np.uint8(ord("a")) < 26) | (
        (second_prev_byte == _ACCENTED) & ~_is_in(prev_byte, _NOT_LETTERS)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[delimiter_idx] = np.where(
        data[delimiter_idx] <= 32, follows_non_space, follows_letter
    )
    is_split[texts.bounds] = True
    split_points = np.flatnonzero(is_split)
    return Texts(data, split_points).to_arrow().view(pa.string()), np.searchsorted(
        split_points, texts.bounds
    )


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize lists of token ids to a binary column."""
    return Texts(
        ids.astype(TOKEN_DTYPE).view(np.uint8), bounds * TOKEN_DTYPE.itemsize
    ).to_arrow()


def concat_binary_groups(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values of a binary column between consecutive bounds."""
    flat = Texts.of(values)
    return Texts(flat.data, flat.bounds[bounds]).to_arrow()


class WordCache:
    """Encodes texts word by word with a batch encoding function. The cache is cleared once it exceeds ``max_bytes``.

    Falls back to encoding whole texts if a probe shows that the tokenizer's words or ``added_tokens`` span split points.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], pa.Array],
        added_tokens: Iterable[str],
        max_bytes: int,
    ):
        self._max_bytes = max_bytes
        self._encode_parts = encode_batch
        self._forget()
        probes = [_PROBE_TEXT, *(f"a  {token}  b" for token in added_tokens)]
        self._splits = self._encode_by_words(pa.array(probes)) == encode_batch(probes)

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return (
            self._encode_by_words(column)
            if self._splits
            else self._encode_parts(column.to_pylist())
        )

    def _encode_by_words(self, column: pa.Array) -> pa.Array:
        if self._parts.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        segments, bounds = split_at_word_ends(column)
        dict_encoded = segments.dictionary_encode()
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        dict_idx = (
            pc.index_in(self._parts, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._parts) + np.arange(len(misses))
        ids = self._encode_parts(misses.to_pylist())
        self._parts, self._ids = pa.concat_arrays(
            [self._parts, misses]
        ), pa.concat_arrays([self._ids, ids])
        return concat_binary_groups(
            self._ids.take(cache_idx[dict_encoded.indices.to_numpy()]), bounds
        )

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def broadcast_word_cache(
    spark: SparkSession, definition: str, cache_factory: Callable[[str], WordCache]
) -> Callable[[], WordCache]:
    """Broadcast a tokenizer definition and return a function that lazily builds one cache per Python worker.

    The cache is stored in the worker's copy of the broadcast, which Spark evicts when the worker runs a task that does not use it.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_cache() -> WordCache:
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = cache_factory(broadcast.value["definition"])
        return broadcast.value["cache"]

    return get_cache


def _is_in(data: np.ndarray, values: Iterable[int]) -> np.ndarray:
    return reduce(or_, (data == value for value in values))
