"""Encode texts with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seatledger.llm.arrays import lengths_to_offsets
from seatledger.llm.tasks import prepare_tasks, slice_by_bytes
from seatledger.llm.words import split_on_whitespace

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
ENCODING_BYTES = 4 << 20

# The pre-tokenization pattern of word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
# Normalizers whose effect on a word does not depend on the words around it.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CACHE_BYTES = 48 << 20
_LIBRARY_CALL_BYTES = 64 << 10


class SharedTokenizer:
    """A tokenizer definition, read once on the driver and broadcast to the tasks that call ``encode``.

    Defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        prepare_tasks(spark)
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = spark.sparkContext.broadcast(
            file.read_text(encoding="utf-8")
        )

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition.value).get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text offsets. Nulls count as empty."""
        ids, offsets = _get_encoder(self._definition.value).encode(
            texts.cast(pa.string()).fill_null("")
        )
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row's token ids as one binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Encodes whole texts to the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace and encodes each word independently, token ids are cached per word in this
    process. Only cache misses go through the library, which makes encoding several times cheaper.
    """

    def __init__(self, definition: str, remembered_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._remembered_bytes = remembered_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            encoded = self._through_library(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words = split_on_whitespace(texts)
        encoded = self._ids_of(words.vocabulary).take(words.ids)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _ids_of(self, vocabulary: pa.StringArray) -> pa.ListArray:
        # Build the hash table on the batch's vocabulary to keep it small, and probe it with the cached words.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        words = pa.concat_arrays([self._words, new_words])
        word_ids = pa.concat_arrays([self._word_ids, self._through_library(new_words)])
        token_ids = word_ids.take(cache_indices)
        fits_in_cache = words.nbytes + word_ids.nbytes <= self._remembered_bytes
        # Frequent words are cached early, so evict the newer half when the cache is full.
        num_retained = len(words) if fits_in_cache else len(self._words) // 2
        self._words, self._word_ids = words[:num_retained], word_ids[:num_retained]
        return token_ids

    def _through_library(self, texts: pa.StringArray) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in slice_by_bytes(texts, _LIBRARY_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and first_step in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
