"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a folder with three kinds of files, all little-endian:

- ``shard-*.bin``: token ids only, 16-bit if the vocabulary fits and 32-bit otherwise. In manifest order, the
  shards hold the documents in ascending key order, so a trainer can memory-map them as one stream.
- ``index-*.idx``: a minimal perfect hash over the keys of one index partition, then one ``INDEX_ENTRY_DTYPE``
  record per key in hash order. A key's partition is the CRC-32 of its decimal string, modulo the partition count.
- ``manifest.json``: the id dtype and the file list. It is written last, and every task attempt uses a unique
  file name, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seatledger.files import StorageFolder
from seatledger.llm.arrays import lengths_to_offsets, mix64, mark_run_starts
from seatledger.llm.perfect_hash import PerfectHash
from seatledger.llm.tasks import (
    file_system,
    repartition_by_range,
    prepare_tasks,
    slice_by_bytes,
)
from seatledger.llm.tokens import ENCODING_BYTES, SharedTokenizer, serialize_token_ids
from seatledger.runtime import materialize

# Offsets and lengths are in tokens. The fingerprint is a bijective hash of the key, so there are no false positives.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)

_MANIFEST_FILE = "manifest.json"
_IDS_PER_READ = 1 << 20
_TEXT_BYTES_PER_SHARD = 512 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a persisted token store. Its manifest has one entry per file and no per-document entries."""

    folder: str
    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at a URI. A path without a scheme is treated as local."""
        return cls(folder, **json.loads(_read(f"{folder}/{_MANIFEST_FILE}")))

    def get(self, key: int) -> np.ndarray | None:
        """Return one document's token ids, or None if the key is not found. Does not require a Spark session."""
        locations = self._locate(
            zlib.crc32(str(key).encode()) % len(self.index_files),
            np.array([key], np.int64),
        )
        return next(
            (
                self._ids(row["shard"], row["offset"], row["n_tokens"])
                for row in locations.to_pylist()
            ),
            None,
        )

    def read(self, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Look up each distinct key in the index and fetch its token ids. Null and unknown keys are dropped.

        Returns ``doc_id``, ``shard``, ``offset``, ``start`` (the token count of all preceding documents),
        ``n_tokens`` and ``ids`` (unsigned 32-bit integers). Only keys and locations are shuffled, and reads of
        nearby documents are coalesced.
        """
        prepare_tasks(keys.sparkSession)

        def lookup_locations(group: pa.Table) -> pa.Table:
            return self._locate(group["part"][0].as_py(), group["doc_id"].to_numpy())

        def fetch_token_ids(group: pa.Table) -> pa.Table:
            offsets = group["offset"].to_numpy()
            lengths = group["n_tokens"].to_numpy()
            span_start = offsets.min()
            span_end = (offsets + lengths).max()
            span = self._ids(
                group["shard"][0].as_py(), span_start, span_end - span_start
            )
            ids = np.concatenate(
                [
                    span[start : start + length]
                    for start, length in zip(offsets - span_start, lengths)
                ]
            )
            return group.drop_columns("stretch").append_column(
                "ids", serialize_token_ids(ids, lengths_to_offsets(lengths))
            )

        location_schema = (
            "doc_id long, shard long, offset long, start long, n_tokens long"
        )
        distinct_keys = (
            keys.select(col(id_column).cast("long").alias("doc_id")).dropna().distinct()
        )
        locations = (
            distinct_keys.withColumn("part", _index_partition_id(len(self.index_files)))
            .groupBy("part")
            .applyInArrow(lookup_locations, location_schema)
        )
        # Location rows are tiny but expand to whole documents, so base the partition count on the shard count.
        read_ranges = locations.withColumn(
            "stretch", expr(f"offset DIV {_IDS_PER_READ}")
        )
        read_ranges = read_ranges.repartition(
            max(len(self.shard_files), 1), "shard", "stretch"
        )
        return read_ranges.groupBy("shard", "stretch").applyInArrow(
            fetch_token_ids, f"{location_schema}, ids binary"
        )

    def _locate(self, part: int, keys: np.ndarray) -> pa.Table:
        keys, entries = _read_index_entries(
            self.index_files[part] and f"{self.folder}/{self.index_files[part]}", keys
        )
        is_match = entries["fingerprint"] == mix64(keys.view(np.uint64))
        shard, offset, n_tokens = (
            entries[name][is_match].astype(np.int64)
            for name in ("shard", "offset", "n_tokens")
        )
        start = (
            np.fromiter((self.shard_starts[shard_id] for shard_id in shard), np.int64)
            + offset
        )
        location_columns = {
            "shard": shard,
            "offset": offset,
            "start": start,
            "n_tokens": n_tokens,
        }
        return pa.table({"doc_id": keys[is_match], **location_columns})

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        bytes_per_id = np.dtype(self.id_type).itemsize
        content = _read(
            f"{self.folder}/{self.shard_files[shard]}",
            offset * bytes_per_id,
            count * bytes_per_id,
        )
        return np.frombuffer(content, self.id_type)


def write_token_store(
    documents: DataFrame,
    folder: str,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    keys_per_part: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write a new store to a folder all executors can access.

    The texts are shuffled once, range-partitioned by the integer key. Each partition, averaging at most 512 MiB
    of text, becomes a shard. The index is built from the locations alone, in partitions of at most about
    ``keys_per_part`` keys. Raises ``FileExistsError`` if the folder already contains a store.

    A null or empty text is stored as just ``end_id``. Rows with a null key cannot be looked up and are dropped.
    Duplicate keys are resolved by keeping the text that sorts first. Other columns are ignored, and empty input
    produces an empty store.
    """
    folder = StorageFolder(documents.sparkSession, folder).uri()
    fs, path = file_system(folder)
    if fs.get_file_info(f"{path}/{_MANIFEST_FILE}").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a token store")
    fs.create_dir(path)
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    id_type = "<u2" if max(tokenizer.largest_id(), end_id) < 1 << 16 else "<u4"

    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    [num_ranges] = texts.selectExpr(
        f"coalesce(sum(octet_length(text)), 0) DIV {_TEXT_BYTES_PER_SHARD} + 1"
    ).first()
    sorted_texts = repartition_by_range(
        texts.dropna(subset="doc_id"), ["doc_id"], num_ranges
    ).sortWithinPartitions("doc_id", "text")
    write_shard = partial(_write_shard, folder, tokenizer, end_id, id_type)
    write_results = sorted_texts.mapInArrow(
        write_shard, "doc_id long, file string, offset long, n_tokens long"
    )
    locations = materialize(write_results, "token-locations")
    shards = sorted(
        locations.groupBy("file")
        .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("keys"))
        .collect()
    )
    shard_files = [shard.file for shard in shards]

    def write_index(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        return pa.table(
            {
                "part": [part],
                "file": [_write_index_part(folder, part, group, shard_files)],
            }
        )

    num_parts = max(
        len(shards), sum(shard["keys"] for shard in shards) // keys_per_part + 1
    )
    locations_by_part = locations.withColumn(
        "part", _index_partition_id(num_parts)
    ).groupBy("part")
    index_files = dict(
        locations_by_part.applyInArrow(write_index, "part long, file string").collect()
    )
    shard_starts = lengths_to_offsets([shard.ids for shard in shards])[:-1].tolist()
    store = TokenStore(
        folder,
        id_type,
        shard_files,
        shard_starts,
        [index_files.get(part) for part in range(num_parts)],
    )
    with _open_output_stream(f"{folder}/{_MANIFEST_FILE}") as manifest:
        manifest.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _write_shard(
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
    offset = 0
    with _open_output_stream(f"{folder}/{file_name}") as stream:
        for batch in _deduplicate_sorted_batches(chain([first_batch], batches)):
            for chunk in slice_by_bytes(batch["text"], ENCODING_BYTES):
                ids, doc_offsets = tokenizer.encode(batch["text"][chunk], end_id)
                stream.write(ids.astype(id_type))
                keys = batch["doc_id"][chunk]
                columns = [
                    keys,
                    pa.repeat(file_name, len(keys)),
                    offset + doc_offsets[:-1],
                    np.diff(doc_offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
                offset += len(ids)


def _deduplicate_sorted_batches(
    sorted_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in sorted_batches:
        keys = batch["doc_id"].to_numpy()
        is_first = mark_run_starts(keys)
        is_first[0], previous_key = keys[0] != previous_key, keys[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _write_index_part(
    folder: str, part: int, locations: pa.Table, shard_files: list[str]
) -> str:
    keys = locations["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
    slots = perfect_hash.numbers(keys)
    entries["fingerprint"][slots] = mix64(keys)
    entries["shard"][slots] = pc.index_in(
        locations["file"], pa.array(shard_files)
    ).to_numpy()
    entries["offset"][slots] = locations["offset"].to_numpy()
    entries["n_tokens"][slots] = locations["n_tokens"].to_numpy()
    file_name = f"index-{part:08d}-{uuid4().hex}.idx"
    with _open_output_stream(f"{folder}/{file_name}") as stream:
        stream.write(perfect_hash.to_bytes() + entries.tobytes())
    return file_name


def _read_index_entries(
    path: str | None, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that hash to a slot in an index file, and their entries. An empty partition has no file.

    Reads only the byte range from the first requested entry to the last, so a single key reads one entry.
    """
    if path:
        perfect_hash, hash_bytes = _read_perfect_hash(path)
        slots = perfect_hash.numbers(keys.view(np.uint64))
        if (valid_slots := slots[slots >= 0]).size:
            content = _read(
                path,
                hash_bytes + valid_slots.min() * INDEX_ENTRY_DTYPE.itemsize,
                (np.ptp(valid_slots) + 1) * INDEX_ENTRY_DTYPE.itemsize,
            )
            return (
                keys[slots >= 0],
                np.frombuffer(content, INDEX_ENTRY_DTYPE)[
                    valid_slots - valid_slots.min()
                ],
            )
    return keys[:0], np.empty(0, INDEX_ENTRY_DTYPE)


@lru_cache(maxsize=1024)
def _read_perfect_hash(path: str) -> tuple[PerfectHash, int]:
    return PerfectHash.read(partial(_read, path))


def _index_partition_id(num_parts: int) -> Column:
    return expr(f"crc32(CAST(doc_id AS STRING)) % {num_parts}")


def _open_output_stream(path: str) -> pa.NativeFile:
    fs, path = file_system(path)
    return fs.open_output_stream(path)


def _read(path: str, start: int = 0, size: int | None = None) -> bytes:
    fs, path = file_system(path)
    with fs.open_input_file(path) as file:
        return file.read_at(file.size() if size is None else size, start)
