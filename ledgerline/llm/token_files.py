"""Token ids in binary files for training jobs, with fast access to short documents.

A folder holds one ``dictionary.zstd`` and any number of ``*.tokens`` files.  All documents together stand in
ascending order of doc_id (null first).  Each is compressed on its own with the shared dictionary, so one document
can be read without its neighbours.  A ``*.tokens`` file is, little-endian:

* 8 bytes ``TOKENS01``, the SHA-256 of the dictionary, 1 byte: bytes per id (2 or 4), 8 bytes: number of documents n
* n doc ids (int64), n flags (uint8, 1: the doc id is null), n token counts (uint64), n + 1 offsets (uint64)
* the compressed documents, at those offsets after this index
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import LibraryTokenizer, encoder_for, token_ids
from .tables import saved

MAGIC = b"TOKENS01"
_HEAD = len(MAGIC) + 32 + 1 + 8


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Trained on serialized id arrays; too few of them serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _narrow(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def _pack(rows: list[tuple], dictionary: bytes, width: int) -> bytes:
    """One file of (doc_id or None, number of tokens, compressed ids)."""
    ids, counts, data = zip(*rows)
    offsets = np.cumsum([0, *map(len, data)])
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest(), bytes([width]), np.array(len(rows), "<u8").tobytes(),
                     np.array([i or 0 for i in ids], "<i8").tobytes(), np.array([i is None for i in ids], "u1").tobytes(),
                     np.array(counts, "<u8").tobytes(), offsets.astype("<u8").tobytes(), *data])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_bytes: int = 64 << 20,
                      sampled: int = 2000, sampled_ids: int = 4096, dictionary_bytes: int = 110 << 10) -> DataFrame:
    """Write every text of docs (doc_id, text) as token ids with end_id after each; return one row per file.

    folder must be one that all machines and pyarrow can write to.  The dictionary is trained on the ids of
    sampled documents, chosen by a hash of doc_id, at most sampled_ids of each.  Null and empty texts are documents of one token.  Repeated
    doc ids stay separate documents, ordered by text.  A retried task writes the same file again under the same name.
    """
    widest = max(end_id, *encoder_for(tokenizer, LibraryTokenizer).tokenizer.vocabulary.values())
    width = 2 if widest < 1 << 16 else 4
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled).distinct()
    examples = docs.join(F.broadcast(chosen), "doc_id").select(F.slice(token_ids(tokenizer, LibraryTokenizer)("text"), 1, sampled_ids).alias("ids")).limit(2 * sampled).collect()
    dictionary = _dictionary([_narrow(np.array([*e.ids, end_id], np.uint32), width) for e in examples], dictionary_bytes)
    system, path = _open(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/dictionary.zstd") as file:
        file.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        encoder = encoder_for(tokenizer, LibraryTokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(dict_data=shared, level=3).compress if dictionary else zstandard.ZstdCompressor().compress
        task, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        rows, held, written = [], 0, []

        def close() -> None:
            name = f"part-{task:06d}-{len(written):04d}.tokens"
            with system.open_output_stream(f"{path}/.{name}.{attempt}") as file:
                file.write(_pack(rows, dictionary, width))
            system.move(f"{path}/.{name}.{attempt}", f"{path}/{name}")
            written.append({"file": name, "documents": len(rows), "tokens": sum(r[1] for r in rows)})
            rows.clear()

        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for ids, ends in encoder(batch.column("text")):
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    rows.append((next(doc_ids), b - a + 1, compress(_narrow(np.append(ids[a:b], np.uint32(end_id)), width))))
                    held += len(rows[-1][2])
                if held >= file_bytes:
                    close()
                    held = 0
        if rows:
            close()
        yield pa.RecordBatch.from_pylist(written, pa.schema([("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, "file string, documents long, tokens long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every document of the files that write_token_files listed: doc_id, start, n_tokens, ids.

    start is the number of ids in all documents before it; ids are unsigned 32-bit integers, little-endian.  Every file is
    read by a task of its own.
    """
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")  # one row per file

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        with system.open_input_stream(f"{path}/dictionary.zstd") as file:
            dictionary = file.read()
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).decompress
        for row in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as file:
                head = file.read(_HEAD)
                if head[:8] != MAGIC or head[8:40] != hashlib.sha256(dictionary).digest():
                    raise ValueError(f"{row['file']} is not a token file of this folder's dictionary")
                width, n = head[40], int(np.frombuffer(head, "<u8", 1, 41)[0])
                doc_ids, null, counts, offsets = (np.frombuffer(file.read(m * np.dtype(t).itemsize), t) for t, m in (("<i8", n), ("u1", n), ("<u8", n), ("<u8", n + 1)))
                starts = row["start"] + np.cumsum(counts) - counts
                groups = np.flatnonzero(np.diff(np.cumsum(counts) * 4 // batch_bytes, prepend=-1))
                for a, b in zip(groups.tolist(), [*groups[1:].tolist(), n]):
                    ids = [np.frombuffer(expand(file.read(int(offsets[i + 1] - offsets[i]))), f"<u{width}").astype("<u4").tobytes() for i in range(a, b)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[a:b], mask=null[a:b] == 1), pa.array(starts[a:b].astype(np.int64)), pa.array(counts[a:b].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return (files.withColumn("start", before).repartition(max(1, files.count()))
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))
