"""Binary files of token ids: each document compressed by itself with one shared dictionary."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from .encoder import text_encoder, text_slices
from .files import PendingFile, new_folder, open_folder, read_manifest
from .shards import range_shards, sample_documents

MAGIC = b"TOKIDS01"
HEADER = "<8s32sB"  # magic, SHA-256 of the dictionary, bytes per id
FOOTER = "<QQ8s"  # offset and size of the index, magic
MANIFEST = "file string, documents long, tokens long, bytes long"
#: The dictionary is trained on so many documents at most, and on so many ids of each.
TRAINING_DOCUMENTS, TRAINING_IDS, DICTIONARY_BYTES = 2000, 2000, 64 * 1024


def train_dictionary(docs: DataFrame, tokenizer: str, width: int) -> bytes:
    """A zstandard dictionary for serialized ids, from a bounded sample of the documents.

    Too little text to train on gives an empty dictionary, with which files still work.
    """
    chars = F.substring("text", 1, 8 * TRAINING_IDS).alias("text")
    rows = sample_documents(docs, TRAINING_DOCUMENTS).where("text != ''").select(chars).orderBy("text").limit(TRAINING_DOCUMENTS).collect()
    ids, bounds = text_encoder(tokenizer).encode(pa.array([r.text for r in rows], pa.string()))
    samples = [ids[a : min(b, a + TRAINING_IDS)].astype(f"<u{width}").tobytes() for a, b in zip(bounds, bounds[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, file_bytes: int = 256 << 20, shard_bytes: int = 32 << 20
) -> None:
    """Writes the ids of whole texts, ``end_id`` behind each, to ``folder`` in ascending ``doc_id`` order.

    A file is a header with the dictionary's hash, one zstandard frame per document, and an
    index of where each frame lies, so that a reader fetches a single document with two small
    reads. Files roll at ``file_bytes``. They get their names when complete, and only files in
    ``<folder>/manifest`` count. Null texts are empty documents, null ids come first, and rows
    with the same id stand side by side. An empty table gives a manifest without rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    width = 2 if text_encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else 4
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = train_dictionary(docs, path, width)
    digest = hashlib.sha256(shared).digest()
    out = PendingFile(folder, "dictionary")
    out.write(shared)
    out.commit()
    shard, n = range_shards(docs, "doc_id", F.octet_length("text"), shard_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared)) if shared else zstandard.ZstdCompressor(level=3)
        file, index, number, current = None, [], 0, None

        def close() -> pa.RecordBatch:
            sizes = [len(x) for _, x, _ in index]
            table = pa.table([pa.concat_arrays([x for x, _, _ in index]), pa.array(np.concatenate([x for _, x, _ in index])), pa.array(np.concatenate([x for _, _, x in index]))], ["doc_id", "bytes", "tokens"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            at, block = file.size, sink.getvalue().to_pybytes()
            file.write(block + struct.pack(FOOTER, at, len(block), MAGIC))
            file.commit()
            tokens = int(sum(x.sum() for _, _, x in index))
            return pa.RecordBatch.from_pylist([{"file": file.final.rsplit("/", 1)[1], "documents": sum(sizes), "tokens": tokens, "bytes": file.size}])

        for batch in (part for whole in batches for part in text_slices(whole)):
            for run in _by_shard(batch):
                at = run["shard"][0].as_py()
                if file and (at != current or file.size >= file_bytes):
                    yield close()
                    file, index, number = None, [], number + 1 if at == current else 0
                if not file:
                    file, current = PendingFile(folder, f"{at:06d}-{number:04d}.ids"), at
                    file.write(struct.pack(HEADER, MAGIC, digest, width))
                ids, bounds = encoder.encode(run["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                raw = memoryview(ids.astype(f"<u{width}").tobytes())
                packed = [frames.compress(raw[width * a : width * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                file.write(b"".join(packed))
                index.append((run["doc_id"], np.array([len(x) for x in packed], "int64"), np.diff(bounds).astype("int64")))
        if file:
            yield close()

    sharded = docs.withColumn("shard", shard).repartitionById(n, F.col("shard"))
    sharded.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch sorted by shard that hold one shard each."""
    shards = batch["shard"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


class TokenFile:
    """One file of token ids, opened for reading documents by their position."""

    def __init__(self, folder: str, name: str):
        fs, base = open_folder(folder)
        self.file = fs.open_input_file(f"{base}/{name}")
        size, foot = self.file.size(), struct.calcsize(FOOTER)
        _, digest, self.width = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        at, length, magic = struct.unpack(FOOTER, self.file.read_at(foot, size - foot))
        shared = fs.open_input_file(f"{base}/dictionary").read()
        if magic != MAGIC or hashlib.sha256(shared).digest() != digest:
            raise ValueError(f"{name} is not a complete token file of this dictionary")
        self.index = pa.ipc.open_stream(self.file.read_at(length, at)).read_all()
        self.offsets = struct.calcsize(HEADER) + np.concatenate([[0], np.cumsum(self.index["bytes"].to_numpy())])
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared)) if shared else zstandard.ZstdDecompressor()

    def ids(self, row: int) -> np.ndarray:
        """The ids of one document, reading its bytes only."""
        start, end = int(self.offsets[row]), int(self.offsets[row + 1])
        return np.frombuffer(self.frames.decompress(self.file.read_at(end - start, start)), f"<u{self.width}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its id, the ids before it in all files, its token count and their CRC-32."""
    files, before = [], 0
    for row in read_manifest(spark, folder):
        files.append((row.file, before))
        before += row.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(folder, name)
                tokens = file.index["tokens"].to_numpy()
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(tokens))]
                starts = start + np.cumsum(tokens) - tokens
                yield pa.RecordBatch.from_arrays([file.index["doc_id"].combine_chunks(), pa.array(starts), pa.array(tokens), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_summary(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files in the shared folder and reads every document back."""
    folder = new_folder(docs.sparkSession, "token_files")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(docs.sparkSession, folder)
