"""Token-id files: the ids of all documents in id order, in range-coded blocks.

A token file set is a folder of Parquet files. Each row is a frame: the ids of
some whole documents, coded in blocks that can be read alone, with a checksum
each, and the documents' keys and lengths. Spark commits the files, so a lost
executor leaves no half-written ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.chunks import ChunkMemo, text_groups
from panelspark.llm.range_coder import decode, encode

FRAME_IDS = 1_000_000
#: So many new chunks are encoded as one text, which spares the library's cost of a call for each.
JOINED_CHUNKS = 200
#: The offsets of up to so many frames (about 30 MB) go to every reading task; more are joined by a shuffle.
SENT_FRAMES = 1_000_000

_memos: dict[str, ChunkMemo] = {}


def _id_memo(tokenizer_path: str) -> ChunkMemo:
    """The ids of text chunks as the tokenizer file's own library gives them, as 16-bit numbers."""
    if tokenizer_path not in _memos:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        if tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold ids of vocabularies up to 65,536 entries")

        def compute(chunks: list[str]) -> list[bytes]:
            encoded = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            return [np.array(one.ids, "<u2").tobytes() for one in encoded]

        names = [tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size())]
        widths = np.array([len(name) for name in names])

        def compute_led(chunks: list[str]) -> list[bytes]:
            """Encode some chunks at a time as one text, and cut the ids where the chunks' bytes end."""
            joined = ["".join(chunks[first : first + JOINED_CHUNKS]) for first in range(0, len(chunks), JOINED_CHUNKS)]
            encoded = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(one.ids for one in encoded), "<u2")
            ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
            reached = np.cumsum(widths[ids])
            cuts = np.searchsorted(reached, ends)
            if not len(ids) or reached[-1] != ends[-1] or (reached[cuts] != ends).any():
                return compute(chunks)
            codes, places = ids.tobytes(), ((cuts + 1) * 2).tolist()
            return [codes[start:end] for start, end in pairwise([0, *places])]

        _memos[tokenizer_path] = ChunkMemo(compute, compute_led)
    return _memos[tokenizer_path]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text of (``doc_id``, ``text``) and write the ids to a new ``folder``.

    Documents follow each other in ascending ``doc_id`` order, each closed by
    ``end_id``. A null text is empty: its only id is ``end_id``. No other special
    tokens are added. Repeated ids stay separate documents. ``tokenizer_path``
    names a file that every executor can open; its pre-tokens must end at white
    space or begin with one space.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _id_memo(tokenizer_path)
        shard = TaskContext.get().partitionId()
        frame = 0
        keys: list = []
        ids: list[bytes] = []
        size = 0

        def coded() -> pa.RecordBatch:
            codes, checksums = encode(np.frombuffer(b"".join(ids), "<u2").astype(np.int64))
            row = {
                "shard": shard, "frame": frame, "doc_ids": keys, "lengths": [len(own) // 2 for own in ids],
                "codes": codes, "checksums": checksums,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            if schema is None:
                schema = pa.schema([
                    ("shard", pa.int32()), ("frame", pa.int32()), ("doc_ids", pa.list_(batch.schema.field(0).type)),
                    ("lengths", pa.list_(pa.int64())), ("codes", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
                ])
            texts = batch.column(1).to_pylist()
            names = iter(batch.column(0).to_pylist())
            for group in text_groups([text or "" for text in texts]):
                for values in memo.values(group):
                    keys.append(next(names))
                    ids.append(b"".join(values) + end)
                    size += len(ids[-1]) // 2
                    if size >= FRAME_IDS:
                        yield coded()
                        frame += 1
                        keys, ids, size = [], [], 0
        if keys:
            yield coded()
        memo.forget()  # workers live on and serve other jobs

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = ordered.mapInArrow(
        run,
        f"shard int, frame int, doc_ids array<{kind}>, lengths array<long>, codes array<binary>, checksums array<long>",
    )
    frames.write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds little-endian
    unsigned 32-bit numbers, the end id included. A damaged block stops the read.
    """
    frames = spark.read.parquet(folder)
    kind = frames.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column(2)[row].values
                ends = np.cumsum(batch.column(3)[row].values.to_numpy(zero_copy_only=False))
                ids = decode(batch.column(4)[row].as_py(), batch.column(5)[row].as_py(), int(ends[-1]))
                starts = np.concatenate([[0], ends[:-1]])
                texts = pa.Array.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)]
                )
                place = [pa.array(np.full(len(ends), batch.column(c)[row].as_py()), pa.int32()) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*place, keys, pa.array(starts), texts.cast(pa.binary())], ["shard", "frame", "doc_id", "inside", "ids"]
                )

    documents = frames.select("shard", "frame", "doc_ids", "lengths", "codes", "checksums").mapInArrow(
        run, f"shard int, frame int, doc_id {kind}, inside long, ids binary"
    )
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, own: total + own)
    before = Window.orderBy("shard", "frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("shard", "frame", size.alias("size"))
    starts = starts.select("shard", "frame", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    if frames.count() <= SENT_FRAMES:
        starts = F.broadcast(starts)
    return documents.join(starts, ["shard", "frame"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids"
    )
