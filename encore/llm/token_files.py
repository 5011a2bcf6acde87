"""Token ids of a corpus as flat binary files that training jobs can memory-map.

For each part of the corpus, in ascending order of document id:

* ``part-NNNNNN.ids``     -- the ids, unsigned little-endian, 2 or 4 bytes each
  (``width``), end id included;
* ``part-NNNNNN.offsets`` -- unsigned 64-bit: where each document starts in the
  part, and the part's total;
* ``part-NNNNNN.docs``    -- signed 64-bit document ids (the least value: null).

``parts.json`` lists the parts with their prefix sums: how many documents and
ids all parts before hold.  ``base`` + offset is a document's place in the
whole corpus.  A part is written under a name of its own and renamed when it
is complete, so a task that runs twice leaves one good file.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.word_encoder import encoder

NULL_ID = -(1 << 63)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match(r"file:/|[^:]*$", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> list[dict]:
    """Encodes ``docs`` (doc_id, text) into a new ``folder``; returns the parts.

    A null text counts as empty.  Documents with equal ids are ordered by
    their text, null ids come first.  The folder must be reachable from every
    executor; beyond local and mounted paths, Arrow's file systems are used.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        kind = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        store, root = file_system(folder)
        part, lengths, ids = TaskContext.get().partitionId(), [np.zeros(1, "<u8")], []
        name, own = f"{root}/part-{part:06d}", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                ids.append(batch[0].fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                for lo in range(0, batch.num_rows, 2048):
                    found = [x + end for x in words.encode(batch[1].slice(lo, 2048))]
                    lengths.append(np.array([len(x) // 4 for x in found], "<u8"))
                    out.write(np.frombuffer(b"".join(found), "<u4").astype(kind).tobytes())
        if len(lengths) == 1:
            store.delete_file(f"{own}.ids")
            return
        offsets = np.cumsum(np.concatenate(lengths), dtype="<u8")
        for end_of_name, values in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{own}.{end_of_name}") as out:
                out.write(values.tobytes())
        for end_of_name in ("ids", "offsets", "docs"):
            store.move(f"{own}.{end_of_name}", f"{name}.{end_of_name}")
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [len(offsets) - 1], "ids": [int(offsets[-1])],
                                          "width": [kind.itemsize]})

    store, root = file_system(folder)
    store.create_dir(root)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    found = ordered.mapInArrow(write, "part long, docs long, ids long, width long").collect()  # a row for each part
    parts = [r.asDict() for r in sorted(found)]
    for part, doc, base in zip(parts, accumulate((p["docs"] for p in parts), initial=0),
                               accumulate((p["ids"] for p in parts), initial=0)):
        part |= {"first_doc": doc, "base": base}
    with store.open_output_stream(f"{root}/parts.json") as out:
        out.write(json.dumps(parts).encode())
    return parts


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as unsigned 32-bit integers, whatever their width in the file.
    """
    store, root = file_system(folder)
    with store.open_input_stream(f"{root}/parts.json") as src:
        parts = json.loads(src.read())
    schema = "part long, width long, base long"
    rows = [(p["part"], p["width"], p["base"]) for p in parts]
    listed = spark.createDataFrame(rows, schema).repartition(max(1, len(rows)), "part")

    def whole(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        local = isinstance(store, fs.LocalFileSystem)
        src = pa.memory_map(path) if local else store.open_input_file(path)
        return np.frombuffer(src.read_buffer(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for part in (p for b in batches for p in b.to_pylist()):
            name = f"{root}/part-{part['part']:06d}"
            ids, docs = whole(store, f"{name}.ids", f"<u{part['width']}"), whole(store, f"{name}.docs", "<i8")
            offsets = whole(store, f"{name}.offsets", "<u8").astype(np.int64)
            for lo in range(0, len(docs), 10_000):
                own = offsets[lo:lo + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own, own[1:])]
                doc = docs[lo:lo + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, mask=doc == NULL_ID), pa.array(own[:-1] + part["base"]), pa.array(np.diff(own)),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
