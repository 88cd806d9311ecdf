"""Documents as compressed files of token ids, and back.

Texts are encoded in the order of their doc_id, an end id is put after each,
and segments of whole documents are coded with ``id_coder``, which stands each
id's place by frequency for the id.  The files are Parquet: one row per segment
with the documents' ids and lengths, the token ids by frequency, the blocks'
sizes and checksums, and the coded words.  Spark writes and reads them, so a
lost task is done again and any store serves.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.id_coder import decode_ids, encode_ids, rank_ids
from sensorlake.llm.words import Runs, row_slices, text_bytes
from sensorlake.session import ship_package, work_path

END_ID = 0
#: A segment is closed with the document that takes it past this many ids.
SEGMENT_IDS = 4_000_000
#: Pieces of text whose ids a worker remembers before it starts anew.
KNOWN_PIECES = 2_000_000
#: New pieces without inner white space go to the tokenizer as lines, this many at a time.
LINES = 64
_LINE = re.compile(r" ?\S+")
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"]] = True


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once.

    The tokenizer never joins a blank with what stands before it, and splits
    off a blank together with the word behind it.  Nor does it join a letter
    with a punctuation mark behind it, the apostrophe apart.  So texts can be cut
    before every blank that a visible character follows and between letter and
    mark, and the pieces encoded alone.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids, self.filled = np.zeros(1 << 20, np.uint32), 0

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokenizer's ids of all texts, and the number of ids of each."""
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(i) for i in found], np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        single = np.array([_LINE.fullmatch(p) is not None for p in pieces])
        hashes = np.concatenate([hashes[single], hashes[~single]])
        lines = [pieces[i] for i in np.flatnonzero(single)]
        flat, _ = self._ids(["\n".join(lines[i : i + LINES]) + "\n" for i in range(0, len(lines), LINES)])
        ends = np.flatnonzero(flat == self.line_end)
        more, more_sizes = self._ids([pieces[i] for i in np.flatnonzero(~single)])
        sizes = np.concatenate([np.diff(ends, prepend=-1) - 1, more_sizes])
        flat = np.concatenate([np.delete(flat, ends), more])
        while self.filled + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.filled : self.filled + len(flat)] = flat
        order = np.argsort(hashes)
        hashes, starts = hashes[order], (self.filled + np.cumsum(sizes) - sizes)[order]
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.filled += len(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # a blank before a byte that may begin another white space character is left inside its piece
        visible = (data > 32) & (data != 127) & ~np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
        head = np.zeros(len(data), bool)
        head[:-1] = (data[:-1] == 32) & visible[1:]
        head[offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))] - 1] = False
        head[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        head[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(head)
        pieces = Runs(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
        hashes, example, which = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > KNOWN_PIECES:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            raw = data.tobytes()
            bounds = zip(pieces.starts[example[new]].tolist(), pieces.ends[example[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode() for a, b in bounds])
            at = np.searchsorted(self.known, hashes)
        sizes, begins = self.sizes[at][which], self.starts[at][which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], sizes)]
        return ids, np.diff(total[pieces.first])


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer."""
    if tokenizer_file not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def with_end_ids(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Put the end id after each text's ids."""
    return np.insert(ids, np.cumsum(sizes), END_ID)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of all rows of ``docs`` (doc_id, text) to ``path``, in ascending doc_id order.

    Null doc_ids come first; rows that share a doc_id follow each other in an
    order fixed by their texts.  A null or empty text has its end id only.
    """
    ship_package(docs.sparkSession)
    doc_id = dict(docs.dtypes)["doc_id"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        names = ["doc_ids", "lengths", "block_words", "block_checks", "ranked_ids", "words"]
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([w[0] for w in waiting])
            lengths = np.concatenate([w[1] for w in waiting])
            ranked, places = rank_ids(np.concatenate([w[2] for w in waiting]))
            block_words, checks, words = encode_ids(places)
            waiting.clear()
            lists = [doc_ids, *(pa.array(x, pa.int64()) for x in (lengths, block_words, checks)), pa.array(ranked.view(np.int32))]
            return pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(np.array([0, len(x)], np.int32), x) for x in lists), pa.array([words], pa.binary())], names
            )

        for batch in batches:
            for part in row_slices(batch):
                ids, sizes = encoder.encode(part.column("text"))
                waiting.append((part.column("doc_id"), sizes + 1, with_end_ids(ids, sizes)))
                if sum(len(w[2]) for w in waiting) >= SEGMENT_IDS:
                    yield segment()
        if waiting:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = (
        f"doc_ids array<{doc_id}>, lengths array<bigint>, block_words array<bigint>, block_checks array<bigint>,"
        " ranked_ids array<int>, words binary"
    )
    segments = ranged.mapInArrow(coded, schema).withColumn("segment", F.monotonically_increasing_id())
    segments.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Each document's ids as written: doc_id, ``start`` (ids before it in its segment), ``ids`` (binary), segment.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    With ``checksums``, their number and crc32 (n_tokens, ids_crc32) take their
    place.  A block that does not match its checksum fails the task.
    """
    ship_package(spark)
    files = spark.read.parquet(path)
    doc_id = dict(files.dtypes)["doc_ids"].removeprefix("array<")[:-1]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths, block_words, checks = (batch.column(c)[i].values.to_numpy() for c in ("lengths", "block_words", "block_checks"))
                places = decode_ids(int(lengths.sum()), block_words, checks, batch.column("words")[i].as_py())
                ids = batch.column("ranked_ids")[i].values.to_numpy().take(places)
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                n = len(lengths)
                places = [pa.array(ends - lengths, pa.int64()), pa.array(np.full(n, batch.column("segment")[i].as_py()), pa.int64())]
                if checksums:
                    found = [crc32(raw[a:b]) for a, b in zip((ends - lengths) * 4, ends * 4)]
                    held = [pa.array(lengths, pa.int64()), pa.array(found, pa.int64())]
                else:
                    offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int64))
                    held = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, offsets, pa.py_buffer(raw)]).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, *places, *held], names=columns)

    columns = ["doc_id", "start", "segment", *(["n_tokens", "ids_crc32"] if checksums else ["ids"])]
    held = "n_tokens bigint, ids_crc32 bigint" if checksums else "ids binary"
    return files.mapInArrow(decoded, f"doc_id {doc_id}, start bigint, segment bigint, {held}")


def segment_starts(files: DataFrame) -> DataFrame:
    """Number of ids before each segment: sums per file first, so that no window holds all segments."""
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = files.select("segment", F.shiftright("segment", 33).alias("file"), total.alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    by_file = sizes.groupBy("file").agg(F.sum("n").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(by_file, "file")
        .select("segment", (F.col("before") + F.col("inside")).alias("segment_start"))
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, number and checksum of the ids of each row of ``documents``, read back from the files.

    ``tokenizer_file`` is by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file)
    read = read_token_files(spark, path, checksums=True)
    return read.join(segment_starts(spark.read.parquet(path)), "segment").select(
        "doc_id", (F.col("start") + F.col("segment_start")).alias("start"), "n_tokens", "ids_crc32"
    )
