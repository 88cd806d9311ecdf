"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector by rotating the first two vectors by their place and
multiplying all three; a text is the sum of its bound triples, a language the
sum of its texts.  A text gets the language whose profile has the highest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import mix64, row_slices
from sensorlake.session import ship_package

DIMENSIONS = 1024
#: Of every ``FOLDS`` documents, those with this remainder are never learned from.
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
#: Triples bound at once.
BLOCK = 4096


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The fixed vector of each code point, as rows of +1 and -1; 0 stands for a gap between words."""
    steps = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seeds = mix64(letters.astype(np.uint64) + np.uint64(0xABCD))[:, None]
    bits = np.unpackbits(mix64(seeds + steps).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


class LetterTriples:
    """The letter triples of several texts: which text, which triple, how often."""

    def __init__(self, texts: list[str | None]) -> None:
        lowered = [(t or "").lower() for t in texts]
        points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
        used = np.unique(points)
        letters = np.array([p for p in used if chr(p).isalpha()], np.uint32)
        # gaps and everything that is no letter become one gap symbol
        number = np.zeros(int(used[-1]) + 1, np.int64)
        number[letters] = np.arange(1, len(letters) + 1)
        symbols = number[points]
        kept = np.flatnonzero((symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0))
        symbols = symbols[kept]
        row = np.append(row, len(texts) - 1 if texts else 0)[kept]
        self.rows, self.size = len(texts), len(letters) + 1
        self.letters = np.concatenate([[0], letters]).astype(np.uint32)
        middle = np.flatnonzero(symbols[1:-1]) + 1
        triple = (symbols[middle - 1] * self.size + symbols[middle]) * self.size + symbols[middle + 1]
        # numbered first, so that texts with very many different letters leave room for the row
        self.distinct, number = np.unique(triple, return_inverse=True)
        keyed, count = np.unique(row[middle] * max(len(self.distinct), 1) + number, return_counts=True)
        self.row, self.triple = np.divmod(keyed, max(len(self.distinct), 1))
        self.count = count.astype(np.float64)
        #: Length of each text's vector, as random vectors are all but orthogonal.
        self.length = np.sqrt(np.bincount(self.row, self.count**2, minlength=self.rows) * DIMENSIONS)

    def bound(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Vectors of the distinct triples, in blocks."""
        vectors = letter_vectors(self.letters)
        first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        for start in range(0, len(self.distinct), BLOCK):
            part = self.distinct[start : start + BLOCK]
            a, b, c = part // self.size**2, part // self.size % self.size, part % self.size
            yield slice(start, start + len(part)), (first[a] * second[b] * vectors[c]).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is kept for checking; a null id does not."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS == HELD_OUT, F.lit(False))


def learn_profiles(texts: DataFrame) -> pd.DataFrame:
    """Unit vector of each language, learned from all rows (lang, text) of ``texts``.

    Every text weighs the same.  Each task adds up its texts, so that only one
    vector per task and language is moved.  The number of languages bounds
    what is returned.
    """
    ship_package(texts.sparkSession)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in row_slices(batch):
                found = LetterTriples(part.column("text").to_pylist())
                names, lang = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
                weight = found.count / np.maximum(found.length[found.row], 1e-9)
                n = len(found.distinct)
                table = np.bincount(lang[found.row] * n + found.triple, weight, minlength=len(names) * n).reshape(-1, n) if n else np.zeros((len(names), 0))
                for name in names:
                    sums.setdefault(name, np.zeros(DIMENSIONS))
                for block, vectors in found.bound():
                    for name, own in zip(names, table[:, block].astype(np.float32) @ vectors, strict=True):
                        sums[name] += own
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                names=["lang", "profile"],
            )

    parts = texts.select("lang", "text").mapInArrow(bundled, "lang string, profile array<double>")
    summed = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    table = summed.toPandas().pivot(index="lang", columns="pos", values="value").sort_index()
    lengths = np.sqrt((table**2).sum(axis=1))
    return table[lengths > 0].div(lengths[lengths > 0], axis=0)


def identify(docs: DataFrame, profiles: pd.DataFrame) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (cosine, at least 0) of each row of ``docs``.

    Texts without a letter, and all texts if nothing was learned, are ``und``
    with score 0.  Equal cosines go to the first language by name.  Texts of
    any length count whole, and repeated rows each get their row.
    """
    ship_package(docs.sparkSession)
    names, matrix = list(profiles.index), profiles.to_numpy(np.float32).reshape(len(profiles), DIMENSIONS)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                found = LetterTriples(part.column("text").to_pylist())
                near = np.zeros((len(found.distinct), len(names)))
                for block, vectors in found.bound():
                    near[block] = vectors @ matrix.T
                cosines = np.zeros((found.rows, max(len(names), 1)))
                for k in range(len(names)):
                    cosines[:, k] = np.bincount(found.row, found.count * near[found.triple, k], minlength=found.rows)
                cosines /= np.maximum(found.length, 1e-9)[:, None]
                known = (found.length > 0) & bool(names)
                best = cosines.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                        pa.array(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0)),
                    ],
                    names=["doc_id", "lang_pred", "score"],
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInArrow(named, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each row of ``documents``, learned from the labelled rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()))
    return identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
