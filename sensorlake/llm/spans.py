"""Tables of spans found in texts, and their digest columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import row_slices
from sensorlake.session import ship_package

#: kind, first and one-past-last code point, the matched text, a score from 0
#: to 1, and whether the span belongs to the fixed base kinds.
SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value", pa.string()),
        ("score", pa.float64()),
        ("base", pa.bool_()),
    ]
)
SPAN_SQL = "array<struct<kind: string, start: bigint, end: bigint, value: string, score: double, base: boolean>>"


def find_spans(docs: DataFrame, finder: Callable[[str], list[tuple]]) -> DataFrame:
    """doc_id and ``spans`` of each row of ``docs``: what ``finder`` finds in its whole text (null: nothing)."""
    ship_package(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in SPAN]
        for batch in batches:
            for part in row_slices(batch):
                spans = [[dict(zip(names, s, strict=True)) for s in finder(t)] if t else [] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"]
                )

    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPAN_SQL}")


def count_kind(kind: str) -> Column:
    """Number of base spans of ``kind``."""
    return F.size(F.filter("spans", lambda s: (s.kind == kind) & s.base)).cast("long")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def base_digest() -> Column:
    """SHA-256 of the joined base spans."""
    return F.sha2(joined_spans(F.filter("spans", lambda s: s.base)), 256)
