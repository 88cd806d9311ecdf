"""Cut documents into shards along a Hilbert curve through their metadata.

Source, language and size are quantised to a few bits each; the cell's index
on a three-dimensional Hilbert curve keeps documents that are alike in all of
them close together.  Shards are runs of that order with equal numbers of
rows, so a filter on any of the three columns can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sensorlake.llm.documents import read_table
from sensorlake.operators.sequence import global_position
from sensorlake.session import cut_lineage, ship_package

SHARDS = 24
#: Bits of each dimension; its values go to at most 2 ** BITS cells.
BITS = 6
#: Bytes that a stored record takes besides its text.
RECORD_BYTES = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column per dimension).

    The cell's coordinates are turned into the transposed index by undoing the
    curve's rotations from the largest cube to the smallest, then gray-coding.
    """
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    side = 1 << (bits - 1)
    while side > 1:
        low = side - 1
        for d in range(dims):
            upper = (x[:, d] & side) > 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(upper, low, swap)
            x[:, d] ^= swap
        side >>= 1
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    flips = np.zeros(len(x), np.int64)
    side = 1 << (bits - 1)
    while side > 1:
        flips = np.where((x[:, -1] & side) > 0, flips ^ (side - 1), flips)
        side >>= 1
    x ^= flips[:, None]
    index = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[:, d] >> b) & 1)
    return index


@F.pandas_udf(LongType())
def curve_position(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([a, b, c], axis=1), BITS))


def cell_starts(values: DataFrame, column: str) -> list[tuple]:
    """(smallest value, number) of each cell in use, in order: distinct values are spread evenly over all cells.

    At most 2 ** BITS values reach the driver.
    """
    distinct = cut_lineage(values.select(column).where(F.col(column).isNotNull()).distinct())
    n = distinct.count()
    if not n:
        return []
    ranked = global_position(distinct, [column], "_rank")
    cell = F.floor(F.col("_rank") * (1 << BITS) / n)
    return sorted(map(tuple, ranked.groupBy(cell.alias("_cell")).agg(F.min(column).alias("_start")).select("_start", "_cell").collect()))


def cell_of(column: Column, starts: list[tuple]) -> Column:
    """Number of the cell that a value lies in; null goes to the first."""
    if not starts:
        return F.lit(0)
    held = F.filter(F.array(*(F.lit(s) for s, _ in starts)), lambda s: s <= column)
    numbers = F.array(*(F.lit(int(n)) for _, n in starts))
    return F.coalesce(F.get(numbers, F.size(held) - 1), F.lit(0))


def place_on_curve(rows: DataFrame) -> DataFrame:
    """Add shard and slot to narrow rows with source, lang, size, text_crc32 and doc_id."""
    quarter = F.floor(F.log2(F.col("size")) * 4)  # sizes that differ by a fifth share a value
    rows = rows.withColumn("_magnitude", quarter)
    cells = [cell_of(F.col(c), cell_starts(rows, c)) for c in ("source", "lang", "_magnitude")]
    placed = global_position(
        rows.withColumn("_curve", curve_position(*(c.cast("int") for c in cells))).drop("_magnitude"),
        ["_curve", "text_crc32", "size", "doc_id"],
        "_at",
    )
    n = max(rows.count(), 1)
    shard = F.expr(f"_at * {SHARDS} div {n}")
    first = F.expr(f"(shard * {n} + {SHARDS - 1}) div {SHARDS}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first).drop("_at", "_curve")


def with_text_facts(docs: DataFrame) -> DataFrame:
    """Add ``size`` (stored bytes) and ``text_crc32``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.octet_length(text).cast("long") + RECORD_BYTES).withColumn(
        "text_crc32", F.crc32(F.encode(text, "UTF-8"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each row of ``documents``; shards differ by one row at most.

    Equal texts of one source and language lie next to each other.  Repeated
    rows are placed one after the other.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    rows = cut_lineage(with_text_facts(docs).drop("text"))
    return place_on_curve(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
    )


def shard_documents(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``shard`` and ``slot``, each shard's rows together and in order.

    Columns of ``docs`` with these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), "doc_id", "source", "lang", "text")
    rows = cut_lineage(with_text_facts(named).drop("text").withColumn("row_id", F.monotonically_increasing_id()))
    placed = place_on_curve(rows)
    return (
        placed.repartitionByRange(SHARDS, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select("row.*", F.col("shard").cast("int"), "slot")
    )
