"""Near-duplicate documents by one 64-bit fingerprint each, compared around anchor points.

A bit of a fingerprint is set if more than half of the text's three-word
shingles have it set in their hash, so similar texts differ in few bits.
Documents link if their fingerprints differ in at most three bits.

Pairs are found through a covering code.  Of two fingerprints that link, one
32-bit half differs in at most one bit.  The code words on a half, the anchors,
are placed so that every half is at most one bit away from one of them: its
home.  A half is copied to every anchor within the covering radius plus that
one bit, so it meets all halves that are one bit away at their home.

Equal fingerprints are compared once.  A dense group of different ones does not
grow into all its pairs either: at each anchor the most frequent fingerprint is
compared with the others first, and what that joins is not compared again.

All tables here grow with the documents, so they are merged at every size and
none is gathered in the driver to be sent to all executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.documents import read_table
from sensorlake.llm.near_duplicates import connected_components
from sensorlake.llm.words import LOWER, find_runs, row_slices, text_bytes
from sensorlake.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Differing bits of linked fingerprints; one half then differs in at most one.
MAX_BITS = 3
#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 200_000


def text_fingerprint(words: list[bytes]) -> int:
    """Bits that over half of the shingle hashes have set; fewer than three words are one shingle, none give zero."""
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    shingles = zip(*(words[k:] for k in range(size)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits) of each row of ``docs``; A-Z counts as a-z."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                runs = find_runs(LOWER[data], offsets)
                raw = runs.data.tobytes()
                words = [raw[a:b] for a, b in zip(runs.starts.tolist(), runs.ends.tolist())]
                bits = [text_fingerprint(words[a:b]) for a, b in zip(runs.first[:-1], runs.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(marked, f"doc_id {dict(docs.dtypes)['doc_id']}, bits bigint")


#: The code on a half: bit positions 1 to 31 hold a perfect single-error code
#: (the positions of all set bits cancel out under XOR), bit 32 is free.
FREE_BIT = 1 << 31
PARITY_MASKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]


def with_anchors(fingerprints: DataFrame) -> DataFrame:
    """Add, for each half of ``bits``, a row per anchor that it is copied to: half, anchor, home.

    ``home`` marks the anchor that the half is nearest to.
    """
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("bits", 32).alias("word")),
    )
    # the position whose flip leads to a code word, or 0 at a code word
    error = sum((F.bit_count(F.col("word").bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(PARITY_MASKS))

    def flipped(word: Column, position: Column) -> Column:
        return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), (position - 1).cast("int")))

    word, at = F.col("word"), F.col("error")
    home = F.when(at == 0, word).otherwise(flipped(word, F.greatest(at, F.lit(1))))
    others = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: (at != 0) & (i != at) & (i < i.bitwiseXOR(at)))
    two_away = F.transform(others, lambda i: flipped(flipped(word, i), i.bitwiseXOR(at)))
    anchors = F.concat(F.array(home, home.bitwiseXOR(F.lit(FREE_BIT))), two_away)
    return (
        fingerprints.withColumn("part", F.explode(halves))
        .select(*fingerprints.columns, "part.half", "part.word")
        .withColumn("error", error.cast("int"))
        .select(*fingerprints.columns, "half", F.posexplode(anchors).alias("place", "anchor"))
        .select(*fingerprints.columns, "half", "anchor", (F.col("place") == 0).alias("home"))
    )


def _close(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= MAX_BITS


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, component) of the distinct fingerprints (bits, n) that link with others; n is their number of documents."""
    key = ["half", "anchor"]
    placed = with_anchors(fingerprints)
    met = placed.groupBy(*key).agg(F.count("*").alias("members"), F.max("home").alias("has_home"))
    placed = cut_lineage(placed.join(met.where("members > 1 and has_home").select(*key).hint("merge"), key))

    first = placed.where("home").groupBy(*key).agg(F.max(F.struct("n", "bits"))["bits"].alias("first"))
    stars = placed.join(first.hint("merge"), key).where(_close("first", "bits") & (F.col("first") != F.col("bits")))
    stars = cut_lineage(stars.select(F.col("first").alias("a"), F.col("bits").alias("b")).distinct())
    joined = connected_components(stars)

    rows = placed.join(joined.hint("merge"), placed["bits"] == joined["node"], "left").select(
        *key, "bits", "home", F.coalesce("component", "bits").alias("component")
    )
    sizes = rows.groupBy(*key, "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(*key).agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    rows = cut_lineage(rows.join(largest.where("parts > 1").hint("merge"), key).withColumn("in_main", F.col("component") == F.col("main")))

    def across(homes: DataFrame, guests: DataFrame) -> DataFrame:
        apart = (F.col("x.component") != F.col("y.component")) & _close("x.bits", "y.bits")
        pairs = homes.where("home").alias("x").join(guests.alias("y").hint("merge"), key).where(apart)
        return pairs.select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b"))

    # two members of an anchor's largest component never need to be compared
    pairs = across(rows.where("not in_main"), rows).union(across(rows.where("in_main"), rows.where("not in_main")))
    return connected_components(stars.union(pairs))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, bits and component_id.

    ``component_id`` is the smallest doc_id that links lead to.  Whole texts of
    any length count.  Null and empty texts have the fingerprint zero and link
    like others.  Repeated rows are kept; a null doc_id names its group only if
    no other row does.  Other columns are left out.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    marked = cut_lineage(add_fingerprints(docs))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.count("*").alias("n"), F.min("doc_id").alias("lead")))
    labels = link_fingerprints(distinct.select("bits", "n")).withColumnRenamed("node", "bits")
    named = distinct.join(labels.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    leads = named.groupBy("component").agg(F.min("lead").alias("component_id"))
    groups = named.join(leads.hint("merge"), "component").select("bits", "component_id")
    return marked.join(groups.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of each row of ``documents``."""
    groups = fingerprint_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
