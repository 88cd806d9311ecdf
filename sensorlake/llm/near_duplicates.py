"""Near-duplicate documents by sketches of their word shingles.

Each text becomes the set of its five-word shingles.  A fast similarity sketch
summarises the set: the elements are thrown into bins round after round until
every bin holds one, and the smallest (round, value) of each bin is kept.  Two
sets agree in a bin with the probability of their Jaccard similarity, with
less spread than independent hash functions give.  Documents that agree in
all bins of a band are candidates; candidates are confirmed on the full
shingle sets, and confirmed links are followed to connected components.

Copies never multiply.  Equal sets form one class.  Classes that share bands
form a cluster around its most central class, and each is compared with that
one first.  Classes that are still apart are compared with each other only if
they share one of the few shingles by which linked sets must meet: with the
shingles that the centre lacks ordered first, two texts that were changed in
different places share none of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import LOWER, find_runs, mix64, numbered_hashes, row_slices, text_bytes, windows
from sensorlake.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
#: Least similarity of linked texts when groups are reported, and when copies are dropped.
GROUP_PERCENT, DROP_PERCENT = 85, 80
#: Bins of a sketch, and bins of a band: 32 bands of 4 bins miss a pair once in
#: 10^10 at a similarity of 0.85, and once in 10^7 at 0.8.
BINS, BAND_BINS = 128, 4
BANDS = BINS // BAND_BINS

#: Four bits of each bin, as four planes of 128 bits.
PLANES = [f"plane{i}" for i in range(8)]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z."""
    data, offsets = text_bytes(texts)
    words = find_runs(LOWER[data], offsets)
    values, first = windows(words.hashes(), words.first, SHINGLE_WORDS, short=True)
    return [np.unique(values[first[r] : first[r + 1]]) for r in range(len(texts))]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set as a row of ``BINS`` integers; an empty set has zeros."""
    out = np.zeros((len(sets), BINS), np.uint64)
    live = np.flatnonzero([len(s) > 0 for s in sets])
    if not len(live):
        return out
    highest = np.uint64(2**64 - 1)
    cells = np.full((len(live), BINS), highest, np.uint64)
    items = np.concatenate([sets[r] for r in live])
    row = np.repeat(np.arange(len(live)), [len(sets[r]) for r in live])
    seeds = numbered_hashes(2 * BINS, 5003)
    for k in range(2 * BINS):
        thrown = mix64(items ^ seeds[k])
        # after as many rounds as bins, each round fills the bin of its number
        into = (thrown & np.uint64(BINS - 1)).astype(np.int64) if k < BINS else np.full(len(items), k - BINS)
        np.minimum.at(cells.reshape(-1), row * BINS + into, (np.uint64(k) << np.uint64(55)) | (thrown >> np.uint64(9)))
        open_rows = (cells == highest).any(axis=1)
        if not open_rows.any():
            break
        if k % 4 == 3:
            left = open_rows[row]
            items, row = items[left], row[left]
    # a row that was full before the others takes part in up to three more
    # rounds, which cannot change it: later rounds have larger numbers
    out[live] = mix64(cells)
    return out


def _planes(sketch: np.ndarray) -> np.ndarray:
    """Eight 64-bit integers per row: the lowest four bits of all bins, bit by bit."""
    bits = [np.packbits(((sketch >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(4)]
    return np.concatenate(bits, axis=1).view(np.int64)


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band, different between bands."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_BINS)
    mixed = mix64(parts * (numbered_hashes(BAND_BINS, 71) | np.uint64(1)))
    return mix64(mixed.sum(axis=2, dtype=np.uint64) ^ numbered_hashes(BANDS, 89)).view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of the whole set; equal sets have equal keys."""
    total = np.sum(mix64(shingles + np.uint64(0x51ED27)), dtype=np.uint64)
    return int(mix64(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def sketch_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the text of each row with its shingle count, set key, sketch planes and band keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                sets = shingle_sets(part.column("text"))
                sketch = sketches(sets)
                planes, bands = _planes(sketch), _bands(sketch)
                columns = [
                    *(part.column(c) for c in keep),
                    part.column("text"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    *(pa.array(planes[:, i], pa.int64()) for i in range(8)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands.reshape(-1))),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, names=[*keep, "text", "n_shingles", "node", *PLANES, "bands"]
                )

    kinds = dict(docs.dtypes)
    made = ["text string", "n_shingles bigint", "node bigint", *(f"{p} bigint" for p in PLANES), "bands array<bigint>"]
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), *made])
    return docs.select(*keep, "text").mapInArrow(sketched, schema)


def _differing_bins(left: str, right: str) -> F.Column:
    """Bins in which two sketches surely differ."""

    def half(h: int) -> F.Column:
        planes = [F.col(f"{left}.plane{2 * b + h}").bitwiseXOR(F.col(f"{right}.plane{2 * b + h}")) for b in range(4)]
        return F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), planes))

    return half(0) + half(1)


def max_differing_bins(percent: int) -> int:
    """Differing bins beyond which a pair is not read again: six standard deviations above what ``percent`` gives."""
    alike = percent / 100
    return math.ceil(BINS * (1 - alike) + 6 * math.sqrt(BINS * alike * (1 - alike)))


def _close_enough(left: str, right: str, percent: int) -> F.Column:
    """What linked classes always (sizes) or all but always (sketches) satisfy."""
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (
        _differing_bins(left, right) <= max_differing_bins(percent)
    )


def _compared(part: pa.RecordBatch, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Shingles of text_a and of text_b for each row, and whether they are linked."""
    _, one_row, which = np.unique(part.column("a").to_numpy(), return_index=True, return_inverse=True)
    own_sets = shingle_sets(part.column("text_a").take(pa.array(one_row)))
    for i, other in enumerate(shingle_sets(part.column("text_b"))):
        own = own_sets[which[i]]
        shared = len(np.intersect1d(own, other, assume_unique=True))
        yield own, other, shared * 100 >= (len(own) + len(other) - shared) * percent


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for part in row_slices(batch, "text_b"):
            linked = [link for _, _, link in _compared(part, percent)]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _meet_centre(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each class is linked with its cluster's centre, and the shingles by which it can meet others.

    In any order of the shingles that a cluster shares, two linked sets have a
    shingle in common among the first ones: all but as many as must be shared,
    plus one.  Here the shingles that the centre lacks come first.
    """
    for batch in batches:
        for part in row_slices(batch, "text_b"):
            linked, leading = [], []
            for centre, own, link in _compared(part, percent):
                known = np.isin(own, centre, assume_unique=True)
                ordered = np.concatenate([own[~known], own[known]])
                linked.append(link)
                leading.append(ordered[: len(own) - -(-len(own) * percent // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("b"), part.column("a"), pa.array(linked, pa.bool_()), pa.array(leading, pa.list_(pa.int64()))],
                names=["node", "centre", "linked", "leading"],
            )


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add one whole text of each class to pairs (a, b); the text of a much repeated ``a`` is moved once."""
    with_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates between linking each node's larger neighbours and each node's
    smaller neighbours to the smallest one, until the edges form stars.
    Minima are combined before each shuffle, so a node with very many
    neighbours is no burden.  Nodes may be as many as documents: they are
    merged at every size, since tables sent to all executors would pile up in
    the driver round after round.
    """
    current = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(larger.where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        smaller = large.join(least.hint("merge"), "u")
        current = cut_lineage(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .where("u != v")
            .distinct()
        )
        found = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def cluster_centres(members: DataFrame) -> DataFrame:
    """(node, centre) from (node, band, n): each class follows the most central class that it shares a band with.

    A class is the more central the more classes its bands hold, as the
    original of many changed copies is.
    """
    central = members.groupBy("node").agg(F.sum("n").alias("met"))
    tops = members.join(central, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("top"))
    steps = cut_lineage(members.join(tops, "band").groupBy("node").agg(F.max("top").alias("top")).select("node", F.col("top.node").alias("centre")))
    while True:
        onward = steps.select(F.col("node").alias("centre"), F.col("centre").alias("next"))
        further = cut_lineage(steps.join(onward, "centre").select("node", F.col("next").alias("centre"), (F.col("next") != F.col("centre")).alias("moved")))
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            return steps


def link_classes(sketched: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all classes that are linked with another class, at a similarity of at least ``percent``."""
    numbered = sketched.where("node is not null")
    chosen = numbered.groupBy("node").agg(F.min("row_id").alias("row_id")).select("row_id")
    buckets = numbered.join(chosen, "row_id", "left_semi").select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(buckets.join(shared, "band"))
    centres = cluster_centres(members)
    # the classes grow with the documents: a merge join at every size, which moves each text once
    wanted = numbered.select("node", "row_id").join(chosen, "row_id", "left_semi").join(centres, "node").select("row_id")
    rows = numbered.join(wanted.hint("merge"), "row_id", "left_semi")
    texts = cut_lineage(rows.select("node", "text", F.struct("n_shingles", *PLANES).alias("f")))

    met = with_texts(centres.select(F.col("centre").alias("a"), F.col("node").alias("b")), texts)
    placed = cut_lineage(
        met.mapInArrow(partial(_meet_centre, percent=percent), "node bigint, centre bigint, linked boolean, leading array<bigint>")
        .withColumn("component", F.when(F.col("linked"), F.col("centre")).otherwise(F.col("node")))
    )

    def open_rows(keyed: DataFrame, keys: list[str]) -> DataFrame:
        """Rows whose ``keys`` are shared by different components."""
        ends = keyed.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return cut_lineage(keyed.join(ends.where("low != high").select(*keys), keys, "left_semi"))

    def still_apart(rows: DataFrame, keys: list[str], more: str) -> DataFrame:
        """Pairs of classes with equal ``keys`` that may be linked but are in different components."""
        rows = rows.join(texts.select("node", "f"), "node")
        apart = F.expr(f"x.node < y.node and x.component != y.component and {more}") & _close_enough("x.f", "y.f", percent)
        return (
            rows.alias("x")
            .join(rows.alias("y"), [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys])
            .where(apart)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        )

    inside = placed.select("node", "centre", "component", F.posexplode("leading").alias("pos", "shingle"))
    inside = open_rows(inside, ["centre", "shingle"])
    in_order = F.array_sort(F.collect_list(F.struct("pos", "shingle")))
    inside = inside.join(inside.groupBy("node").agg(in_order["shingle"].alias("open")), "node")
    # a pair is met at its first shared shingle only, and only if enough shingles are left from there on in both
    must_share = f"ceil({percent} * (x.f.n_shingles + y.f.n_shingles) / {100 + percent})"
    first_shared = (
        f"x.shingle = array_intersect(x.open, y.open)[0] and x.pos <= x.f.n_shingles - {must_share}"
        f" and y.pos <= y.f.n_shingles - {must_share}"
    )
    across = open_rows(members.select("node", "band").join(placed.select("node", "centre", "component"), "node"), ["band"])
    pairs = cut_lineage(
        still_apart(inside, ["centre", "shingle"], first_shared)
        .union(still_apart(across, ["band"], "x.centre != y.centre"))
        .distinct()
    )
    stars = placed.where("linked and node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    return connected_components(stars.union(with_texts(pairs, texts).mapInArrow(partial(_confirm, percent=percent), "a bigint, b bigint")))


def near_duplicate_groups(docs: DataFrame, keep: list[str] | None = None, percent: int = GROUP_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, columns ``keep``, n_shingles, component_id, kept and ``first``.

    Texts are linked if their shingle sets have a similarity of at least
    ``percent``.  ``component_id`` is the smallest doc_id that links lead to; ``kept`` rows
    have that id themselves.  ``first`` marks one row of each group even if
    its doc_id is repeated.  Texts without words are linked with nothing.  Rows
    that repeat a doc_id are compared by their own texts; a null doc_id names
    its group only if no other row does.
    """
    ship_package(docs.sparkSession)
    sketched = cut_lineage(
        sketch_documents(docs, ["doc_id", *(keep or [])]).withColumn("row_id", F.monotonically_increasing_id())
    )
    labels = link_classes(sketched, percent)
    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    classes = sketched.where("node is not null").groupBy("node").agg(F.min(lead).alias("lead"))
    named = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    leads = named.groupBy("component").agg(F.min("lead").alias("group_lead"))
    by_node = cut_lineage(named.join(leads, "component").select("node", "group_lead"))
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("group_lead.doc_id"))
    return sketched.join(by_node, "node", "left").select(
        "doc_id",
        *(keep or []),
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        (alone | (F.col("row_id") == F.col("group_lead.row_id"))).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, with all its columns unchanged.

    The row with the smallest doc_id stays.  Texts without words belong to no
    group and stay.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return near_duplicate_groups(rows, ["row"], DROP_PERCENT).where("first").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )

