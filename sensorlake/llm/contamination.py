"""Benchmark items that leaked into documents, also with changed numbers and names.

Texts are read as templates: numbers, names and units become typed
placeholders.  Windows of five template words are looked up among those of the
benchmark.  An item is found in a document if most of its windows are there
and the values behind the placeholders were exchanged consistently, so that a
question asked again with other numbers is caught and an unrelated text of
the same shape is not.  A copy of an item's own words is found in any case, also
if the item is shorter than a window or holds little but numbers and names.

The benchmark is the query set: it is sent to the tasks in blocks of bounded
size, and every document is held against each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import LOWER, Runs, find_runs, mix64, numbered_hashes, row_slices, text_bytes, windows
from sensorlake.session import ship_package

WINDOW_WORDS = 5
MIN_SIMILARITY = 0.8
#: Share of an item's placeholders that must agree with one exchange of values.
MIN_CONSISTENT = 0.8
#: Ordinary words that a window needs; placeholders alone say nothing.
MIN_PLAIN_WORDS = 2
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 8_000_000
#: Pairs of equal windows that are listed at once.
PAIRS = 2_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces "
    "ml l liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degree degrees watt watts volt volts"
).split()

#: Base of the hashes of word sequences, and its inverse for 64-bit integers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

PLAIN, NUMBER, NAME, UNIT = range(4)
#: What stands for each kind of placeholder in a template.
PLACEHOLDER = numbered_hashes(4, 4242)

NOT_IN_WORD = np.ones(256, dtype=bool)
NOT_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.sort(find_runs(data, offsets, NOT_IN_WORD).hashes())


UNIT_HASHES = _hashes_of(UNITS)


@dataclass
class Written:
    """The words of several texts as they are written, with a hash of any sequence of them at hand."""

    #: Row of each word, and the number of words from it to the end of its row.
    row: np.ndarray
    left: np.ndarray
    sums: np.ndarray
    scale: np.ndarray

    @classmethod
    def read(cls, words: Runs) -> Written:
        hashes, per_row = words.hashes(), np.diff(words.first)
        powers = np.full((2, len(hashes)), [[BASE], [INVERSE]], np.uint64)
        powers[:, :1] = 1
        powers = np.multiply.accumulate(powers, axis=1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[0], dtype=np.uint64)])
        left = np.repeat(words.first[1:], per_row) - np.arange(len(hashes))
        return cls(np.repeat(np.arange(len(per_row)), per_row), left, sums, powers[1])

    def sequences(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the ``size`` words from each word ``at`` on."""
        return (self.sums[at + size] - self.sums[at]) * self.scale[at]


@dataclass
class Templates:
    """Template words of several texts: kind, value and the windows over them."""

    written: Written
    kind: np.ndarray
    value: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    #: First word of each window, and the row that it lies in.
    at: np.ndarray
    row: np.ndarray


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _matches(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places (in ``values``, in the sorted ``table``) that hold the same value."""
    low = np.searchsorted(table, values, side="left")
    many = np.searchsorted(table, values, side="right") - low
    hit = np.flatnonzero(many)
    many = many[hit]
    inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return np.repeat(hit, many), np.repeat(low[hit], many) + inner


def templates(texts: pa.Array) -> Templates:
    """Read texts as templates; a text shorter than a window is one window as a whole."""
    data, offsets = text_bytes(texts)
    words = find_runs(data, offsets, NOT_IN_WORD)
    n = len(words.starts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    follows = np.zeros(n, bool)
    follows[1:] = row[1:] == row[:-1]
    head = data[words.starts]
    gap = np.zeros(n, np.int64)
    gap[1:] = words.starts[1:] - words.ends[:-1]
    before = np.where(follows, data[np.maximum(words.starts - 1, 0)], 0)
    number = (head >= 48) & (head <= 57)
    # a capital inside a sentence: only a blank stands between it and the word before
    capital = (head >= 65) & (head <= 90) & follows & (gap == 1) & (before == 32)
    joined = np.zeros(n, bool)
    joined[1:] = (number[1:] & number[:-1] & (gap[1:] == 1) & ((before[1:] == 44) | (before[1:] == 46)) & follows[1:]) | (
        capital[1:] & capital[:-1]
    )
    heads = np.flatnonzero(~joined)
    ends = words.ends[np.append(heads[1:], n) - 1] if n else words.ends
    row = row[heads]
    merged = Runs(LOWER[data], words.starts[heads], ends, np.searchsorted(row, np.arange(len(texts) + 1)))
    value = merged.hashes()
    kind = np.where(number[heads], NUMBER, np.where(capital[heads], NAME, np.where(_member(value, UNIT_HASHES), UNIT, PLAIN)))
    shape = np.where(kind == PLAIN, value, PLACEHOLDER[kind])
    found, at = windows(shape, merged.first, WINDOW_WORDS, short=True)
    per_row = np.diff(at)
    rows = np.repeat(np.arange(len(texts)), per_row)
    start = np.arange(len(found)) - np.repeat(at[:-1], per_row) + merged.first[rows]
    plain = np.concatenate([[0], np.cumsum(kind == PLAIN)])
    telling = plain[np.minimum(start + WINDOW_WORDS, merged.first[rows + 1])] - plain[start] >= MIN_PLAIN_WORDS
    written = Written.read(Runs(merged.data, words.starts, words.ends, words.first))
    return Templates(written, kind, value, merged.first, found[telling], start[telling], rows[telling])


@dataclass
class Items:
    """A block of benchmark items, with their windows at hand."""

    ids: list
    template: Templates
    #: Distinct windows of each item, item by item, and the place of each item's first one.
    windows: np.ndarray
    first: np.ndarray
    #: The windows of which an item's finds hold at least one, sorted, and the item of each.
    rare: np.ndarray
    rare_item: np.ndarray
    #: Items by the hash of all their words, with these hashes sorted.
    by_words: np.ndarray
    all_words: np.ndarray
    #: For each size of a beginning: sorted hashes of the items' first words, and the lengths of these items.
    beginnings: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, ids: list, texts: list[str | None]) -> Items:
        t = templates(pa.array(texts, pa.string()))
        # each item's distinct windows, those that the fewest items hold first
        item, held = t.row, t.windows
        order = np.lexsort((held, item))
        once = order[(np.diff(item[order], prepend=-1) != 0) | (np.diff(held[order], prepend=np.uint64(0)) != 0)]
        item, held = item[once], held[once]
        _, which, often = np.unique(held, return_inverse=True, return_counts=True)
        order = np.lexsort((held, often[which], item))
        item, held = item[order], held[order]
        begins = np.searchsorted(item, np.arange(len(ids) + 1))
        # a find may lack a fifth of the windows, so it has one of the rarest fifth and one more
        sizes = np.diff(begins)
        spare = sizes - np.ceil(sizes * MIN_SIMILARITY - 1e-9).astype(np.int64)
        rare = np.flatnonzero(np.arange(len(item)) - begins[item] <= spare[item])
        rare = rare[np.argsort(held[rare], kind="stable")]
        starts = np.flatnonzero(np.diff(t.written.row, prepend=-1))
        length = t.written.left[starts]
        all_words = t.written.sequences(starts, length)
        by_words = np.argsort(all_words, kind="stable")
        beginnings = {}
        for size in range(1, WINDOW_WORDS + 1):
            these = np.minimum(length, WINDOW_WORDS) == size
            if these.any():
                pairs = np.stack([t.written.sequences(starts[these], size), length[these].astype(np.uint64)])
                first, lengths = np.unique(pairs, axis=1)
                beginnings[size] = first, lengths.astype(np.int64)
        items = t.written.row[starts][by_words]
        return cls(ids, t, held, begins, held[rare], item[rare], items, all_words[by_words], beginnings)


def _slots(items: Items, docs: Templates, own: np.ndarray, other: np.ndarray) -> tuple[int, int, float]:
    """Placeholders that one item and one document share, how many have another value, and the consistent share."""
    steps = np.arange(WINDOW_WORDS)
    # each window of the item is read where the document follows the item most closely
    shift = docs.at[other] - items.template.at[own]
    shifts, which, often = np.unique(shift, return_inverse=True, return_counts=True)
    best = np.lexsort((-often[which], own))
    own, other = own[best], other[best]
    lead = np.concatenate([[True], own[1:] != own[:-1]])
    a = (items.template.at[own[lead]][:, None] + steps).reshape(-1)
    b = (docs.at[other[lead]][:, None] + steps).reshape(-1)
    inside = (a < len(items.template.kind)) & (b < len(docs.kind))
    a, once = np.unique(a[inside], return_index=True)
    b = b[inside][once]
    slot = (items.template.kind[a] != PLAIN) & (items.template.kind[a] == docs.kind[b])
    before, after = items.template.value[a[slot]], docs.value[b[slot]]
    if not len(before):
        return 0, 0, 1.0
    agreed = 0
    for value in np.unique(before):
        agreed += int(np.unique(after[before == value], return_counts=True)[1].max())
    return len(before), int((before != after).sum()), agreed / len(before)


def _copies(docs: Written, items: Items) -> list[tuple[int, int]]:
    """(row, item) for every item whose words all stand in a text, in their order and without others between them."""
    pairs = [np.zeros(0, np.int64)]
    for size, (first, lengths) in items.beginnings.items():
        at = np.flatnonzero(docs.left >= size)
        begun, which = _matches(docs.sequences(at, size), first)
        at, length = at[begun], lengths[which]
        fits = docs.left[at] >= length
        at, length = at[fits], length[fits]
        whole, which = _matches(docs.sequences(at, length), items.all_words)
        pairs.append(np.unique(docs.row[at[whole]] * len(items.ids) + items.by_words[which]))
    return [divmod(pair, len(items.ids)) for pair in np.unique(np.concatenate(pairs)).tolist()]


def _similar(docs: Templates, items: Items) -> Iterator[tuple[int, int, float]]:
    """(row, item, similarity) where a text has enough of an item's windows.

    Each window counts once for a text, however often it stands there, and an
    item is looked at only if one of its rare windows is in the text: a line
    that many items share leads to none of them.
    """
    own = np.unique(_in_row(docs.windows, docs.row))
    hit = np.flatnonzero(_member(docs.windows, items.rare))
    _, once = np.unique(_in_row(docs.windows[hit], docs.row[hit]), return_index=True)
    hit = hit[once]
    many = np.searchsorted(items.rare, docs.windows[hit], side="right") - np.searchsorted(items.rare, docs.windows[hit])
    for part in _bounded(hit, many):
        found, which = _matches(docs.windows[part], items.rare)
        pairs = np.unique(docs.row[part[found]] * len(items.ids) + items.rare_item[which])
        for some in _bounded(pairs, np.diff(items.first)[pairs % len(items.ids)]):
            row, item = some // len(items.ids), some % len(items.ids)
            size = items.first[item + 1] - items.first[item]
            ends = np.cumsum(size)
            inner = np.arange(ends[-1]) - np.repeat(ends - size - items.first[item], size)
            there = _member(_in_row(items.windows[inner], np.repeat(row, size)), own)
            share = np.add.reduceat(there.astype(np.int64), ends - size) / size
            enough = share >= MIN_SIMILARITY
            yield from zip(row[enough].tolist(), item[enough].tolist(), share[enough].tolist(), strict=True)


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal ``hashes`` in the same row."""
    return mix64(hashes + mix64(row.astype(np.uint64) + np.uint64(1)))


def _bounded(values: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """``values`` in parts whose ``sizes`` add up to at most ``PAIRS``, or one value."""
    total = np.cumsum(sizes)
    at = 0
    while at < len(values):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, side="right")))
        yield values[at:stop]
        at = stop


def find_items(texts: pa.Array, items: Items) -> list[tuple[int, int, float, int, int]]:
    """(row, item, similarity, slots, changed slots) for every item found in a text."""
    docs = templates(texts)
    found = []
    for row, item, similarity in sorted(set(_similar(docs, items))):
        low, high = np.searchsorted(docs.row, [row, row + 1])
        start, stop = np.searchsorted(items.template.row, [item, item + 1])
        order = low + np.argsort(docs.windows[low:high], kind="stable")
        own, other = _matches(items.template.windows[start:stop], docs.windows[order])
        slots, changed, consistent = _slots(items, docs, start + own, order[other])
        if consistent >= MIN_CONSISTENT:
            found.append((row, item, similarity, slots, changed))
    known = {(row, item) for row, item, *_ in found}
    first = items.template.first
    for row, item in _copies(docs.written, items):
        if (row, item) not in known:
            slots = np.count_nonzero(items.template.kind[first[item] : first[item + 1]] != PLAIN)
            found.append((row, item, 1.0, int(slots), 0))
    return found


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (item_id, text) in blocks of about ``BLOCK_BYTES``; null texts hold nothing."""
    written = benchmark.where("text is not null").select("item_id", "text")
    total = written.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for k in range(blocks):
        rows = written.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).sort("item_id", "text").collect()
        if rows:
            yield Items.read([r.item_id for r in rows], [r.text for r in rows])


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` and benchmark item found in it.

    ``similarity`` is the share of the item's windows that the text has,
    ``changed_slots`` of the ``slots`` placeholders have other values than in
    the item.  An item of fewer than five words, or without two ordinary words
    in a row of five, is found inside a text by its own words only.  Texts and
    items without words match nothing.  Repeated rows are reported alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = dict(docs.dtypes)
    schema = f"doc_id {kinds['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, similarity double, slots bigint, changed_slots bigint"
    id_type = pa.int64() if dict(benchmark.dtypes)["item_id"] == "bigint" else None
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        items = spark.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_slices(batch):
                    if pairs := find_items(part.column("text"), items.value):
                        rows, which, similarity, slots, changed = zip(*pairs, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                part.column("doc_id").take(pa.array(rows)),
                                pa.array([items.value.ids[i] for i in which], id_type),
                                pa.array(similarity, pa.float64()),
                                pa.array(slots, pa.int64()),
                                pa.array(changed, pa.int64()),
                            ],
                            names=["doc_id", "item_id", "similarity", "slots", "changed_slots"],
                        )

        found = found.union(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return found


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items found in each row of ``documents``."""
    return contaminated_pairs(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with their columns unchanged."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.schema
    for block in item_blocks(benchmark):
        items = spark.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_slices(batch):
                    keep = np.ones(len(part), bool)
                    keep[[p[0] for p in find_items(part.column("text"), items.value)]] = False
                    yield part.filter(pa.array(keep))

        rows = rows.mapInArrow(clean, schema)
    return rows.select("row.*")
