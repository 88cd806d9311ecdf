"""Set phrases of a corpus, mined length by length from sorted occurrence relations.

A relation lists where groups of k words occur, text by text and in order of
position.  Joining it with itself at adjacent positions of one piece of text
gives the groups of k + 1 words.  They are counted, and only occurrences of
frequent ones are kept for the next length.  Relations are Parquet tables in
the shared checkpoint folder: one row for each text, with the groups in an
array and a mark on each that directly follows the one before.  Rows that short
keep every batch of them small, however large the files grow.

A group is named by the 64-bit hashes of its first and its last k - 1 words.
Two groups of one language can share a name by chance; among 100 million
frequent groups that happens once in some thousand corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import LOWER, Runs, find_runs, mix64, row_slices, text_bytes
from sensorlake.session import cut_lineage, ship_package

MIN_COUNT = 30
LONGEST = 4
#: A phrase is left out if a longer one that holds it is at least this frequent, in percent of it.
COVERED_PERCENT = 80
TOP_PHRASES = 2000
UNKNOWN = "und"

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?\n\x0b\x0c\r"]] = True
SEPARATOR = PIECE_END.copy()
SEPARATOR[[9, 32]] = True

#: Groups of words that are counted at once before the counts are shuffled.
COUNTED_GROUPS = 500_000
#: Frequent groups are marked in a table of this many bits (8 MB).  Groups that
#: share a bit with a frequent one are counted in vain, never lost.
BITS = 1 << 26

RELATION = "follows array<boolean>, name array<bigint>"


def pair_names(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Names of groups from the names of their first and their last words."""
    return mix64(mix64(first.view(np.uint64)) + last.view(np.uint64)).view(np.int64)


def word_occurrences(part: pa.RecordBatch) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their names, whether each follows the one before in the same piece, and their rows."""
    data, offsets = text_bytes(part.column("text"))
    words = find_runs(LOWER[data], offsets, SEPARATOR)
    rows = np.repeat(np.arange(len(part)), np.diff(words.first))
    langs = part.column("lang").dictionary_encode()
    seeds = np.array([xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
    names = mix64(words.hashes() ^ seeds[langs.indices.to_numpy()][rows]).view(np.int64)
    piece = np.cumsum(PIECE_END[words.data], dtype=np.int32)[words.starts] if len(rows) else rows
    follows = np.zeros(len(rows), bool)
    follows[1:] = (np.diff(rows) == 0) & (np.diff(piece) == 0)
    return words, names, follows, rows


def _strings(words: Runs, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    sizes = words.ends[chosen] - words.starts[chosen]
    ends = np.cumsum(sizes)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    data = words.data[inner + np.repeat(words.starts[chosen], sizes)]
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, name, n) of every word; the row without a word has the total of the language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                words, names, _, rows = word_occurrences(part)
                found, chosen, n = np.unique(names, return_index=True, return_counts=True)
                langs = part.column("lang")
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(rows[chosen])), _strings(words, chosen), pa.array(found), pa.array(n)],
                    names=["lang", "word", "name", "n"],
                )
                totals = pa.array(np.diff(words.first).astype(np.int64))
                nothing = [pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.int64())]
                yield pa.RecordBatch.from_arrays([langs, *nothing, totals], names=["lang", "word", "name", "n"])

    counts = docs.mapInArrow(counted, "lang string, word string, name bigint, n bigint")
    return counts.groupBy("lang", "word", "name").agg(F.sum("n").alias("n"))


def mark_frequent(groups: DataFrame) -> np.ndarray:
    """A bit table with the ``name`` of every group set; its size does not depend on their number."""
    cell = F.col("name").bitwiseAND(F.lit(BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("name").bitwiseAND(F.lit(63)).cast("int"))
    cells = groups.groupBy(F.shiftright(cell, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def _keep(names: np.ndarray, follows: np.ndarray, ends: np.ndarray, marked: np.ndarray) -> pa.RecordBatch:
    """The marked occurrences of texts that end at ``ends``; one follows another only if none between them was dropped."""
    cells = names.view(np.uint64) & np.uint64(64 * len(marked) - 1)
    at = np.flatnonzero(marked[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1))
    follows = follows[at]
    follows[1:] &= np.diff(at) == 1
    follows[:1] = False
    offsets = np.unique(np.append(0, np.searchsorted(at, ends))).astype(np.int32)  # texts without any are left out
    columns = [pa.ListArray.from_arrays(offsets, pa.array(follows)), pa.ListArray.from_arrays(offsets, pa.array(names[at]))]
    return pa.RecordBatch.from_arrays(columns, names=["follows", "name"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names, marks and the end of each text for some texts of a relation at once."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("name")).to_numpy()
        parts = np.cumsum(sizes, dtype=np.int64) // COUNTED_GROUPS
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(parts)) + 1):
            if len(part):
                follows, names = (batch.column(c).slice(part[0], len(part)).flatten() for c in ("follows", "name"))
                yield names.to_numpy(), follows.to_numpy(zero_copy_only=False), np.cumsum(sizes[part], dtype=np.int64)


def _adjacent(names: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The relation joined with itself at the next position: first group, last group, and which pairs follow another."""
    at = np.flatnonzero(follows)
    return names[at - 1], names[at], np.diff(at, prepend=-1) == 1


def frequent_words_relation(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of frequent words."""
    marked = docs.sparkSession.sparkContext.broadcast(mark_frequent(frequent))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                words, names, follows, _ = word_occurrences(part)
                yield _keep(names, follows, words.first[1:], marked.value)

    return cut_lineage(docs.mapInArrow(kept, RELATION))


def longer_relation(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of the frequent groups that are one word longer than those of ``relation``."""
    marked = relation.sparkSession.sparkContext.broadcast(mark_frequent(frequent))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, follows, ends in _occurrences(batches):
            first, last, next_to = _adjacent(names, follows)
            yield _keep(pair_names(first, last), next_to, np.cumsum(follows)[ends - 1], marked.value)

    return cut_lineage(relation.mapInArrow(kept, RELATION))


def count_longer(relation: DataFrame, min_count: int) -> DataFrame:
    """(first, last, a, name) of the frequent groups that are one word longer than those of ``relation``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counts() -> pa.RecordBatch:
            first, last = (np.concatenate([w[i] for w in waiting]) for i in (0, 1))
            _, chosen, n = np.unique(pair_names(first, last), return_index=True, return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(first[chosen]), pa.array(last[chosen]), pa.array(n)], names=["first", "last", "n"])

        for names, follows, _ in _occurrences(batches):
            waiting.append(_adjacent(names, follows)[:2])
            if sum(len(w[0]) for w in waiting) >= COUNTED_GROUPS:
                yield counts()
        if waiting:
            yield counts()

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pair_names(*(batch.column(c).to_numpy() for c in ("first", "last")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names)], names=["first", "last", "a", "name"])

    counts = relation.mapInArrow(counted, "first bigint, last bigint, n bigint").groupBy("first", "last")
    frequent = counts.agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    return frequent.mapInArrow(named, "first bigint, last bigint, a bigint, name bigint")


def spell_out(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add text and the counts of both parts of every cut to ``groups``, from the groups one word shorter."""
    first = shorter.select(
        F.col("name").alias("first"), "lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("a")).alias("lefts")
    )
    last = shorter.select(F.col("name").alias("last"), "last_word", F.concat(F.array("a"), "rights").alias("rights"))
    return (
        groups.join(first, "first")
        .join(last, "last")
        .select("name", "first", "last", "lang", F.concat_ws(" ", "head", "last_word").alias("phrase"), "last_word", "a", "lefts", "rights")
    )


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """Phrases of 2 to ``longest`` words with lang, phrase, a, l, r, n and score, for each language.

    ``a`` counts the phrase, ``n`` all words of its language.  Of all cuts in
    two, the one with the lowest ``score`` = 2,000,000 a / (l + r) counts, where
    l and r count the parts; 1,000,000 means that the parts never occur apart.
    Phrases that a longer one covers are left out.

    Texts and langs may be null (empty, ``und``), and any other columns present
    are ignored.  Repeated rows count each time, texts of any length count
    whole, and an empty table gives no phrases.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counts = cut_lineage(count_words(docs).where((F.col("n") >= min_count) | F.col("word").isNull()))
    words = counts.where("word is not null")
    nothing = F.array().cast("array<bigint>")
    shorter = words.selectExpr("name", "lang", "word as phrase", "word as last_word", "n as a").withColumns(
        {"lefts": nothing, "rights": nothing}
    )
    relation = frequent_words_relation(docs, words)
    found = []
    for size in range(2, longest + 1):
        shorter = cut_lineage(spell_out(count_longer(relation, min_count), shorter))
        found.append(shorter)
        if size < longest:
            relation = longer_relation(relation, shorter)

    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    # what covers a phrase with two more words does so with one more, too
    around = candidates.select(F.explode(F.array("first", "last")).alias("name"), "a").groupBy("name").agg(F.max("a").alias("longer"))
    exact = "decimal(38,0)"
    covered = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * covered_percent
    open_ones = candidates.join(around, "name", "left").where(~F.coalesce(covered, F.lit(False)))
    cuts = F.expr(
        f"""array_min(transform(arrays_zip(lefts, rights), (c, i) -> struct(
            cast(a as {exact}) * 2000000 div (cast(c.lefts as {exact}) + c.rights) as score, i as cut, c.lefts as l, c.rights as r)))"""
    )
    totals = counts.where("word is null").select("lang", F.col("n").alias("n"))
    return open_ones.withColumn("weakest", cuts).join(totals, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def top_phrases(phrases: DataFrame, count: int = TOP_PHRASES) -> DataFrame:
    """The ``count`` best phrases of each language with their rank; equal scores by frequency, then by text."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest set phrases of each language of ``documents``."""
    return top_phrases(mine_phrases(read_table(spark, folder, "documents")))
