"""Ranked search: the best documents for each query text, from term lists in order of impact.

A document's score is the sum of the impacts of the query's terms in it, where
rare terms weigh more and repeated ones saturate.  The postings of all terms
are stored in descending order of impact.  Each query reads its lists from the
top, in stretches, and keeps two bounds per document: what it has read of the
document so far, and that plus the most that the terms not yet met can add.
Once no unread document can reach the best ``k``, only documents whose upper
bound still does are followed, to the end of the lists; then all scores are
exact, and ties are settled by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import LOWER, find_runs, row_slices, text_bytes
from sensorlake.session import BROADCAST_ROW_LIMIT, cut_lineage, ship_package, small_side

BEST = 10
#: Each stretch reads the lists down to this part of the impact reached before.
STRETCH = 4

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
NOT_IN_TERM = np.ones(256, bool)
NOT_IN_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def count_terms(texts: DataFrame, label: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(row_id, term, tf, label) of ``texts``: its terms, and one row without a term for each text.

    That row has the number of all terms of the text, and its column ``label``.
    Terms are 64-bit hashes of their lower-cased text.  With ``wanted``, a
    sorted array, only those are listed.
    """
    columns = ["row_id", "term", "tf", "label"]
    kind = dict(texts.dtypes)[label]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                runs = find_runs(LOWER[data], offsets, NOT_IN_TERM)
                terms = runs.hashes().view(np.int64)
                rows = np.repeat(np.arange(len(part)), np.diff(runs.first))
                if wanted is not None:
                    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                    found = wanted[at] == terms
                    terms, rows = terms[found], rows[found]
                order = np.lexsort((terms, rows))
                terms, rows = terms[order], rows[order]
                new = np.ones(len(terms), bool)
                new[1:] = (np.diff(terms) != 0) | (np.diff(rows) != 0)
                starts = np.flatnonzero(new)
                row_ids = part.column("row_id")
                labels = part.column("label")
                tf = pa.array(np.diff(starts, append=len(terms)))
                listed = [row_ids.take(pa.array(rows[starts])), pa.array(terms[starts]), tf, pa.nulls(len(starts), labels.type)]
                yield pa.RecordBatch.from_arrays(listed, names=columns)
                sizes = pa.array(np.diff(runs.first).astype(np.int64))
                yield pa.RecordBatch.from_arrays([row_ids, pa.nulls(len(part), pa.int64()), sizes, labels], names=columns)

    numbered = texts.select(F.monotonically_increasing_id().alias("row_id"), F.col(label).alias("label"), "text")
    return numbered.mapInArrow(counted, f"row_id bigint, term bigint, tf bigint, label {kind}")


def few_terms(terms: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> np.ndarray | None:
    """All of ``terms`` in order, or None if there are more than ``limit``."""
    if terms.limit(limit + 1).count() > limit:
        return None
    return np.sort(np.append(terms.toArrow()["term"].to_numpy(), 0))


def impact_lists(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, row_id, impact) of the given terms, from ``count_terms``, written in descending order of impact.

    With N texts that have terms, L terms in all and n in the text, a term in
    df texts has the weight w = floor(1000 ln((2N + 2) / (2df + 1))), and tf
    occurrences have the impact w * (10^9 tf div (1000 tf + 8m)), where
    m = 10 + 90 n N div L.
    """
    lengths = counts.where("term is null and tf > 0").select("row_id", F.col("tf").alias("n"))
    total = lengths.agg(F.count("*").alias("texts"), F.sum("n").alias("terms")).first()
    held = counts.where("term is not null").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2 * total["texts"] + 2.0)) / (2 * F.col("df") + 1)))
    weights = cut_lineage(held.join(terms, "term", "left_semi").select("term", weight.cast("bigint").alias("w")).where("w > 0"))
    m = F.expr(f"10 + (90 * n * {total['texts']}L) div {total['terms'] or 1}L")
    postings = (
        counts.where("term is not null")
        .join(small_side(weights), "term")
        .join(lengths, "row_id")
        .withColumn("m", m)
        .selectExpr("term", "row_id", "w * ((1000000000 * tf) div (1000 * tf + 8 * m)) as impact")
        .where("impact > 0")
    )
    return cut_lineage(postings.repartitionByRange(F.desc("impact")).sortWithinPartitions(F.desc("impact")))


def score_rows(lists: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query, row_id, score) of the rows that may be among the ``k`` best of each query (query, term); theirs is exact."""
    tops = lists.groupBy("term").agg(F.max("impact").alias("top"), F.min("impact").alias("bottom"))
    asked = cut_lineage(queries.join(tops, "term"))
    # how far each query has read, and whether a row not met so far can still be among its best
    depth = asked.groupBy("query").agg(
        (F.max("top") + 1).alias("above"), F.min("bottom").alias("bottom"), F.count("*").alias("terms"), F.lit(0).cast("bigint").alias("kth")
    )
    depth = cut_lineage(depth.withColumn("growing", F.lit(True)))
    by_low = Window.partitionBy("query").orderBy(F.desc("low"))

    state = lists.sparkSession.createDataFrame([], "query bigint, row_id bigint, low bigint, met bigint")
    while not depth.where("growing").isEmpty():
        # reading down to kth / terms is always deep enough to stop
        to = F.greatest(F.expr(f"above div {STRETCH}"), F.expr("kth div terms"), "bottom")
        depth = depth.withColumn("below", F.when(F.col("growing"), F.least("above", to)).otherwise(F.col("above")))
        stretch = small_side(cut_lineage(asked.join(depth, "query").where("growing").select("query", "term", "above", "below")))
        span = stretch.agg(F.min("below").alias("low"), F.max("above").alias("high")).first()
        read = lists.where(F.col("impact").between(span["low"], span["high"])).join(stretch, "term")
        read = read.where("impact >= below and impact < above").select("query", "row_id", F.col("impact").alias("low"), F.lit(1).cast("bigint").alias("met"))
        state = cut_lineage(
            state.select("query", "row_id", "low", "met").union(read).groupBy("query", "row_id").agg(F.sum("low").alias("low"), F.sum("met").alias("met"))
        )
        kth = (
            state.withColumn("place", F.row_number().over(by_low)).where(F.col("place") <= k)
            .groupBy("query").agg(F.when(F.count("*") == k, F.min("low")).otherwise(0).alias("reached"))
        )
        # a list that is read down to ``below`` adds less than that, and never more than its top
        rest = asked.join(depth, "query").groupBy("query").agg(F.sum(F.least("top", F.col("below") - 1)).alias("rest"))
        depth = cut_lineage(
            depth.drop("rest").join(rest, "query").join(kth, "query", "left")
            .select("query", F.col("below").alias("above"), "bottom", "terms", F.coalesce("reached", F.lit(0)).alias("kth"), "rest")
            .withColumn("growing", (F.col("above") > F.col("bottom")) & (F.col("rest") >= F.col("kth")))
        )
        bounds = small_side(depth.select("query", "kth", "rest", F.col("above").alias("reach")))
        # every term met so far had at least ``reach`` left in ``rest``
        state = state.join(bounds, "query").where("low + rest - met * (reach - 1) >= kth").select("query", "row_id", "low", "met")

    followed = cut_lineage(state.join(small_side(depth.select("query", "above")), "query"))
    unread = followed.join(lists, "row_id").where("impact < above").select("query", "term", "row_id", "impact")
    unread = unread.join(small_side(queries), ["query", "term"])
    scores = followed.select("query", "row_id", F.col("low").alias("score")).union(unread.select("query", "row_id", "impact"))
    return scores.groupBy("query", "row_id").agg(F.sum("score").alias("score"))


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Rows that share no term with an item, or only terms that nearly all
    texts have, are not listed for it.  Equal scores go by ascending doc_id,
    nulls last.  Each row counts by itself, also where ids or texts repeat;
    null and empty texts have no terms, texts of any length count whole, and
    other columns are ignored.  An empty table on either side gives no rows.
    """
    ship_package(docs.sparkSession)
    asked = cut_lineage(count_terms(items, "item_id"))
    queries = asked.where("term is not null").select(F.col("row_id").alias("query"), "term")
    terms = queries.select("term").distinct()
    # few terms are picked while texts are read; else the join with them alone picks them
    counts = cut_lineage(count_terms(docs, "doc_id", few_terms(terms)))
    scores = score_rows(impact_lists(counts, terms), queries, k)

    def labels(counted: DataFrame, row: str, name: str) -> DataFrame:
        return counted.where("term is null").select(F.col("row_id").alias(row), F.col("label").alias(name))

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row_id")
    ranked = scores.join(labels(counts, "row_id", "doc_id"), "row_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).join(labels(asked, "query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
