"""Score documents by the difference of two language models' losses.

A target model is learned from chosen documents and a background model from
all of them.  Both predict each byte of a text from the four before it, over
the same vocabulary of 256 bytes and with the same smoothing, after the
background's counts are scaled to the size of the target.  A document's score
is its loss under the target model less that under the background model, in
bits per byte: the lower, the more it reads like the target.  A document that
the target model was learned from is scored as if it had not been: its own
counts are taken out first.

Texts are handled in pages of bounded size.  A page sends each distinct n-gram
once with its counts, by the n-gram's context, gets the background's loss and
the target's counts back, and adds the losses up per document.  So a frequent n-gram costs no more than a rare one,
and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import mix64, row_slices, text_bytes
from sensorlake.session import cut_lineage, ship_package

#: Bytes of context, and how much unseen bytes weigh against seen ones.
CONTEXT_BYTES = 4
SMOOTHING = 0.05
SYMBOLS = 256
#: Bytes of text in a page, and for which one group of contexts is made.
PAGE_BYTES = 4_000_000
GROUP_BYTES = 32_000_000


def make_pages(docs: DataFrame) -> DataFrame:
    """Pages of whole texts from (row_id, text, in_target)."""

    def paged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, limit=PAGE_BYTES):
                one = np.array([0, len(part)], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, part.column(c).cast(kind)) for c, kind in
                     (("doc_id", part.column("doc_id").type), ("text", pa.string()), ("in_target", pa.bool_()))],
                    names=["doc_ids", "texts", "targets"],
                )

    schema = f"doc_ids array<{dict(docs.dtypes)['doc_id']}>, texts array<string>, targets array<boolean>"
    pages = docs.select("doc_id", "text", "in_target").mapInArrow(paged, schema)
    return pages.withColumn("page", F.monotonically_increasing_id())


class Grams:
    """The n-grams of a page: how often each stands in each text."""

    def __init__(self, texts: pa.Array, groups: int) -> None:
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        self.lengths = lengths
        row = np.repeat(np.arange(len(lengths)), lengths)
        # each text starts after a context of zero bytes
        padded = np.zeros(len(data) + CONTEXT_BYTES * (len(lengths) + 1), np.uint64)
        at = np.arange(len(data)) + CONTEXT_BYTES * (row + 1)
        padded[at] = data
        gram = np.zeros(len(data), np.uint64)
        for k in range(CONTEXT_BYTES, -1, -1):
            gram = (gram << np.uint64(8)) | padded[at - k]
        keyed = np.sort((gram << np.uint64(24)) | row.astype(np.uint64))
        heads = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])[: len(keyed)])
        self.count = np.diff(np.append(heads, len(keyed)))
        self.row = (keyed[heads] & np.uint64((1 << 24) - 1)).astype(np.int64)
        own = keyed[heads] >> np.uint64(24)
        first = np.append(True, own[1:] != own[:-1])[: len(own)]
        #: Number of each entry's n-gram among the distinct ones.
        self.which = np.cumsum(first) - 1
        self.distinct = own[first]
        group = (mix64(self.distinct >> np.uint64(8)) % np.uint64(groups)).astype(np.int64)
        #: Distinct n-grams by group of contexts, in order within each group.
        self.order = np.argsort(group, kind="stable")
        self.groups, starts = np.unique(group[self.order], return_index=True)
        self.cuts = np.append(starts, len(group))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the entries' counts times ``weights`` per distinct n-gram, in group order."""
        return np.bincount(self.which, self.count * weights, minlength=len(self.distinct))[self.order]


def page_counts(pages: DataFrame, groups: int) -> DataFrame:
    """Per page and group of contexts: the n-grams with their counts in all texts and in the target."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                grams = Grams(batch.column("texts")[i].values, groups)
                target = np.array(batch.column("targets")[i].values.to_pylist(), dtype=float)
                sent = (grams.distinct[grams.order], grams.total(np.ones(len(grams.row))).astype(np.uint32), grams.total(target[grams.row]).astype(np.uint32))
                parts = [[a[s:e].tobytes() for s, e in zip(grams.cuts, grams.cuts[1:])] for a in sent]
                n = len(grams.groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("page")[i].as_py()] * n, pa.int64()), pa.array(grams.groups, pa.int64()),
                     *(pa.array(p, pa.binary()) for p in parts)],
                    names=["page", "group", "grams", "counts", "target_counts"],
                )

    return pages.select("page", "texts", "targets").mapInArrow(
        counted, "page bigint, group bigint, grams binary, counts binary, target_counts binary"
    )


def context_totals(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each n-gram the counts of all with its context; ``grams`` are sorted and hold whole contexts."""
    heads = np.flatnonzero(np.append(True, (grams[1:] >> np.uint64(8)) != (grams[:-1] >> np.uint64(8))))
    return np.repeat(np.add.reduceat(counts, heads), np.diff(np.append(heads, len(grams))))


def model_losses(counts: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Bits that the last byte of n-grams costs after their contexts, which were ``seen`` so often."""
    return -np.log2((counts + SMOOTHING) / (seen + SMOOTHING * SYMBOLS))


def target_losses(grams: Grams, counts: np.ndarray, seen: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """Loss of each entry of ``grams`` under the target model without the entry's own text."""
    counts, seen = counts[grams.which], seen[grams.which]
    own = np.flatnonzero(in_target[grams.row])
    if len(own):
        context = grams.distinct[grams.which[own]] >> np.uint64(8)
        number = np.cumsum(np.append(False, context[1:] != context[:-1]))
        _, which = np.unique(number * len(in_target) + grams.row[own], return_inverse=True)
        # the totals come rounded, so a difference may fall just below what is left
        counts[own] = np.maximum(counts[own] - grams.count[own], 0)
        seen[own] = np.maximum(seen[own] - np.bincount(which, grams.count[own])[which], counts[own])
    return model_losses(counts, seen)


def answer_pages(sent: DataFrame, scale: float) -> DataFrame:
    """For each page and group, in the order of the n-grams that the page sent: the background's
    losses, and how often the target has the n-grams and their contexts."""

    def answered(group: pd.DataFrame) -> pd.DataFrame:
        grams = [np.frombuffer(g, np.uint64) for g in group.grams]
        distinct = np.unique(np.concatenate(grams))
        totals = np.zeros((2, len(distinct)))
        places = [np.searchsorted(distinct, g) for g in grams]
        for place, all_counts, target_counts in zip(places, group.counts, group.target_counts, strict=True):
            totals[0, place] += np.frombuffer(all_counts, np.uint32)
            totals[1, place] += np.frombuffer(target_counts, np.uint32)
        scaled = totals[0] * scale
        answers = {
            "background": model_losses(scaled, context_totals(distinct, scaled)),
            "target": totals[1],
            "target_seen": context_totals(distinct, totals[1]),
        }
        return pd.DataFrame(
            {
                "page": group.page,
                "group": group.group,
                **{name: [a.astype(np.float32)[p].tobytes() for p in places] for name, a in answers.items()},
            }
        )

    return sent.groupBy("group").applyInPandas(answered, "page bigint, group bigint, background binary, target binary, target_seen binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """Losses and score of each row of ``docs`` (doc_id, text, in_target).

    ``target_loss`` and ``background_loss`` are bits per byte, ``score`` is
    their difference.  Null and empty texts have no bytes and null losses.
    Without any other target text, the target model expects every byte alike.
    Repeated rows count as often as they occur.
    """
    ship_package(docs.sparkSession)
    pages = cut_lineage(make_pages(docs))
    sizes = F.transform("texts", lambda t: F.coalesce(F.octet_length(t), F.lit(0)).cast("long"))
    own = F.transform(F.arrays_zip(sizes.alias("size"), "targets"), lambda p: F.when(p.targets, p["size"]).otherwise(F.lit(0)))
    add = lambda array: F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x)
    total, target = pages.agg(F.sum(add(sizes)), F.sum(add(own))).first()
    groups = max(12, -(-(total or 0) // GROUP_BYTES))
    answers = answer_pages(page_counts(pages, groups), (target or 0) / total if target else 1.0)
    doc_id = dict(docs.dtypes)["doc_id"]

    def scored(page: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(page.texts.iloc[0], pa.string())
        grams = Grams(texts, groups)
        answer = answer.sort_values("group")
        known = {}
        for name in ("target", "target_seen", "background"):
            known[name] = np.zeros(len(grams.distinct))
            if len(answer):
                known[name][grams.order] = np.frombuffer(b"".join(answer[name]), np.float32)
        in_target = np.array(page.targets.iloc[0], dtype=bool)
        losses = target_losses(grams, known["target"], known["target_seen"], in_target), known["background"][grams.which]
        sums = [np.bincount(grams.row, grams.count * loss, minlength=len(texts)) for loss in losses]
        out = pd.DataFrame({"doc_id": page.doc_ids.iloc[0], "n_bytes": grams.lengths})
        size = np.where(grams.lengths > 0, grams.lengths, np.nan)
        out["target_loss"], out["background_loss"] = sums[0] / size, sums[1] / size
        return out

    by_page = pages.select("page", "doc_ids", "texts", "targets").groupBy("page").cogroup(answers.groupBy("page"))
    losses = by_page.applyInPandas(scored, f"doc_id {doc_id}, n_bytes bigint, target_loss double, background_loss double")
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each row of ``documents`` reads like those labelled as good (``labels``: quality 1)."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # labels grow with the documents, so the join is a merge join at every size
    marked = docs.join(good.withColumn("_good", F.lit(True)).hint("merge"), "doc_id", "left")
    return score_documents(marked.select("doc_id", "text", F.coalesce("_good", F.lit(False)).alias("in_target")))
