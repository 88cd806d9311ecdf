"""Quality rules decided per document and per host.

Every document is measured and held against simple rules.  The failures are
counted by host (the ``source`` column); each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so that a host with few documents is not judged by chance.  Hosts
whose shrunk rate is too high are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.words import LINE_END, WHITE_SPACE, find_runs, row_slices, text_bytes, windows
from sensorlake.session import cut_lineage, ship_package

MIN_WORDS = 50
#: Percent of a document's words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Symbols per hundred words above which a text is markup or junk.
MAX_SYMBOL_PERCENT = 10
#: Percent of the lines with words that may repeat an earlier line.
MAX_REPEATED_LINES_PERCENT = 50
#: Shrunk failure rate from which a host is rejected as a whole.
MAX_HOST_FAILURE_RATE = 0.5

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in windows found twice or more, given one text's window hashes."""
    if len(hashes) < 2:
        return 0
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[inverse] > 1)
    if not len(at):
        return 0
    return int(np.minimum(np.diff(at, append=at[-1] + 3), 3).sum())


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text; null and empty texts have zeros."""
    data, offsets = text_bytes(texts)
    rows = len(texts)
    words = find_runs(data, offsets)
    values, first = windows(words.hashes(), words.first, 3)
    lines = find_runs(data, offsets, LINE_END)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[offsets])

    in_words = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data], dtype=np.int64)])
    written = in_words[lines.ends] > in_words[lines.starts]
    line_hashes = lines.hashes()
    n_lines, distinct = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    repeated = np.zeros(rows, np.int64)
    for r in range(rows):
        own = slice(lines.first[r], lines.first[r + 1])
        kept = line_hashes[own][written[own]]
        n_lines[r], distinct[r] = len(kept), len(np.unique(kept)) if len(kept) > 1 else len(kept)
        repeated[r] = _repeated_words(values[first[r] : first[r + 1]])
    return {
        "n_words": np.diff(words.first),
        "word_chars": total(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOL[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": repeated,
    }


def measure_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document and its measures, without the text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                found = measure_texts(part.column("text"))
                columns = [part.column(c) for c in keep] + [pa.array(found[m], pa.int64()) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *MEASURES])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{m} bigint" for m in MEASURES)])
    return docs.select(*keep, "text").mapInArrow(measured, schema)


def with_rule_failures(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``failed`` (any rule)."""
    base = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return measured.withColumn("base_failed", base).withColumn(
        "failed",
        base
        | (F.col("n_symbols") * 100 > F.col("n_words") * MAX_SYMBOL_PERCENT)
        | (F.col("n_dup_lines") * 100 > F.col("n_lines") * MAX_REPEATED_LINES_PERCENT),
    )


def host_verdicts(judged: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_rejected``.

    The beta prior has the mean and, by the method of moments, the spread of
    the hosts' own rates; with one host, or hosts that differ no more than by
    chance, the prior weighs as much as the average host's documents.
    """
    hosts = cut_lineage(
        judged.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures"))
    )
    rate = F.col("host_failures") / F.col("host_docs")
    fitted = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("host_docs").alias("docs"),
        F.sum("host_failures").alias("failures"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("inverse_docs"),
    ).first()
    mean = (fitted.failures or 0) / fitted.docs if fitted.docs else 0.0
    chance = mean * (1 - mean)
    between = (fitted.spread or 0.0) - chance * (fitted.inverse_docs or 0.0)
    weight = chance / between - 1 if between > 0 else 0.0
    if weight <= 0:
        weight = (fitted.docs or 0) / max(fitted.hosts, 1)
    shrunk = (F.col("host_failures") + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(float(weight)))
    return hosts.withColumn("host_failure_rate", shrunk).withColumn(
        "host_rejected", F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE
    )


def judge_documents(docs: DataFrame, keep: list[str], host: str = "source") -> DataFrame:
    """Measures and verdict of every document: ``keep`` columns, measures, ``base_failed``, ``failed``, ``kept``.

    A document is kept if it fails no rule and its host is not rejected.
    A document without a host is judged by its own text alone; null and empty
    texts have no words and fail.  Repeated rows are judged alike.
    """
    judged = cut_lineage(with_rule_failures(measure_documents(docs, list(dict.fromkeys([*keep, host])))))
    verdicts = host_verdicts(judged, host).select(
        F.col(host).alias("_host"), "host_docs", "host_failure_rate", "host_rejected"
    )
    joined = judged.join(verdicts, F.col(host) == F.col("_host"), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each row of ``documents``."""
    return judge_documents(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_docs",
        "host_failure_rate",
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns unchanged.

    The texts are measured twice, once for the hosts' rates and once to filter,
    so that no text is written in between.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), "text")
    verdicts = host_verdicts(with_rule_failures(measure_documents(rows, ["host"])), "host")
    bad_hosts = verdicts.where("host_rejected").select("host")
    passed = with_rule_failures(measure_documents(rows, ["row", "host"])).where(~F.col("failed"))
    return passed.join(bad_hosts, "host", "left_anti").select("row.*")
