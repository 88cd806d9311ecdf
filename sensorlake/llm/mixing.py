"""Mix documents of several sources to target weights.

Every document gets a hash-random key.  The word counts are summed per source
and key range, prefix sums over the ranges find the range in which a source's
budget ends, and only that range is sorted to find the exact cut.  What a
source gives is then decided by comparing keys, so no text is ever sorted or
moved.  A source whose target exceeds its size is repeated in whole epochs
before the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.operators.sequence import global_position
from sensorlake.session import cut_lineage

#: A word is a run of characters other than blank and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: A target is at most this many times the size of its source.
MAX_EPOCHS = 3
#: Documents in one key range, on average; one range per source is sorted.
RANGE_DOCS = 20_000
KEY_BITS = 62


def with_size_and_key(docs: DataFrame) -> DataFrame:
    """Add ``_size`` (words; null: 0) and ``_key``, a random-looking number fixed by doc_id and text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text", F.lit("mix")).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    return docs.withColumn("_size", size).withColumn("_key", key)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): the shared total by weight, capped at ``MAX_EPOCHS`` sizes.

    What capped sources leave is shared again by weight until no target is
    above its cap.  Only totals reach the driver.
    """
    ranked = cut_lineage(global_position(sizes, [F.col("source").asc_nulls_last()], "_rank"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_rank") % len(WEIGHTS) + 1).cast("int"))
    weighted = ranked.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * MAX_EPOCHS)
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = F.col("_cap") <= F.lit(level) * F.col("_weight")
        found = weighted.agg(
            F.count(F.when(over, 1)).alias("capped"),
            F.coalesce(F.sum(F.when(over, F.col("_cap"))), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("_weight"))), F.lit(0)).alias("open"),
        ).first()
        if found.capped == capped or not found.open:
            break
        capped, level = found.capped, (total - found.given) / found.open
    target = F.least(F.col("_cap").cast("double"), F.lit(float(level)) * F.col("_weight"))
    return weighted.select("source", "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame) -> DataFrame:
    """What each source gives, from rows with source, ``_size`` and ``_key``.

    Columns: source, source_size, target, ``epochs`` (times that every document
    is taken), ``cut_key`` (documents with a smaller key are taken once more)
    and ``cut_words`` (what each document on the cut gives besides).
    """
    ranges = max(1, sized.count() // RANGE_DOCS).bit_length()
    in_range = F.shiftright("_key", KEY_BITS - ranges)
    by_range = cut_lineage(sized.groupBy("source", in_range.alias("_range")).agg(F.sum("_size").alias("words")))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.round("target").cast("long")
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    ).withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    targets = cut_lineage(targets)

    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = by_range.withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    same = F.col("t.source").eqNullSafe(F.col("p.source"))
    last = cut_lineage(
        placed.alias("p")
        .join(targets.alias("t"), same)
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("words") >= F.col("_rest")))
        .select("p.source", "_range", (F.col("_rest") - F.col("_before")).alias("_left"))
    )
    keys = (
        sized.select("source", "_size", "_key", in_range.alias("_range"))
        .alias("p")
        .join(last.alias("t"), same & (F.col("p._range") == F.col("t._range")))
        .groupBy("p.source", "_key", "_left")
        .agg(F.sum("_size").alias("words"), F.count("*").alias("docs"))
    )
    before = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        keys.withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where((F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("words") >= F.col("_left")))
        .select("source", F.col("_key").alias("cut_key"), F.floor((F.col("_left") - F.col("_before")) / F.col("docs")).alias("cut_words"))
    )
    return (
        targets.alias("t")
        .join(cut.alias("p"), same, "left")
        .select(
            "t.source", "source_size", "target", "epochs",
            F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), F.coalesce("cut_words", F.lit(0)).alias("cut_words"),
        )
    )


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and ``taken``, the words that the mix takes of each row, repeats counted."""
    plan = plan.select([F.col(c).alias(f"_plan_{c}") for c in plan.columns])
    more = (
        F.when(F.col("_key") < F.col("_plan_cut_key"), F.col("_size"))
        .when(F.col("_key") == F.col("_plan_cut_key"), F.least("_size", "_plan_cut_words"))
        .otherwise(0)
    )
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_plan_source")))
    return joined.withColumn("_taken", F.col("_plan_epochs") * F.col("_size") + more)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the mix takes, with its source's size and target.

    Rows without a source form a source of their own, the last one.  Rows
    without words take part with nothing.  Rows that repeat each other share
    what the cut leaves to them.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = cut_lineage(with_size_and_key(docs).drop("text"))
    return with_taken(sized, cut_lineage(mixing_plan(sized))).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_plan_source_size").alias("source_size"),
        F.col("_plan_target").alias("target"),
        F.col("_taken").alias("taken"),
        "source",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, with their columns unchanged.

    Documents stay whole: the one on a source's cut is taken if half of its
    words or more are.  Documents without words follow their key like others.
    """
    rows = with_size_and_key(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).drop("doc_id", "text")
    plan = cut_lineage(mixing_plan(cut_lineage(rows.drop("row"))))
    taken = with_taken(rows, plan)
    copies = F.when(F.col("_size") > 0, F.round(F.col("_taken") / F.col("_size"))).otherwise(
        F.col("_plan_epochs") + (F.col("_key") <= F.col("_plan_cut_key")).cast("int")
    )
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy")).select("row.*")
