"""Mixing sources to target weights by capped water-filling.

Each source is to fill its weighted share of the mix, but no source repeats
more than ``max_epochs`` times.  Sources whose share exceeds that are clamped
and their excess is shared among the others by weight, until none exceeds it.

A source's documents are then taken as often as its target holds it whole, and
the remaining fraction by documents in a seeded random order.  The place in that order at which the
target is reached is found from sums per range of the order, then within one range.
So whether a document is repeated depends on its own id alone, and texts are never shuffled.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.llm.storage import Workspace

WORDS = r"[^\x20\x09-\x0D]+"

#: Documents per range of the seeded order.
RANGE_DOCUMENTS = 20_000


def word_count(text: Column) -> Column:
    """Words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The driver holds one level (words per unit of weight), never the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = float(sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0) * share
    level, clamped = 0.0, -1
    while True:
        full = (F.col("weight") * level > cap) if clamped >= 0 else F.lit(False)
        row = sources.agg(
            F.count_if(full).alias("clamped"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["clamped"] == clamped or not row["weight"]:
            break
        clamped, level = row["clamped"], (total - row["held"]) / row["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def _cutoffs(sizes: DataFrame, sources: DataFrame, bits: int) -> DataFrame:
    """Per source, the last place in the seeded order whose documents are repeated once more."""
    ranged = sizes.withColumn("range", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("bigint"))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("held"), F.min("place").alias("first"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("range")) - F.col("held")
    sums = sums.withColumn("before", before).join(sources.where("extra > 0"), F.expr("source <=> named"))
    reached = sums.where("before <= extra and before + held > extra").select("named", "range", "before", "extra", "first")
    inside = ranged.join(reached.withColumnRenamed("range", "at"), F.expr("source <=> named and range = at"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("named").orderBy("place"))
    options = inside.select("named", "place", F.abs(upto - F.col("extra")).alias("off"))
    nothing = reached.select("named", (F.col("first") - 1).alias("place"), (F.col("extra") - F.col("before")).alias("off"))
    return options.union(nothing).groupBy("named").agg(F.min_by("place", F.struct("off", "place")).alias("cutoff"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    into: str = "mix",
) -> DataFrame:
    """Say how often the mix takes each document.

    ``weights`` has ``source`` and ``weight``; a source without a weight is not
    taken, and null is a source of its own.  The mix holds ``share`` times all words, as far as
    ``max_epochs`` allows.  Returns all documents with a struct column ``into`` (which replaces one of
    that name): ``size`` in words, ``source_size``, ``target`` of its source and ``copies``.

    A null or empty text has size 0.  Repeated rows are kept and are taken alike.  An
    empty table gives an empty result.  A source comes within one document of its target.
    """
    workspace = Workspace(docs.sparkSession, "mix-sources")
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = workspace.store(
        docs.select(F.col(source_col).alias("source"), place.alias("place"), word_count(F.col(text_col)).alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    known = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(known, F.expr("source <=> named"), "left").drop("named").fillna(0.0, ["weight"])
    sources = workspace.store(sources)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = fill_targets(sources, share, max_epochs).select(
        F.col("source").alias("named"),
        "source_size",
        "target",
        F.floor(ratio).alias("whole"),
        (F.col("target") - F.floor(ratio) * F.col("source_size")).alias("extra"),
    )
    most = sources.agg(F.max("documents").alias("n")).first()["n"] or 1
    bits = max(0, ceil(log2(most / RANGE_DOCUMENTS)))
    cutoffs = _cutoffs(sizes, targets.select("named", "extra"), bits).withColumnRenamed("named", "cut")
    plan = workspace.store(targets.join(cutoffs, F.expr("named <=> cut"), "left").drop("cut", "extra"))

    own = docs.drop(into)
    held = own.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        place.alias("place"),
        word_count(F.col(text_col)).alias("size"),
    )
    copies = F.col("whole") + F.coalesce((F.col("place") <= F.col("cutoff")).cast("int"), F.lit(0))
    mixed = F.struct("size", "source_size", "target", copies.cast("int").alias("copies")).alias(into)
    return held.join(plan, F.expr("source <=> named")).select("doc.*", mixed)


def repeated(mixed: DataFrame, column: str = "mix") -> DataFrame:
    """The mix itself: each document as many times as the plan in ``column`` takes it."""
    copies = F.array_repeat(F.lit(1), F.col(f"{column}.copies"))
    return mixed.withColumn(column, F.explode(copies)).drop(column)
