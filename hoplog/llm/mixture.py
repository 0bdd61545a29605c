"""Mixing sources to target weights: capped water-filling and seeded repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplog.functions.stats import BROADCAST_ROWS
from hoplog.llm.columns import WORD, computed_once, ranked, seeded, stored, text_or_empty

#: A source is repeated at most this many times.
MAX_EPOCHS = 3
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of one class differ in size by less than a tenth: eight classes for each doubling.
CLASSES_PER_DOUBLING = 8


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS, budget_share: float = 1.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The budget, a share of all sizes, fills the sources like water: each gets
    its weight times one common level, but never more than ``max_epochs`` times
    its size.  What a full source can't take raises the level for the others.
    Sources are filled in the order in which they reach their cap, so the level
    follows from running sums instead of repeated rounds.  ``sources`` has one
    row per source and is small beside the documents.
    """
    everything = Window.partitionBy()
    by_cap = Window.partitionBy().orderBy(F.col("__cap") / F.col("weight"), "__order")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("__budget") - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("__cap", F.col("source_size") * float(max_epochs))
        .withColumn("__budget", F.sum("source_size").over(everything) * float(budget_share))
        .withColumn("__order", F.xxhash64("source"))
        .withColumn("__level", level)
        # The level grows up to the first source that stays below its cap and falls after it: its peak holds for all.
        .withColumn("__open", F.col("weight") * F.col("__level") < F.col("__cap"))
        .withColumn("__level", F.max(F.when(F.col("__open"), F.col("__level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("__cap"), F.col("weight") * F.col("__level")), F.col("__cap")))
        .drop("__cap", "__budget", "__order", "__level", "__open")
    )


def with_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give the sources ``weights`` in turn, in the code-point order of their names, NULL last."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")))


def plan_copies(docs: DataFrame, seed: int, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (same-named columns are replaced).

    ``size`` counts the words of the text.  Every document of a source is taken
    the whole number of times that its target asks for.  The rest is one more
    copy of some documents: within each source the documents are put in classes
    of nearly equal size, and each class gives as many of its documents, in
    seeded random order, as bring the words taken so far, from the largest
    class down, closest to the target.  A target is missed by about the spread
    within a class, not by a large document.

    A source that is NULL is a source of its own.  Documents without words get
    the whole copies of their source.  Rows equal in ``doc_id``, source and size
    are copied alike, so repeated rows can move a target by their own size.
    """
    sized = computed_once(
        docs.drop("source_size", "target", "copies"),
        size=F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"),
    )
    sized = sized.withColumns({
        "__draw": seeded(seed, F.col("doc_id"), F.col("source"), F.col("size")),
        "__class": F.coalesce(F.floor(F.log2(F.when(F.col("size") > 0, F.col("size"))) * CLASSES_PER_DOUBLING), F.lit(-1)),
        "__source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
    })
    narrow = stored(sized.select("source", "__source", "__class", "__draw", "size"), "mixture-sizes")
    classes = narrow.groupBy("source", "__source", "__class").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("size").alias("__words")
    )
    sources = with_weights(classes.groupBy("source", "__source").agg(F.sum("__words").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (
        fill_targets(sources, max_epochs)
        .withColumn("__whole", F.floor(epochs + 1e-12))
        .withColumn("__part", F.greatest(epochs - F.col("__whole"), F.lit(0.0)))
        .drop("source", "weight")
    )
    chosen = _chosen_per_class(classes.drop("source").join(sources, "__source"))
    order = ranked(narrow.select("__source", "__class", "__draw"), ["__source", "__class"], "__draw", [], "__rank")
    cuts = (
        order.join(chosen.select("__source", "__class", "__take"), ["__source", "__class"])
        .where(F.col("__rank") < F.col("__take"))
        .groupBy("__source", "__class").agg(F.max("__draw").alias("__cut"))
    )
    # One row per source and size class: a few hundred a source, whatever the number of documents.
    plan = stored(
        chosen.join(cuts, ["__source", "__class"], "left").select(
            "__source", "__class", "__cut", "__whole", "source_size", "target"
        ),
        "mixture-plan",
    )
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    extra = F.when(F.col("__draw") <= F.col("__cut"), 1).otherwise(0)
    return (
        sized.join(plan, ["__source", "__class"])
        .withColumn("copies", (F.col("__whole") + extra).cast("int"))
        .drop("__source", "__class", "__cut", "__whole", "__draw")
    )


def _chosen_per_class(classes: DataFrame) -> DataFrame:
    """Add ``__take``, the documents that each size class gives to the partial repetition of its source.

    The classes of a source are folded from the largest down; each takes the
    number of average documents that best makes up what is missing so far.
    """
    entry = F.struct(
        F.col("__class").alias("class"), F.col("__n").alias("n"), F.col("__words").cast("double").alias("words")
    )
    listed = classes.groupBy("__source").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("__classes"),
        *[F.first(c).alias(c) for c in ("__whole", "__part", "source_size", "target")],
    )
    part = F.col("__part")

    def fold(state, c):
        due = state["due"] + c["words"] * part
        mean = F.greatest(c["words"] / c["n"], F.lit(1e-9))
        take = F.when(c["words"] == 0, F.lit(0.0)).otherwise(
            F.greatest(F.lit(0.0), F.least(c["n"].cast("double"), F.rint(due / mean)))
        )
        one = F.struct(c["class"].alias("class"), take.cast("long").alias("take"))
        return F.struct((due - take * mean).alias("due"), F.concat(state["takes"], F.array(one)).alias("takes"))

    start = F.struct(
        F.lit(0.0).alias("due"), F.expr("CAST(array() AS array<struct<class: bigint, take: bigint>>)").alias("takes")
    )
    takes = F.aggregate("__classes", start, fold, lambda s: s["takes"])
    return (
        listed.select("__source", "__whole", "source_size", "target", F.explode(takes).alias("__t"))
        .select(
            "__source", F.col("__t.class").alias("__class"), F.col("__t.take").alias("__take"),
            "__whole", "source_size", "target",
        )
    )


def mix_documents(docs: DataFrame, seed: int, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixture itself: each document as often as :func:`plan_copies` says, in the columns of ``docs``."""
    packed = docs.select(F.struct("*").alias("__row"), "doc_id", "source", "text")
    planned = plan_copies(packed, seed, weights).where("copies > 0")
    repeated = planned.select("__row", F.explode(F.expr("sequence(1, copies)")).alias("__copy"))
    return repeated.select("__row.*")


def mixture_report(docs: DataFrame, seed: int) -> DataFrame:
    """Per document its size, the size and target of its source, and the words that the mixture takes of it."""
    planned = plan_copies(docs.select("doc_id", "source", "text"), seed)
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
