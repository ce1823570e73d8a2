"""Mixing sources to target weights, with a cap on repetition.

Every source should hold its weight's share of the mixed words, but none is
repeated more than ``max_epochs`` times. What a capped source can't give is
shared among the others by weight, like water that fills vessels of different
width and depth: all rise to one level, and the full ones stay full. Documents
are then taken whole as often as the target allows, and once more in a seeded
order until the target is reached. The last one of a source counts in part; the
mix itself holds it whole or not at all, whichever comes nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.batches import read_table
from shopstream.operators.joins import small_side
from shopstream.sources.staging import materialize

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1024


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, which has one row a source.

    Sources take the weights in turn, in order of their name, null last. With
    the sources in the order in which they fill up, the level follows from the
    words left for the unfilled ones and their weights; it is the highest of
    the levels so computed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    known = (sizes.withColumn("weight", weight)
             .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.max("one_level").over(everything)
    return (known.withColumn("one_level", (F.sum("source_size").over(everything) - full) / open_weight)
            .withColumn("target", F.least("cap", level * F.col("weight")))
            .select("source", "source_size", "target"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """The documents with their number of words and their place in the seeded order."""
    return (docs.withColumn("_size", word_count("text"))
            .withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "text")))


def plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """What to take of each source: one row a source, however many documents it has.

    All documents are taken ``epochs`` times, those before ``last_place`` in the
    seeded order once more, and the one at that place only ``last_words`` of its
    words. Rows equal in id and text share a place and, if it is the last, the words
    left, so that less than a word of each is missed. No task holds a whole source: the order is cut into bins, whose totals
    are known before their rows. ``sized`` is read twice; pass a stored table.
    """
    rows = sized.select("source", "_size", "_place", F.pmod("_place", F.lit(BINS)).alias("bin"))
    bins = rows.groupBy("source", "bin").agg(F.sum("_size").alias("bin_size"))
    goals = targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                    weights, max_epochs)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    goals = (goals.withColumn("epochs", epochs)
             .withColumn("left", F.round(F.col("target") - epochs * F.col("source_size")).cast("long")))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_bin = (bins.withColumn("start", F.sum("bin_size").over(upto) - F.col("bin_size")).alias("b")
                .join(goals.alias("g"), F.col("b.source").eqNullSafe(F.col("g.source")))
                .where((F.col("start") < F.col("left")) & (F.col("left") <= F.col("start") + F.col("bin_size")))
                .select("b.source", "bin", "start", "left"))
    within = (Window.partitionBy("source", "bin").orderBy("_place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.bin") == F.col("l.bin"))
    last = (rows.alias("r").join(last_bin.alias("l"), same)
            .groupBy("r.source", "r.bin", "_place", "left", "start")
            .agg(F.sum("_size").alias("_size"), F.count("*").alias("copies"))
            .withColumn("before", F.col("start") + F.sum("_size").over(within) - F.col("_size"))
            .where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("_size")))
            .select("source", F.col("bin").alias("last_bin"), F.col("_place").alias("last_place"),
                    F.floor((F.col("left") - F.col("before")) / F.col("copies")).alias("last_words")))
    return (goals.alias("g").join(last.alias("l"), F.col("g.source").eqNullSafe(F.col("l.source")), "left")
            .select("g.source", "source_size", "target", "epochs", "last_bin", "last_place", "last_words"))


def _apply(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """Add the source's goal and the words taken of each document as ``_goal`` and ``_taken``.

    The goals are stored, so that their number is known before they are broadcast.
    """
    goal = small_side(materialize(goals, "goals").select(F.struct("*").alias("_goal")))
    bin_ = F.pmod("_place", F.lit(BINS))
    earlier = (bin_ < F.col("_goal.last_bin")) | (
        (bin_ == F.col("_goal.last_bin")) & (F.col("_place") < F.col("_goal.last_place")))
    part = (F.when(earlier, F.col("_size"))
            .when(F.col("_place") == F.col("_goal.last_place"), F.least("_size", "_goal.last_words"))
            .otherwise(F.lit(0)))
    return (sized.join(goal, sized["source"].eqNullSafe(F.col("_goal.source")))
            .withColumn("_taken", (F.col("_goal.epochs") * F.col("_size") + part).cast("long")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3,
        seed: int = 17) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``taken`` divided by ``size`` is how often the mix repeats a document. The
    choice depends on the seed, the ids and the texts only, so reruns agree. A null
    source is a source of its own. Texts without words are never taken. Rows that
    repeat both id and text share one place in the order and are taken alike.
    """
    sized = materialize(_sized(docs, seed).select("doc_id", "source", "_size", "_place"), "words")
    return _apply(sized, plan(sized, weights, max_epochs)).select(
        "doc_id", F.col("_size").alias("size"), "_goal.source_size", "_goal.target",
        F.col("_taken").alias("taken"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3,
                     seed: int = 17) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with its columns.

    No text is cut: the last document taken of a source is added once more if at
    least half of its words are still wanted. Texts are never shuffled; only the plan
    is joined to them.
    """
    stored = materialize(_sized(docs, seed).select("source", "_size", "_place"), "words")
    taken = _apply(_sized(docs, seed), plan(stored, weights, max_epochs)).where(F.col("_taken") > 0)
    times = F.round(F.col("_taken") / F.greatest("_size", F.lit(1))).cast("int")
    return (taken.where(times > 0).withColumn("_round", F.explode(F.sequence(F.lit(1), times)))
            .select(*[taken[c] for c in docs.columns]))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return (mix(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))
