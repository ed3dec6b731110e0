"""Match texts despite small differences, each at most once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.session import ensure_checkpoint_dir


def close_pairs(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """(left, right, edits) for all names with forms at most ``edits`` apart; the fewest count.

    Both tables hold ``name`` and ``form``; a name may have several forms.  An edit inserts,
    deletes or replaces one character.  A form cut into ``edits + 1`` pieces keeps one of
    them whole under that many edits, moved by no more than that many characters.  So only
    forms that share a piece near its place are compared, and no pair is missed.
    """
    k = edits + 1
    piece = [f"cast(i * size div {k} as int) AS at", f"cast((i + 1) * size div {k} - i * size div {k} as int) AS width"]
    pieces = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    indexed = (right.select(F.col("name").alias("right"), F.col("form").alias("right_form"), F.length("form").alias("size"))
               .withColumn("i", pieces).selectExpr("*", *piece)
               .selectExpr("right", "right_form", "size", "i", "substring(right_form, at + 1, width) AS piece"))
    moved = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    probes = (left.select(F.col("name").alias("left"), F.col("form").alias("left_form"), moved.alias("longer"))
              .withColumn("size", F.length("left_form") + F.col("longer")).where("size >= 0")
              .withColumn("i", pieces).selectExpr("*", *piece).withColumn("moved", moved)
              .where("at + moved >= 0 AND at + moved + width <= length(left_form)")
              .selectExpr("left", "left_form", "size", "i", "substring(left_form, at + moved + 1, width) AS piece").distinct())
    apart = F.levenshtein("left_form", "right_form", edits)
    return (probes.join(indexed, ["size", "i", "piece"]).withColumn("edits", apart).where("edits >= 0")
            .groupBy("left", "right").agg(F.min("edits").alias("edits")))


def one_to_one(pairs: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The pairs accepted in ``order``, each side (``left``, ``right``) used at most once.

    ``order`` must be a total order of the pairs.  A pair that comes first for both of its
    sides is accepted whatever happens elsewhere, so each round accepts all such pairs at
    once and drops those that use their sides; most inputs take a few rounds.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    left = pairs.withColumn("_order", F.struct(*order)).checkpoint()
    accepted = left.limit(0)
    while not left.isEmpty():
        first = [F.min("_order").over(Window.partitionBy(side)) for side in ("left", "right")]
        new = (left.withColumn("_l", first[0]).withColumn("_r", first[1])
               .where((F.col("_order") == F.col("_l")) & (F.col("_order") == F.col("_r"))).drop("_l", "_r").checkpoint())
        accepted = accepted.unionByName(new)
        left = left.join(new.select("left"), "left", "left_anti").join(new.select("right"), "right", "left_anti").checkpoint()
    return accepted.drop("_order")
