"""Pairs of similar texts by edit distance, found through an index of text pieces.

If at most k edits turn one text into the other and one of them is cut into k + 1 pieces,
some piece is untouched and stands in the other text, moved by at most k characters. So
texts meet only where they share such a piece, and only those pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(texts: DataFrame, length: Column, edits: Column) -> DataFrame:
    """Each text with every piece that a text of ``length`` characters is cut into."""
    cut = lambda i: F.floor(i * F.col("_length") / (F.col("_edits") + 1)).cast("int")
    return (texts.withColumns({"_length": length.cast("int"), "_edits": edits.cast("int")})
            .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_edits"))))
            .withColumns({"_from": cut(F.col("_piece")), "_size": cut(F.col("_piece") + 1) - cut(F.col("_piece"))}))


def similar_texts(left: DataFrame, right: DataFrame, one_in: int = 10) -> DataFrame:
    """All pairs (left_text, right_text, edits) of different texts in the column ``text`` of
    both sides with at most one insertion, deletion or replacement for every ``one_in``
    characters of the longer text. Shorter texts must be equal. NULL and empty texts pair
    with nothing."""
    size = F.char_length("text")
    left = left.where(size > 0).select(F.col("text")).distinct()
    right = right.where(size > 0).select(F.col("text")).distinct()
    # A longer partner may allow more edits than the text's own length.
    allowed = F.explode(F.sequence(F.floor(size / one_in), F.floor(size / (one_in - 1))))
    indexed = (_pieces(right.withColumn("_allowed", allowed), size, F.col("_allowed"))
               .select(F.col("text").alias("right_text"), "_length", "_edits", "_piece",
                       F.substring("text", F.col("_from") + 1, F.col("_size")).alias("_part")))
    partner = F.explode(F.sequence(size - F.floor(size / one_in), F.floor(size * one_in / (one_in - 1))))
    most = F.floor(F.greatest(size, F.col("_partner")) / one_in)
    asked = _pieces(left.withColumn("_partner", partner).where(F.abs(size - F.col("_partner")) <= most), F.col("_partner"), most)
    asked = (asked.withColumns({"_low": F.greatest(F.lit(0), F.col("_from") - F.col("_edits")),
                                "_high": F.least(size - F.col("_size"), F.col("_from") + F.col("_edits"))})
             .where("_low <= _high").withColumn("_at", F.explode(F.sequence("_low", "_high")))
             .select(F.col("text").alias("left_text"), "_length", "_edits", "_piece",
                     F.substring("text", F.col("_at") + 1, F.col("_size")).alias("_part")))
    met = asked.join(indexed, ["_length", "_edits", "_piece", "_part"]).select("left_text", "right_text").distinct()
    longer = F.greatest(F.char_length("left_text"), F.char_length("right_text"))
    return met.withColumn("edits", F.levenshtein("left_text", "right_text")).where(F.col("edits") * one_in <= longer)
