"""Multi-party dialogues as chat training data, once from each participant's seat.

For every participant the dialogue is rendered with that speaker as the assistant and all
others as named users. Only the assistant's own words, and the marker that ends them, are
to be learned; their character range in the rendered dialogue is the mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"
# Turns of one conversation that a single task puts in order.
STRETCH = 1024


def rotate(turns: DataFrame) -> DataFrame:
    """One row for each turn of each perspective, from columns conv_id, turn, role, text.

    Returns conv_id, speaker (whose perspective it is), position (from 0), turn, role
    (system, assistant or user), name (of a user), segment (the rendered turn), start (its
    first character in the dialogue), mask_start and mask_end (the characters to learn, end
    excluded; null outside the assistant's turns). A perspective's segments in the order of
    ``position`` are the whole dialogue.

    A null role speaks as ``unknown``, a null text is empty, and a null turn comes after all
    others. Turns with one number are ordered by role and text, and a repeated row counts
    once. Only the system speaking gives no perspective. Other columns are not read.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("by"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    seats = turns.select(F.col("conv_id").alias("_conv"), F.coalesce("role", F.lit(UNNAMED)).alias("speaker"))
    seats = seats.filter(F.col("speaker") != SYSTEM).distinct()
    role = F.when(F.col("by") == SYSTEM, SYSTEM).when(F.col("by") == F.col("speaker"), "assistant").otherwise("user")
    head = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    seen = (
        said.join(seats, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("role", role)
        .withColumn("name", F.when(F.col("role") == "user", F.col("by")))
        .withColumn("_head", F.length(head))
        .withColumn("segment", F.concat(head, "text", F.lit("<|im_end|>\n")))
        .withColumn("_size", F.length("segment").cast("long"))
        # A long dialogue is measured in stretches of turns; null turns are its last stretch.
        .withColumn("_stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit((1 << 63) - 1)))
    )
    dialogue = ["conv_id", "speaker"]
    earlier = Window.partitionBy(*dialogue).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        seen.groupBy(*dialogue, "_stretch").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_sizes"))
        .select(
            F.col("conv_id").alias("_conv"), F.col("speaker").alias("_speaker"), F.col("_stretch").alias("_at"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_sizes"),
        )
    )
    order = Window.partitionBy(*dialogue, "_stretch").orderBy(F.col("turn").asc_nulls_last(), "by", "text")
    learned = F.col("role") == "assistant"
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("speaker") == F.col("_speaker")) & (F.col("_stretch") == F.col("_at"))
    return (
        seen.drop("_conv").join(before, same)
        .withColumn("position", F.col("_rows") + F.row_number().over(order) - 1)
        .withColumn("start", F.col("_sizes") + F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
        .withColumn("mask_start", F.when(learned, F.col("start") + F.col("_head")))
        .withColumn("mask_end", F.when(learned, F.col("start") + F.col("_size") - 1))
        .select(*seen.select("conv_id", "speaker").columns, "position", "turn", "role", "name", "segment", "start", "mask_start", "mask_end")
    )
