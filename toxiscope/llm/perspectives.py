"""Render each dialogue once per participant, with that speaker in the assistant's seat."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxiscope.operators.ranking import rank_within_groups

#: Roles that frame a dialogue and take no part in it.
FRAMING = ("system", "tool")
UNNAMED = "unnamed"
TURNS_PER_SAMPLE = 64


def _standing_instructions(turns: DataFrame, size: int) -> DataFrame:
    """System turns from before the preceding part, by conv_id and part: the latest ``size`` of them."""
    systems = rank_within_groups(turns.where("role = 'system' and part is not null"), ["conv_id"], ["rank"], "number")
    # A system turn stands until ``size`` later ones have taken its place.
    later = systems.select(F.col("conv_id").alias("in"), (F.col("number") - size).alias("replaces"), F.col("part").alias("until"))
    ends = turns.groupBy(F.col("conv_id").alias("of")).agg(F.max("part").alias("end")).where("end > 1")
    standing = systems.join(ends, F.col("conv_id").eqNullSafe(F.col("of"))).join(
        later, F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("number") == F.col("replaces")), "left")
    first, last = F.col("part") + 2, F.least(F.col("until") + 1, F.col("end"))
    return standing.where(first <= last).select(
        "conv_id", F.explode(F.sequence(first, last)).alias("part"), F.struct("rank", "role", "text").alias("turn")
    ).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def rotate_perspectives(conversations: DataFrame, turns_per_sample: int = TURNS_PER_SAMPLE) -> DataFrame:
    """Training samples from conversations (conv_id, turn, role, text), one per participant.

    The speaker whose sample it is becomes the assistant, all others are users with their
    names; ``system`` and ``tool`` turns keep their role.  Only the assistant's words (and
    its end mark) are trained on: ``trained`` holds their character ranges in the rendered
    text, end exclusive.  Long dialogues are cut into parts of ``turns_per_sample`` turns, so
    no group grows with a dialogue; a participant gets the parts they speak in.  The turns of
    the part before, and the latest ``turns_per_sample`` system turns from before that, lead
    each part as context that is not trained on.

    Returns conv_id, part, speaker, n_turns (with the context), text and trained.  Repeated rows count once and
    turns with equal numbers are ordered by role and text.  A null text is empty, a null role
    an unnamed user without a sample, and null turn numbers come first, in a part of their own
    (null).  Marks in the texts are broken up so that they can't end a turn.
    """
    start, end = "<|im_start|>", "<|im_end|>"
    clean = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.replace(F.coalesce("role", F.lit(UNNAMED)), F.lit("<|"), F.lit("< |")), "\\s+", "_")
    turns = conversations.select("conv_id", "turn", name.alias("role"), clean.alias("text")).distinct()
    ranked = rank_within_groups(turns.withColumn("placed", F.col("turn").isNotNull()), ["conv_id", "placed"],
                                ["turn", "role", "text"]).withColumn(
        "part", F.when(F.col("placed"), F.floor((F.col("rank") - 1) / turns_per_sample)))
    own = ranked.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias("turns"))
    before = own.select(F.col("conv_id").alias("b_conv"), (F.col("part") + 1).alias("b_part"), F.col("turns").alias("b_turns"))
    standing = _standing_instructions(ranked, turns_per_sample).toDF("s_conv", "s_part", "s_turns")
    samples = own.join(before, F.col("conv_id").eqNullSafe(F.col("b_conv")) & (F.col("part") == F.col("b_part")), "left").join(
        standing, F.col("conv_id").eqNullSafe(F.col("s_conv")) & (F.col("part") == F.col("s_part")), "left")
    speakers = F.array_except(F.transform("turns", lambda t: t["role"]), F.array(*map(F.lit, (*FRAMING, UNNAMED))))
    context = F.concat(F.coalesce("s_turns", F.array()), F.coalesce("b_turns", F.array()))
    seated = samples.select("conv_id", "part", F.concat(context, "turns").alias("turns"), F.size(context).alias("n_context"),
                            F.explode(speakers).alias("speaker"))

    def header(turn):
        role = (F.when(turn["role"] == F.col("speaker"), F.lit("assistant"))
                .when(turn["role"].isin(*FRAMING), turn["role"])
                .otherwise(F.concat(F.lit("user name="), turn["role"])))
        return F.concat(F.lit(start), role, F.lit("\n"))

    pieces = F.transform("turns", lambda t, i: F.struct(
        header(t).alias("header"), F.concat(t["text"], F.lit(end)).alias("body"),
        ((t["role"] == F.col("speaker")) & (i >= F.col("n_context"))).alias("trained")))
    cut = seated.select("conv_id", "part", "speaker", pieces.alias("pieces"))
    nothing = F.expr("named_struct('at', 0L, 'ranges', cast(array() as array<struct<start:bigint,end:bigint>>))")

    def measure(done, piece):
        begin = done["at"] + F.length(piece["header"])
        stop = begin + F.length(piece["body"])
        ranges = F.when(piece["trained"], F.concat(done["ranges"], F.array(F.struct(begin.alias("start"), stop.alias("end")))))
        return F.struct((stop + 1).alias("at"), ranges.otherwise(done["ranges"]).alias("ranges"))

    return cut.select(
        "conv_id", "part", "speaker", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "\n").alias("text"),
        F.aggregate("pieces", nothing, measure)["ranges"].alias("trained"))
