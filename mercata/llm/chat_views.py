"""Render a dialogue once for each of its speakers.

In a speaker's view their own turns are the assistant's, and those are what a
model is trained on; everyone else is a named user.  System turns stay system
turns in every view.  Long dialogues come in parts of bounded length, so that
no task ever holds a whole dialogue of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turn numbers covered by one part of a dialogue.
PART_TURNS = 64
UNKNOWN = "unknown"


def _quoted(text: Column) -> Column:
    """Keep a text from closing or opening a turn by itself."""
    return F.replace(F.replace(text, F.lit("<|im_start|>"), F.lit("<|im_start |>")), F.lit("<|im_end|>"), F.lit("<|im_end |>"))


def speaker_views(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, speaker and part, from rows of (conv_id, turn, role, text).

    ``rendered`` is the part's text.  ``mask`` lists the spans to train on as
    character offsets (start, end) in it: the text and end mark of each turn of
    ``speaker``.  Turns are ordered by number, then speaker, then text; exact
    repeats of a turn count once, turns without a number come first, and a null
    speaker is called unknown.  Null texts are empty.  A dialogue with system
    turns alone has no speaker and no view.

    Texts are shuffled once: what speakers a part is rendered for comes from
    the turns' numbers and roles only.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = turns.select(
        "conv_id",
        F.floor(number / part_turns).alias("part"),
        F.struct(number.alias("turn"), F.coalesce("role", F.lit(UNKNOWN)).alias("who"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    heads = said.select("conv_id", "part", F.col("said.who").alias("speaker"))
    speakers = heads.where("speaker != 'system'").select("conv_id", "speaker").distinct()
    parts = heads.select("conv_id", "part").distinct()
    views = parts.join(speakers, F.expr("true") & parts["conv_id"].eqNullSafe(speakers["conv_id"])).select(parts["conv_id"], "part", "speaker")
    empty = F.lit(None).cast(said.schema["said"].dataType)
    both = said.withColumn("speaker", F.lit(None).cast("string")).unionByName(views.withColumn("said", empty))
    grouped = both.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set("said")).alias("all"), F.array_sort(F.collect_set("speaker")).alias("speakers")
    )
    return _render(grouped.select("conv_id", "part", "all", F.explode("speakers").alias("speaker")))


def _render(views: DataFrame) -> DataFrame:
    who, own = lambda x: x["who"], lambda x: x["who"] == F.col("speaker")
    role = lambda x: F.when(own(x), F.lit("assistant")).when(who(x) == "system", F.lit("system")).otherwise(
        F.concat(F.lit("user name="), _quoted(who(x)))
    )
    pieces = F.transform(
        "all",
        lambda x: F.struct(
            F.concat(F.lit("<|im_start|>"), role(x), F.lit("\n")).alias("head"),
            F.concat(_quoted(x["text"]), F.lit("<|im_end|>")).alias("body"),
            own(x).alias("own"),
        ),
    )
    views = views.withColumn("pieces", pieces)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(x["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.concat(F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "\n"), F.lit("\n")).alias("rendered"),
        F.aggregate("pieces", first, step, lambda s: s["spans"]).alias("mask"),
    )


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the view of each of their speakers."""
    return speaker_views(spark.read.parquet(f"{data_dir}/conversations.parquet"))
