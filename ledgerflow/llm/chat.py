"""Chat transcripts from logged conversations, without the snapshots that longer ones contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved
from ledgerflow.sources.tables import read_feed

TURN_START, TURN_END = "<|start|>", "<|end|>"
# A conversation's key: its id, or for a turn without one a hash of the turn.
KEY = ("conv_id", "lone")


def keyed(turns: DataFrame) -> DataFrame:
    """The turns with the key of their conversation."""
    lone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(F.lit(0))
    return turns.select("conv_id", lone.alias("lone"), "turn", "role", "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``position`` in the conversation, the conversation's ``turns``, and
    two 64-bit hashes of the conversation up to and including it.

    The prefix hash is the running exclusive-or of a hash of each turn with its position, so one
    window over the conversation computes all of them.  Rows that repeat a turn count once.
    """
    ordered = Window.partitionBy(*KEY).orderBy("turn", "role", "text")
    same = [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in ("turn", "role", "text")]
    new = (F.row_number().over(ordered) == 1) | ~(same[0] & same[1] & same[2])
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    said = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return (turns.withColumn("_new", new)
            .withColumn("position", F.sum(F.col("_new").cast("int")).over(upto))
            .withColumn("_a", F.when(F.col("_new"), F.xxhash64(F.lit(1), *said)).otherwise(F.lit(0)))
            .withColumn("_b", F.when(F.col("_new"), F.xxhash64(F.lit(2), *said)).otherwise(F.lit(0)))
            .select(*KEY, "_new", "position",
                    F.max("position").over(Window.partitionBy(*KEY)).alias("turns"),
                    F.bit_xor("_a").over(upto).alias("hash_a"), F.bit_xor("_b").over(upto).alias("hash_b"))
            .where("_new").drop("_new"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer conversation begins with.

    Conversations compare by the roles and texts of their turns in order.  Of equal ones the
    smallest id stays; ``snapshots`` counts them.
    """
    prefixes = saved(turn_prefixes(turns), "turn-prefixes")
    place = ["position", "hash_a", "hash_b"]
    whole = (prefixes.where("position = turns").groupBy(*place)
             .agg(F.min(F.struct(F.col("conv_id").isNull(), *KEY)).alias("least"), F.count(F.lit(1)).alias("snapshots")))
    begun = prefixes.where("position < turns").select(*place).distinct()
    return whole.join(begun, place, "left_anti").select("least.conv_id", "least.lone", "snapshots")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order as a single training text."""
    turn = F.struct("turn", "role", "text")
    said = F.array_distinct(F.sort_array(F.collect_list(turn)))
    shown = F.transform("said", lambda t: F.concat(
        F.lit(TURN_START), F.coalesce(t["role"], F.lit("")), F.lit("\n"),
        F.coalesce(t["text"], F.lit("")), F.lit(TURN_END)))
    return (turns.groupBy(*KEY).agg(said.alias("said"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.array_join(shown, "\n").alias("text")))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A chat service that logs the whole conversation after every answer leaves many snapshots of
    it; only the longest is kept.  Turns sort by number, then role and text; missing values sort
    first and render as nothing, and a turn without a conversation id is a conversation of its
    own.  Other columns are ignored.
    """
    turns = keyed(turns)
    kept = maximal_conversations(turns).select(*KEY)
    same = turns["conv_id"].eqNullSafe(kept["conv_id"]) & (turns["lone"] == kept["lone"])
    return render(turns.join(kept, same, "left_semi"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return collapse_snapshots(read_feed(spark, tables_dir, "conversations"))
