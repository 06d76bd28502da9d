"""Chat conversations as training texts of bounded length, with a loss mask.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one window: the system turn, a limited number of
earlier turns for context, then the span's own turns.  Only assistant texts that
are new in a window count for the loss, so each is learnt once.

Turns are marked as ``<|role|>``, a line feed, the text and ``<|end|>`` with a line feed.  Control
strings of this and other common templates that occur inside a text are escaped
reversibly.  Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings after their opening bracket: <|, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_END = "<|end|>\n"

#: Tokens are counted as runs of letters or digits and single marks; each turn's markup adds a few.
_TOKENS = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"
_MARKUP_TOKENS = 8


def escaped(text: Column) -> Column:
    """Put a backslash into each control string, behind its bracket."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _placed_turns(turns: DataFrame, budget: int) -> DataFrame:
    """Turns in order, with the window each is new in and those that repeat it."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before, upto = by_turn.rowsBetween(Window.unboundedPreceding, -1), by_turn.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("n", F.row_number().over(by_turn))
    turns = turns.withColumn("system", (F.col("n") == 1) & (F.col("role") == "system"))
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(_TOKENS)) + _MARKUP_TOKENS)
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    is_long = ~F.col("system") & (F.col("tokens") > budget // 4)
    turns = turns.withColumns(
        {
            "long": is_long,
            "begins": F.coalesce(F.sum(counted).over(before), F.lit(0)),
            "short": F.coalesce(F.sum(F.when(is_long, 0).otherwise(counted)).over(before), F.lit(0)),
            "longs": F.sum(is_long.cast("bigint")).over(upto),
            "system_tokens": F.first(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(upto),
        }
    )
    span = F.struct("longs", "long", F.floor(F.col("short") / (budget // 2)))
    turns = turns.withColumn("span", F.when(~F.col("system"), span))
    opens = ~F.col("system") & ~F.col("span").eqNullSafe(F.lag("span").over(by_turn))
    turns = turns.withColumn("opens", opens)
    turns = turns.withColumn("window", F.greatest(F.sum(F.col("opens").cast("int")).over(upto), F.lit(1)))
    later = Window.partitionBy("conv_id").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("opens"), F.col("begins")), ignorenulls=True).over(later)
    last = F.max("window").over(Window.partitionBy("conv_id"))
    context = following - F.col("begins") <= budget // 4 - F.col("system_tokens")
    own, both = F.array("window"), F.array("window", F.col("window") + 1)
    windows = F.when(F.col("system"), F.sequence(F.lit(1), last)).when(context, both).otherwise(own)
    turns = turns.withColumn("windows", windows)
    return turns.select("conv_id", "n", "role", "text", "tokens", "window", F.explode("windows").alias("at"))


def chat_windows(turns: DataFrame, budget: int = 1024) -> DataFrame:
    """Format conversations of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows.

    Returns ``conv_id``, ``window`` (from 1), ``text``, ``tokens``, ``turns``, ``new_turns`` (the last so many
    turns of the window are new) and ``loss``: start (from 0) and length, in characters, of each
    assistant text to learn.

    A window exceeds ``budget`` tokens only by a turn or system turn longer than a quarter of it.
    Turns go by number, null first, then by role and text, so repeated rows are repeated
    turns.  Null roles and texts count as empty; rows without a conversation form one.
    Other columns are not read.
    """
    empty = F.lit("")
    turns = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    new = F.col("window") == F.col("at")
    turn = F.struct(
        "n",
        head.alias("head"),
        escaped(F.col("text")).alias("body"),
        new.alias("new"),
        (new & (F.col("role") == "assistant")).alias("learn"),
    )
    windows = _placed_turns(turns, budget).groupBy("conv_id", F.col("at").alias("window"))
    windows = windows.agg(F.sort_array(F.collect_list(turn)).alias("held"), F.sum("tokens").alias("tokens"))

    def size(t: Column) -> Column:
        return F.length(t["head"]) + F.length(t["body"]) + len(_END)

    def step(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))
        spans = F.when(t["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + size(t)).alias("at"), spans.alias("spans"))

    none = F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("held", lambda t: F.concat(t["head"], t["body"], F.lit(_END))), "").alias("text"),
        "tokens",
        F.size("held").alias("turns"),
        F.size(F.filter("held", lambda t: t["new"])).alias("new_turns"),
        F.aggregate("held", F.struct(*none), step, lambda s: s["spans"]).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read the new turns and the learnt texts back from formatted windows.

    Returns ``conv_id``, ``window``, ``said`` (array of ``role`` and ``text``), ``learnt`` (array of
    texts) and ``chars`` (length of the formatted text).
    """
    parts = F.split("text", r"<\|end\|>\n", -1)
    new = F.slice(parts, F.col("turns") - F.col("new_turns") + 1, F.col("new_turns"))

    def parse(part: Column) -> Column:
        role = F.regexp_extract(part, r"^<\|([^|]*)\|>\n", 1)
        body = F.substr(part, F.length(role) + F.lit(6))
        return F.struct(F.url_decode(role).alias("role"), unescaped(body).alias("text"))

    learnt = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    said = F.transform(new, parse).alias("said")
    return windows.select("conv_id", "window", said, learnt.alias("learnt"), F.length("text").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its windows hold."""
    said = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    texts = F.struct("window", F.array_join(said, "").alias("said"), F.array_join("learnt", "").alias("learnt"))
    held = read_windows(windows).groupBy("conv_id").agg(
        F.sum(F.size("said")).alias("n_turns"),
        F.sort_array(F.collect_list(texts)).alias("held"),
        F.sum("chars").alias("formatted_chars"),
    )
    learnt = F.array_join("held.learnt", "")
    return held.select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        F.sha2(F.array_join("held.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint"),
    )
