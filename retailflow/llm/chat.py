"""Format conversations as training windows with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Windows of about SPAN_TOKENS of new turns repeat up to HISTORY_TOKENS of the turns before them.
SPAN_TOKENS = 1024
HISTORY_TOKENS = 256
TURN_OVERHEAD = 4
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows "<" or "[" in the control strings of common chat templates.
_CONTROL = r"(\||/?s>|/?SYS>>|/?INST\])"
_BLOCK = 1024


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per window: conv_id, window, n_new, n_tokens, new_from, text, targets.

    `turns` has one row per turn: conv_id, turn, role, text.  A turn is written as
    <|im_start|>role, a line break, its text and <|im_end|> with a line break.  Control strings
    inside texts get a backslash after their first character (one more if there are
    some), so a text can never open or close a turn; `unescaped` takes it out again.

    Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each
    window is one span, after the conversation's system turn and the latest
    turns that fit into the history budget.  `new_from` is where the new turns begin in
    the text.  `targets` lists (start, length) of the new assistant texts, in code points; repeated
    ones are masked, so every assistant text is trained on once.

    Null texts and roles are empty.  Turns are ordered by turn, then role and text, with
    nulls first; repeated rows are separate turns.  Rows with a null conv_id
    form one conversation.  Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = _with_prefix_sums(rows.withColumn("tokens", _tokens("text") + TURN_OVERHEAD))
    placed = placed.withColumn("window", F.floor(F.col("before") / SPAN_TOKENS))
    span = Window.partitionBy("conv_id", "window")
    placed = placed.withColumn("next_start", F.max(F.col("before") + F.col("tokens")).over(span))

    new = placed.withColumn("part", F.lit(2))
    following = F.floor(F.col("next_start") / SPAN_TOKENS)
    history = (placed.where((F.col("next_start") - F.col("before") <= HISTORY_TOKENS) & (following > F.col("window")))
               .withColumn("window", following).withColumn("part", F.lit(1)))
    windows = placed.groupBy("conv_id", "window").agg(F.min("before").alias("window_start"))
    system = placed.where((F.col("before") == 0) & (F.col("role") == SYSTEM_ROLE)).drop("window", "part")
    retained = (windows.withColumnRenamed("conv_id", "id").join(system, F.col("id").eqNullSafe(F.col("conv_id")))
                .where(F.col("window_start") - F.col("before") > HISTORY_TOKENS).withColumn("part", F.lit(0)))
    columns = ["conv_id", "window", "part", "before", "role", "text", "tokens"]
    return _written(new.select(columns).union(history.select(columns)).union(retained.select(columns)))


def _tokens(text: str) -> Column:
    """An estimate that needs no vocabulary: word pieces of six letters, three digits, or one other sign."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]")).cast("bigint")


def _with_prefix_sums(rows: DataFrame) -> DataFrame:
    """Add `before`, the tokens of all earlier turns, summed first within blocks of turns."""
    rows = rows.withColumn("block", F.floor(F.col("turn") / _BLOCK))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select(F.col("conv_id").alias("id"), F.col("block").alias("b"),
                           earlier(Window.partitionBy("conv_id").orderBy("block")).alias("block_start"))
    inside = earlier(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    return (rows.withColumn("inside", inside)
            .join(blocks, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("block").eqNullSafe(F.col("b")))
            .withColumn("before", F.col("block_start") + F.col("inside"))
            .drop("id", "b", "block", "block_start", "inside"))


def _written(turns: DataFrame) -> DataFrame:
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    body = escaped(F.col("text"))
    turn = F.struct("part", "before", F.concat(head, body, F.lit(END)).alias("text"), F.length(head).alias("head"),
                    F.length(body).alias("size"), (F.col("role") == TARGET_ROLE).alias("target"))
    whole = turns.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("n_tokens"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))

    def step(state: Column, t: Column) -> Column:
        here = F.array(F.struct((state["at"] + t["head"] + 1).alias("start"), t["size"].alias("length")))
        found = F.when(t["target"] & (t["part"] == 2), F.concat(state["found"], here)).otherwise(state["found"])
        return F.struct((state["at"] + F.length(t["text"])).alias("at"), found.alias("found"))

    repeated = F.filter("turns", lambda t: t["part"] < 2)
    return whole.select(
        "conv_id", "window", (F.size("turns") - F.size(repeated)).alias("n_new"), "n_tokens",
        (F.length(F.array_join(F.transform(repeated, lambda t: t["text"]), "")) + 1).alias("new_from"),
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"),
        F.aggregate("turns", start, step, lambda s: s["found"]).alias("targets")).where("n_new > 0")  # else history of the last turn


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read the formatted windows back: one row per conversation with checksums of its turns and targets.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn), loss_chars and
    loss_sha256 (all text under the loss mask), formatted_chars.
    """
    windows = format_conversations(turns)
    written = F.filter(F.split(F.substr("text", "new_from"), r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        cut = F.instr(t, F.lit("\n"))
        role = F.url_decode(F.substr(t, F.lit(len(START) + 1), cut - len(START) - 1))
        return F.concat(role, F.lit("\n"), unescaped(F.substr(t, cut + 1)), F.lit("\n"))

    target = F.transform("targets", lambda s: unescaped(F.substr("text", s["start"], s["length"])))
    read = windows.select("conv_id", "window", F.size(written).alias("n"), F.length("text").alias("chars"),
                          F.array_join(F.transform(written, turn), "").alias("turns"), F.array_join(target, "").alias("loss"))
    joined = lambda name: F.array_join(F.transform("windows", lambda w: w[name]), "")
    return (read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"),
                                        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                    F.length(joined("loss")).cast("bigint").alias("loss_chars"), F.sha2(joined("loss"), 256).alias("loss_sha256"),
                    "formatted_chars"))
