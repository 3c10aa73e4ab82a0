"""Chat conversations as training texts in budgeted windows, with a loss mask.

A turn reads ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed.  Control strings of this and other common templates inside a text
get a backslash behind their first character, and one that already has
backslashes there gets one more, so ``unescape`` restores every text.

Prefix sums of turn tokens cut a conversation into windows.  Each window starts
with the system turn and repeats the latest turns before it, as many as the
history allows.  Only assistant texts that are new in the window are targets of
the loss, so each is learned once.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
MARKER_TOKENS = 4  # what a turn costs besides its text


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def text_tokens(text: Column) -> Column:
    """An upper estimate that needs no vocabulary: one token for every three bytes."""
    return F.ceil(F.octet_length(text) / 3).cast("long")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, n_repeated and loss.

    ``n_repeated`` counts the turns at the window's start that an earlier window
    has too.  ``loss`` lists start and length, in characters of ``text``, of the
    new assistant texts.  A window's new turns take half the budget, or less
    than the budget where the last one crosses the half; a longer turn has a
    window to itself and is kept whole.  A first turn by ``system`` is
    repeated in every window, on top of the budget.

    Turns are ordered by ``turn``, nulls first, and equal numbers by role and
    text; repeated rows are separate turns.  A null text or role is empty.
    Other columns are left out.
    """
    half = budget // 2
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("place", F.row_number().over(whole))
    rows = rows.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
    head = F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n"))
    rows = rows.withColumns({"head": F.length(head), "body": escape(F.col("text"))}).withColumn("shown", F.concat(head, "body", F.lit(END)))
    rows = rows.withColumn("tokens", F.when(F.col("system"), 0).otherwise(text_tokens(F.col("body")) + MARKER_TOKENS))
    rows = rows.withColumns({"sum": F.coalesce(F.sum("tokens").over(before), F.lit(0)), "chars": F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0))})

    recent = Window.partitionBy("conv_id").orderBy("sum").rangeBetween(-history, -1)
    rows = rows.withColumns({
        "opening": F.first(F.when(F.col("system"), F.col("shown")), ignorenulls=False).over(whole.rowsBetween(Window.unboundedPreceding, 0)),
        "recent": F.collect_list(F.when(~F.col("system"), F.struct("place", "shown"))).over(recent),
        "cell": F.floor(F.col("sum") / half),
        "long": F.col("tokens") > half,
    })
    target = F.when(F.col("role") == "assistant", F.struct((F.col("chars") + F.col("head")).alias("start"), F.length("body").alias("length")))
    windows = rows.groupBy("conv_id", "cell", "long").agg(
        F.min(F.struct("place", "chars", "opening", "recent")).alias("first"),
        F.array_sort(F.collect_list(F.struct("place", "shown"))).alias("new"),
        F.array_sort(F.collect_list(target)).alias("targets"),
    )
    opening = F.when(F.col("first.place") > 1, F.col("first.opening"))
    repeated = F.concat(F.coalesce(opening, F.lit("")), F.array_join(F.array_sort("first.recent")["shown"], ""))
    windows = windows.withColumn("repeated", repeated)
    shift = F.length("repeated") - F.col("first.chars")
    return windows.select(
        "conv_id",
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("cell", "long")) - 1).alias("window"),
        F.concat("repeated", F.array_join(F.col("new")["shown"], "")).alias("text"),
        (F.size("first.recent") + F.when(opening.isNotNull(), 1).otherwise(0)).alias("n_repeated"),
        F.transform("targets", lambda t: F.struct((t["start"] + shift).cast("int").alias("start"), t["length"].alias("length"))).alias("loss"),
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, turns (role and text), targets (the texts under the loss mask) and n_chars."""
    shown = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("n_repeated") + 1, F.greatest(F.size(F.split("text", r"<\|im_end\|>\n")) - F.col("n_repeated") - 1, F.lit(0)))
    turns = F.transform(shown, lambda t: F.struct(F.url_decode(F.substring_index(F.substr(t, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"), unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"])))
    parts = F.array_sort(F.collect_list(F.struct("window", turns.alias("turns"), targets.alias("targets"))))
    whole = windows.groupBy("conv_id").agg(parts.alias("parts"), F.sum(F.length("text")).alias("n_chars"))
    return whole.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "n_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and summarise what was read."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.col("n_chars").cast("long").alias("formatted_chars"),
    )
