"""Chat formatting: conversations as training texts of bounded length.

Prefix sums of the turns' token counts cut a conversation into spans of whole
turns.  Each span becomes one window, which repeats the system turn and a
limited part of the turns before it, so that the model sees their context.
The loss mask marks the assistant texts that are new in a window; repeated
ones are context only, so every assistant text is learned once.  All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
# Tokens of the marks around a turn, at most.
TURN_MARKS = 8
BEGIN, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every `<|`, so that no text holds a control string.

    Existing backslashes between the two characters are kept, and `unescape`
    takes exactly one out again.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_count(text: Column) -> Column:
    """Estimated tokens: pieces of up to four letters, digits, and other marks one by one."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}|[^\s\p{L}\p{N}]"))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, tokens, segments.

    turns: conv_id, turn, role, text, one row per turn, ordered by turn; equal
    turn numbers are ordered by role and text, and repeated rows stay.  Null
    roles and texts count as empty.  segments lists the window's turns: place
    in the conversation (from 1), role, start and length of the escaped text
    in `text` (code points, from 0), whether the turn repeats an earlier
    window's, and whether its text is under the loss mask.

    A window has at most `budget` tokens, of which up to `history` repeat
    earlier turns, except where the system turn and one turn alone are
    longer: turns are never cut.
    """
    own = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows_of_turns = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 own.alias("said")) \
        .withColumn("tokens", (token_count(F.col("said")) + TURN_MARKS).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    rows = rows_of_turns.withColumn("place", F.row_number().over(in_order)) \
        .withColumn("until", F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    # Turns that end in the same stretch of `step` tokens share a span.  With
    # the part of its first turn before the stretch a span has under two
    # steps, unless a turn is longer than a step; such a turn is on its own.
    step = max((budget - history) // 2, 1)
    rows = rows.withColumn("span", 2 * F.floor((F.col("until") - 1) / step)
                           + (F.col("tokens") <= step).cast("int")) \
        .withColumn("since", F.col("until") - F.col("tokens"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    opens = F.coalesce(F.col("span") != F.lag("span").over(by_place), F.lit(True))
    rows = rows.withColumn("opens", opens) \
        .withColumn("window", F.sum(F.col("opens").cast("long")).over(by_place) - 1)
    # The windows that begin within `history` tokens after a turn's begin repeat it.
    later = Window.partitionBy("conv_id").orderBy("since").rangeBetween(1, history)
    rows = rows.withColumn("followers", F.collect_list(F.when(F.col("opens"), F.col("window"))).over(later))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    placed = rows.withColumn("in_window", F.explode(F.concat(
        F.array("window"), F.when(system, F.array().cast("array<bigint>")).otherwise(F.col("followers")))))
    spans = placed.select("conv_id", F.col("in_window").alias("window"),
                          _turn(F.col("place"), F.col("window") != F.col("in_window"), F.col("tokens"),
                                F.col("role"), F.col("said")).alias("written")) \
        .groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("written")).alias("turns"))
    # The system turn opens every window of its conversation.
    first = F.min(F.struct("turn", "role", "said", "tokens"))
    systems = rows_of_turns.groupBy(F.col("conv_id").alias("of_conv")).agg(first.alias("first")) \
        .where("first.role = 'system'") \
        .select("of_conv", _turn(F.lit(1), F.lit(True), F.col("first.tokens"), F.col("first.role"),
                                 F.col("first.said")).alias("system_turn"))
    whole = spans.join(systems, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").withColumn(
        "turns", F.when(F.col("system_turn").isNull() | (F.col("turns")[0]["place"] == 1), F.col("turns"))
        .otherwise(F.concat(F.array("system_turn"), "turns")))
    return _written(whole)


def _turn(place: Column, repeated: Column, tokens: Column, role: Column, said: Column) -> Column:
    """A turn as it stands in a window: its header line and its escaped text."""
    return F.struct(place.cast("int").alias("place"), repeated.alias("repeated"), tokens.alias("tokens"),
                    role.alias("role"), F.concat(F.lit(BEGIN), _header(role), F.lit("\n")).alias("head"),
                    escape(said).alias("body"))


def _header(role: Column) -> Column:
    """The role on one line, with backslashes and line feeds escaped."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _written(spans: DataFrame) -> DataFrame:
    """Join each span's turns to one text and note where their bodies lie in it."""
    after = len(END) + 1
    size = F.expr(f"transform(turns, t -> length(t.head) + length(t.body) + {after})")
    segments = F.expr(f"""
        aggregate(sizes, named_struct('at', 0L, 'starts', cast(array() as array<bigint>)),
                  (a, x) -> named_struct('at', a.at + x, 'starts', array_append(a.starts, a.at)),
                  a -> transform(arrays_zip(turns, a.starts), z -> named_struct(
                      'place', z.turns.place, 'role', z.turns.role,
                      'start', z.starts + length(z.turns.head), 'length', cast(length(z.turns.body) as bigint),
                      'repeated', z.turns.repeated,
                      'target', z.turns.role = 'assistant' and not z.turns.repeated)))""")
    return spans.withColumn("sizes", size).select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "").alias("text"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["tokens"]).alias("tokens"),
        segments.alias("segments"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns that `format_windows` wrote, read back from its texts.

    One row per turn: conv_id, place, role, text, target (the text is under
    the loss mask).  Repeated turns are left out.
    """
    return windows.select("conv_id", F.col("text").alias("formatted"), F.explode("segments").alias("s")) \
        .where("not s.repeated") \
        .select("conv_id", "s.place", "s.role",
                unescape(F.substring("formatted", F.col("s.start") + 1, F.col("s.length"))).alias("text"), "s.target")


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations and sum up each one from the formatted texts.

    Per conversation: conv_id, n_turns, turns_sha256 (of role, line feed, text,
    line feed for each turn), loss_chars and loss_sha256 (of the text under the
    loss mask, in order and unescaped), formatted_chars, n_windows.
    """
    windows = format_windows(turns, budget, history)
    rows = windows.select("conv_id", F.length("text").alias("chars"), F.col("text").alias("formatted"),
                          F.filter("segments", lambda s: ~s["repeated"]).alias("own")) \
        .select("conv_id", "chars", F.transform("own", lambda s: F.struct(
            s["place"].alias("place"), s["role"].alias("role"), s["target"].alias("target"),
            unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])).alias("text"))).alias("own"))
    whole = rows.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"),
        F.flatten(F.array_sort(F.collect_list("own"))).alias("own"))
    loss = F.array_join(F.transform(F.filter("own", lambda t: t["target"]), lambda t: t["text"]), "")
    said = F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("own").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        loss.alias("loss"), "formatted_chars", "n_windows") \
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_windows")
