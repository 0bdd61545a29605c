"""Chat formatting from event logs: fold the events of each conversation, then render it for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.llm.columns import computed_once

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this template and of other widespread ones.  None may survive inside a text.
CONTROL = (
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>",
    "<|end_header_id|>", "<|begin_of_text|>", "<|end_of_text|>", "<|system|>", "<|user|>", "<|assistant|>", "<|end|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<bos>", "<eos>", "<pad>", "<unk>",
    "<start_of_turn>", "<end_of_turn>",
)
#: Events that start a text anew; any other kind adds to it.
RESTARTS = ("message", "edit", "regenerate")
#: The role whose texts are learned.
LEARNED = "assistant"

_TAILS = "|".join(sorted({"".join(f"\\x{ord(c):02x}" for c in token[1:]) for token in CONTROL}))
_BROKEN = rf"(?=(?:{_TAILS}))"


def escape(text: Column) -> Column:
    r"""Break every control string by a backslash after its first character.

    One that already has backslashes there gets one more, so :func:`unescape`
    restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_BROKEN}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_BROKEN}", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event-sourced conversations: conv_id, turn, part, role, text.

    ``events`` has conv_id, seq (order of the log), turn, kind, role and text.
    ``message`` starts a message at its turn.  ``delta`` adds text to the latest
    message of the turn, ``edit`` replaces its text.  ``regenerate`` replaces it
    too and also drops the messages of later turns logged before it, since they
    answered the old text.  Deltas after an edit or a regeneration continue the
    new text.

    Two ``message`` events of one turn are two messages, told apart by ``part``.
    Events of equal seq are taken in the order message, regenerate, edit, delta,
    then by role and text.  A NULL kind counts as ``message``, a NULL text as
    empty; the role is the first one given, or NULL.  NULL ids form one
    conversation.  A conversation becomes one text in the end, so its events
    meet in one task; conversations are spread by their id.
    """
    kind = F.coalesce(F.col("kind"), F.lit("message"))
    place = F.array_position(F.array(*map(F.lit, ("message", "regenerate", "edit"))), kind)
    log = events.select(
        "conv_id", "seq", "turn", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"),
        F.when(place == 0, F.lit(9)).otherwise(place).alias("place"),
    )
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "place", "role", "text")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = log.withColumns({
        "part": F.sum(F.when(F.col("kind") == "message", 1).otherwise(0)).over(so_far),
        "at": F.row_number().over(in_turn),
    })
    whole = Window.partitionBy("conv_id", "turn", "part")
    restart = F.max(F.when(F.col("kind").isin(*RESTARTS), F.col("at"))).over(whole)
    named = numbered.withColumns({"restart": F.coalesce(restart, F.lit(0)), "begun": F.min("seq").over(whole)})
    entry = F.struct("at", "role", F.when(F.col("at") >= F.col("restart"), F.col("text")).otherwise("").alias("text"))
    messages = (
        named.groupBy("conv_id", "turn", "part")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.first("begun").alias("begun"),
            F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"),
        )
        .select(
            "conv_id", "turn", "part", "begun", "redone",
            F.get(F.filter(F.transform("entries", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
            F.array_join(F.transform("entries", lambda e: e["text"]), "").alias("text"),
        )
    )
    before = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("redone", F.max("redone").over(before))
        .where(F.col("redone").isNull() | (F.col("begun") > F.col("redone")))
        .select("conv_id", "turn", "part", "role", "text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists the start and length, in characters from 0, of every
    assistant text in ``formatted``; loss is taken on these alone.  Control
    strings inside roles and texts are escaped.  Roles are lower case by
    convention and compared as they are; a NULL role is written empty.
    """
    role = F.coalesce("role", F.lit(""))
    pieces = computed_once(
        messages.select("conv_id", "turn", "part", role.alias("role"), "text"),
        head=F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)),
        body=escape(F.col("text")),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "part", "role", "body")
    length = F.length("head") + F.length("body") + len(TURN_END)
    end = F.sum(length.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = pieces.withColumns({"at": F.row_number().over(order), "end": end})
    span = F.struct(
        (F.col("end") - len(TURN_END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")
    )
    piece = F.struct(
        "at", F.concat("head", "body", F.lit(TURN_END)).alias("text"), F.when(F.col("role") == LEARNED, span).alias("span")
    )
    return (
        placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
            F.array_compact(F.transform("pieces", lambda p: p["span"])).alias("loss_spans"),
        )
    )


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda t, i: i > 0)

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|im_sep\|>", 2)
        body = F.get(halves, F.lit(1))
        text = F.substring(body, F.lit(1), F.length(body) - len(TURN_END))
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))),
        "",
    )


def as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as an event log with one ``message`` event a row."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text"
    )


def format_report(conversations: DataFrame) -> DataFrame:
    """Render every conversation and digest what is read back from the rendered text."""
    rendered = render(fold_events(as_events(conversations)))
    read = computed_once(
        rendered,
        turns=parse(F.col("formatted")),
        learned=learned_text(F.col("formatted"), F.col("loss_spans")),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
