"""Convert chat logs to training text: replay each conversation's events into its final messages, then render them.

A log has the columns conv_id, turn, seq, kind, role and text. Events are applied to their turn in `seq` order:

    message      starts a message with a role and a text, which may be empty
    delta        appends streamed text to the turn's latest message
    edit         replaces that message's text
    regenerate   discards its text and starts again, usually followed by deltas
    delete       removes it

Replay and rendering use only built-in functions and a single shuffle. The log is partitioned by conversation and by
sections of TURNS_PER_SECTION turns, so even a very long conversation never ends up in a single task or row.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    when,
)

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_SECTION = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as `start`, the role, `separator`, the text and `end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every marker
    and `reserved` string. This prevents a text from injecting a turn, and is reversed by removing those backslashes.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a rendered conversation."""
        for turn in formatted.split(self.start)[1:]:
            role, _, text = turn.removesuffix(self.end).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one `message` event per row."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "cast(NULL AS long) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def section_of_turn() -> Column:
    """Return the turn's section. A log already partitioned by conv_id and this column replays without a shuffle."""
    return expr(f"turn div {TURNS_PER_SECTION}")


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final messages: conv_id, section, turn, `message` (its number within the turn), role and text.

    Events of a turn that share a `seq` are redeliveries, deduplicated by keeping the first by kind, role and text.
    Events with a null `seq` are all kept and applied last, in that same order. Events before a turn's first `message`
    form a message of their own. A message takes the first non-null role of its events. Null roles and texts become
    empty strings; a null conv_id or turn is a regular key value. Unknown event kinds and extra columns are ignored.
    """
    valid_events = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id",
            "turn",
            "seq",
            "kind",
            "role",
            coalesce("text", lit("")).alias("text"),
        )
        .withColumn("section", section_of_turn())
        .repartition("conv_id", "section")
    )
    keys = ["conv_id", "section", "turn"]
    kind = col("kind")
    precedence = array_position(lit(list(EVENT_KINDS)), kind)
    seq_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("seq"), precedence, "role", "text"
    )
    running = seq_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        valid_events.withColumn("again", col("seq") == lag("seq").over(seq_window))
        .filter("again IS NOT TRUE")
        .withColumns(
            {
                "step": count("*").over(running),
                "message": count_if(kind == "message").over(running),
            }
        )
    )
    last_reset = F.max(when(kind != "delta", col("step")).otherwise(0)).over(
        Window.partitionBy(*keys, "message")
    )
    live_events = sort_array(
        collect_list(when(col("stands"), struct("step", "kind", "text")))
    )
    return (
        numbered.withColumn("stands", col("step") >= last_reset)
        .groupBy(*keys, "message")
        .agg(
            min_by("role", when(isnotnull("role"), col("step"))).alias("role"),
            live_events.alias("events"),
        )
        .filter("events[0].kind != 'delete'")
        .selectExpr(
            *keys,
            "message",
            "coalesce(role, '') AS role",
            "array_join(events.text, '') AS text",
        )
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    learn_end: bool = False,
) -> DataFrame:
    """Render one row per conversation and section: conv_id, section, `formatted` and `loss_spans`.

    Expects the output of `replay_events`. Messages are ordered by turn, nulls last; concatenating the sections in the
    same order gives the full conversation. Loss spans are (start, end) offsets in code points that cover the texts of
    `loss_role`, including their end markers if `learn_end` is set.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.withColumns(
        {"opening": header, "body": template.escape(col("text"))}
    )
    turns = turns.withColumn("rendered", concat("opening", "body", lit(template.end)))
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "message"
    )
    body_end = col("stop") - len(template.end)
    loss_end = col("stop") if learn_end else body_end
    span = struct((body_end - length("body")).alias("start"), loss_end.alias("end"))
    return (
        turns.withColumn("stop", F.sum(length("rendered")).over(section_window))
        .groupBy("conv_id", "section")
        .agg(
            array_join(
                sort_array(collect_list(struct("stop", "rendered")))["rendered"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("role") == loss_role, span))).alias(
                "loss_spans"
            ),
        )
    )
