"""Formats conversations for training, with a loss mask that selects assistant responses.

Control strings in roles and message text are escaped so that a message can't inject a turn
boundary. Escaping inserts a backslash after the control string's first character and doubles
existing backslashes, so it is always reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrail.llm.reply_trees import select_best_paths


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    ``reserved`` lists additional strings that a tokenizer would treat as special tokens.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings
        first_characters = {control[:1] for control in controls}
        for control in controls:
            # Reject control strings that escaping could miss or that could span a text boundary.
            if (
                len(control) < 2
                or "\\" in control
                or first_characters & set(control[1:])
            ):
                raise ValueError(f"{control!r} can't be told from the text around it")
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All strings that must be escaped inside a turn."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes. Null becomes an empty string."""
        pattern = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), f"(?s)(?={pattern})(.)", r"$1\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, n_branches: int = 1
) -> DataFrame:
    """Format the top ``n_branches`` paths of each reply tree, as ranked by ``select_best_paths``.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``. Each span
    holds the ``start`` and ``length``, in UTF-8 bytes, of a message text whose role is in the
    template's ``loss_roles``. Null roles and texts are treated as empty strings, and empty input
    returns no rows. Trees can be any size, but each selected path becomes a single row and must fit
    in memory.
    """
    path_cols = ("conv_id", "branch", "branch_score")
    role = template.escape(F.col("role"))
    text = template.escape(F.col("text"))
    turns = select_best_paths(messages, n_branches).select(
        *path_cols,
        "depth",
        F.concat(F.lit(template.turn_start), role, F.lit(template.text_start)).alias(
            "head"
        ),
        text.alias("body"),
        F.col("role").isin(list(template.loss_roles)).alias("learned"),
    )
    rendered = F.concat("head", "body", F.lit(template.turn_end))
    length = F.octet_length("body")
    end = F.sum(F.octet_length(rendered)).over(
        Window.partitionBy(*path_cols).orderBy("depth")
    )
    start = end - length - len(template.turn_end.encode())
    span = F.when(
        F.col("learned"), F.struct(start.alias("start"), length.alias("length"))
    )
    rendered_turns = turns.select(
        *path_cols, "depth", rendered.alias("rendered"), span.alias("span")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "rendered")))
    return rendered_turns.groupBy(*path_cols).agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        content = F.substring_index(turn, template.turn_end, 1)
        role, text = (
            F.substring_index(content, template.text_start, side) for side in (1, -1)
        )
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    segments = F.split(formatted, re.escape(template.turn_start))
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    def extract_spans(raw_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = F.substring(
                raw_bytes, (span["start"] + 1).cast("int"), span["length"]
            )
            return ChatTemplate.unescape(span_bytes.cast("string"))

        return F.transform(loss_spans, decode_span)

    # Wrap in a single-element array so Spark copies the bytes once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss-span text in formatted output."""
    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(
            extract_loss_span_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
