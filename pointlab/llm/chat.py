r"""Format conversations as training texts with a loss mask, using only built-in Spark functions.

Each turn is rendered as `<|role|>\ntext</s>\n`. Control strings in a role or text are escaped with a
backslash after their first character, as in `<\/s>`; already escaped ones get one more backslash.
This stops message content from opening or closing a turn, and keeps the escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pointlab.llm.reply_trees import (
    select_top_branches,
    turns_to_reply_trees,
    null_safe_key,
)
from pointlab.llm.tasks import sanitize_text
from pointlab.operators.joins import lookup_join

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus those of other common chat templates that a tokenizer may recognise.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
PAGE_CHARS = 2_048


def format_reply_trees(messages: DataFrame, *, keep: int = 1) -> DataFrame:
    """Format the top `keep` branches of each tree. See `select_top_branches` and `format_branches`.

    `messages` must have the columns `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`.
    """
    return format_branches(messages, select_top_branches(messages, keep))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations (`conv_id`, `turn`, `role`, `text`) by treating each as a single-branch tree."""
    return format_branches(
        turns.withColumn("message_id", col("turn")),
        select_top_branches(turns_to_reply_trees(turns)),
    )


def format_branches(messages: DataFrame, branches: DataFrame) -> DataFrame:
    """Return one row per branch: `conv_id`, `branch`, `branch_score`, the `formatted` text and its `loss_spans`.

    The spans (`start` and exclusive `end`, in code points) cover the text of each assistant turn. A null
    role or text is treated as empty, and text is never truncated. Rows for the same message, including
    duplicates, all become turns at its position, ordered by role and text. Other columns are ignored, and
    empty input gives empty output. Trees can be any size, but each branch must fit in a single row.
    """
    join_keys = {"tree": null_safe_key("conv_id"), "node": null_safe_key("message_id")}
    sanitized = messages.select(
        "conv_id",
        "message_id",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    positions = branches.withColumns(join_keys).drop("conv_id", "message_id")
    turns = lookup_join(
        sanitized.withColumns(join_keys), positions, list(join_keys)
    ).withColumns(
        {
            "head": concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END)),
            "text": escape(col("text")),
        }
    )

    branch_keys = "conv_id", "branch"
    running_window = (
        Window.partitionBy(*branch_keys)
        .orderBy("position", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("head") + F.length("text") + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    formatted_turn = struct("end", concat("head", "text", lit(TURN_END)).alias("turn"))
    span = when(
        col("role") == TRAINED_ROLE,
        struct((col("end") - F.length("text")).alias("start"), "end"),
    )
    return (
        turns.withColumn("end", end)
        .groupBy(*branch_keys)
        .agg(
            any_value("branch_score").alias("branch_score"),
            array_join(sort_array(collect_list(formatted_turn))["turn"], "").alias(
                "formatted"
            ),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, _control_start_pattern("*"), r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    return regexp_replace(text, _control_start_pattern("+") + r"\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""
    pattern = lit(
        f"(?s){re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}"
    )
    return zip_with(
        regexp_extract_all(formatted, pattern, 1),
        regexp_extract_all(formatted, pattern, 2),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss mask span."""

    def extract_span(pages: Column, span: Column) -> Column:
        length = span["end"] - span["start"]
        span_pages = F.slice(
            pages,
            (span["start"] / PAGE_CHARS).cast("int") + 1,
            (length / PAGE_CHARS).cast("int") + 2,
        )
        return unescape(
            substring(
                array_join(span_pages, ""), span["start"] % PAGE_CHARS + 1, length
            )
        )

    # Spark scans from the start of a string to find a code point, so split long texts into pages, once per row.
    paged = array(regexp_extract_all(formatted, lit(f"(?s).{{{PAGE_CHARS}}}+|.++"), 0))
    return transform(
        paged, lambda pages: transform(spans, lambda span: extract_span(pages, span))
    )[0]


def _control_start_pattern(quantifier: str) -> str:
    """Build a regex for a control string's first character. `quantifier` sets how many backslashes follow it."""
    alternatives = (
        rf"{re.escape(string[0])}(?=\\{quantifier}{re.escape(string[1:])})"
        for string in CONTROL_STRINGS
    )
    return f"(?=[{re.escape(''.join(string[0] for string in CONTROL_STRINGS))}])({'|'.join(alternatives)})"
