"""Build one chat training example per assistant turn, with all preceding turns as context.

Turns are formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent control token injection,
a backslash is inserted wherever ``<`` is followed by zero or more backslashes and ``|``. All other
text is unchanged. Roles are URL-encoded. Both encodings are lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    greatest,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from aftergale.functions.columns import ColumnOrName, explode_range
from aftergale.operators.tables import repartition_for_fanout

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Output size is quadratic in conversation length, so examples are built in blocks of this size,
# distributed across tasks.
EXAMPLES_PER_BLOCK = 64


def expand_prefix_targets(turns: DataFrame, keep_tail: bool = False) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``example`` (zero-based), ``n_turns``, the formatted ``text``, the final
    reply's code point offsets ``loss_start`` and ``loss_end``, and ``is_last``. With ``keep_tail``,
    a conversation that does not end with a reply gets an extra example containing all its turns and
    an empty loss span; otherwise those trailing turns are dropped.

    Null texts and roles are treated as empty, and text is never truncated. Rows are ordered by
    ``turn`` (nulls last), then role and text; duplicate rows are kept as repeated turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are dropped, and empty input gives empty
    output. A task holds one conversation at a time, which is no larger than its last example.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    entry = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    ordered = turns.groupBy("conv_id").agg(
        sort_array(collect_list(entry)).alias("turns")
    )

    def is_example_end(n_turns: Column) -> Column:
        is_reply = element_at("turns", n_turns)["role"] == TRAINED_ROLE
        return is_reply | lit(keep_tail) & (n_turns == size("turns"))

    conversations = ordered.select(
        "conv_id",
        transform("turns", _render_turn).alias("rendered"),
        F.filter(sequence(lit(1), size("turns")), is_example_end).alias("ends"),
    )
    last_block = greatest(floor((size("ends") - 1) / EXAMPLES_PER_BLOCK), lit(0))
    blocks = conversations.withColumn("block", explode_range(0, last_block.cast("int")))
    return _build_examples(repartition_for_fanout(blocks, "conv_id", "block"))


def loss_text() -> Column:
    """Return the unescaped reply in an example's loss span."""
    length = col("loss_end") - col("loss_start")
    return _unescape(substr("text", col("loss_start") + 1, length))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    turns = split(formatted, re.escape(TURN_END))
    return transform(array_remove(turns, ""), parse_turn)


def _build_examples(blocks: DataFrame) -> DataFrame:
    block_offset = col("block") * EXAMPLES_PER_BLOCK
    example_ends = F.slice("ends", block_offset + 1, EXAMPLES_PER_BLOCK)
    targets = blocks.select("*", posexplode(example_ends).alias("nth", "n_turns"))
    example_idx = block_offset + col("nth")
    prefixes = targets.select(
        "conv_id",
        example_idx.alias("example"),
        "n_turns",
        array_join(F.slice("rendered", 1, col("n_turns")), "").alias("text"),
        element_at("rendered", col("n_turns")).alias("target"),
        (example_idx == size("ends") - 1).alias("is_last"),
    )
    header = f"{TURN_START}{TRAINED_ROLE}\n"
    reply_length = F.length("target") - len(header + TURN_END)
    loss_length = when(col("target").startswith(header), reply_length).otherwise(0)
    loss_end = F.length("text") - len(TURN_END)
    loss_span = {"loss_start": loss_end - loss_length, "loss_end": loss_end}
    examples = prefixes.withColumns(loss_span)
    return examples.select(
        "conv_id", "example", "n_turns", "text", *loss_span, "is_last"
    )


def _render_turn(turn: Column) -> Column:
    role = url_encode(turn["role"])
    text = _escape(turn["text"])
    return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")
