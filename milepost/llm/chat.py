"""Format conversations as training text, with a loss mask and attachment placeholders.

Each turn is rendered as ``<|start|>role<|message|>content<|end|>``. To prevent injection of markers or placeholders,
control tokens in a role or text are escaped with a backslash after their first character, even if backslashes are
already present there. Removing one backslash restores the original text. All other backslashes are unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)
from tiktoken import Encoding

from milepost.functions import ColumnOrName
from milepost.llm.chat_parts import (
    ATTACHMENT_KINDS,
    PartFlattener,
    PartVisitor,
    special_token,
    run,
)
from milepost.llm.columns import let
from milepost.llm.token_counts import summed_token_count
from milepost.operators.frames import (
    null_safe_join,
    alias_columns,
    with_columns_evaluated_once,
)
from milepost.operators.numbering import with_row_number
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize

START, MESSAGE, END = map(special_token, ("start", "message", "end"))

# Matches the first character of a marker, or of <s>, </s>, [INST] or [/INST], which tokenizers also treat as special.
_CONTROL_TOKEN_START = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"
_SPECIAL_TOKEN_PATTERN = r"<\|[a-z]+\|>"


def escape_control_tokens(text: ColumnOrName) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, _CONTROL_TOKEN_START, r"$1\\")


def unescape_control_tokens(text: ColumnOrName) -> Column:
    """Restore text escaped by `escape_control_tokens`."""
    return regexp_replace(text, _CONTROL_TOKEN_START + r"\\", "$1")


def format_conversations(
    messages: DataFrame,
    flattener: PartVisitor = PartFlattener(),
    target_role: str = "assistant",
    max_turns: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of `chat_parts.PART_SCHEMA`).

    Return one row per conversation with ``n_turns``, ``text``, a ``loss_mask`` over the text parts of `target_role`,
    and ordered ``attachments`` with their ``kind``, ``uri`` and expanded ``n_tokens``. Both arrays hold ``start`` and
    exclusive ``end`` offsets in code points. Conversations longer than `max_turns` have ``is_whole`` set to false and
    are split into rows numbered by ``segment``, so that no task has to hold one entirely in memory.

    Null roles, texts and part arrays are treated as empty, and text is never truncated. Null ids form one conversation.
    Null turns sort first, ties are broken by role and content, and duplicate rows are kept. Other columns are
    ignored, and empty input produces no rows.
    """
    role = coalesce("role", lit(""))
    parts = coalesce("parts", array())
    turns = messages.select(
        "conv_id",
        "turn",
        *alias_columns(role=role, runs=transform(parts, flattener.visit)),
    )
    long_ids = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > max_turns).drop("count")
    )
    short_turns = null_safe_join(
        turns, broadcast_if_small(long_ids), ["conv_id"], "left_anti"
    )
    unsplit = _assemble_segments(
        short_turns.withColumn("segment", lit(0).cast("bigint")),
        target_role,
        is_whole=True,
    )
    if long_ids.isEmpty():
        return unsplit
    long_turns = null_safe_join(
        turns, broadcast_if_small(long_ids), ["conv_id"], "left_semi"
    )
    return unsplit.union(
        _assemble_segments(
            _with_segments(long_turns, max_turns), target_role, is_whole=False
        )
    )


def with_token_count(formatted: DataFrame, tokenizer: Encoding) -> DataFrame:
    """Add ``n_tokens``, the model input length: text tokens, one token per marker, and expanded attachment tokens."""
    attachment_tokens = aggregate(
        "attachments.n_tokens", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    marker_tokens = len((START, MESSAGE, END)) * col("n_turns")
    text_tokens = summed_token_count(split("text", _SPECIAL_TOKEN_PATTERN), tokenizer)
    return formatted.withColumn(
        "n_tokens", text_tokens + marker_tokens + attachment_tokens
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``content`` of each turn, preserving placeholders."""

    def parse_turn(fields: Column) -> Column:
        return struct(
            *alias_columns(
                role=unescape_control_tokens(fields[1]),
                content=unescape_control_tokens(fields[2]),
            )
        )

    turns = array_remove(split(text, rf"\Q{END}\E"), "")
    return transform(
        transform(turns, lambda turn: split(turn, rf"\Q{START}\E|\Q{MESSAGE}\E")),
        parse_turn,
    )


def extract_loss_text() -> Column:
    """Concatenate the unescaped text covered by the loss mask in each row from `format_conversations`."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            substr(col("text"), span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform("loss_mask", extract_span), "")


def _with_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign turns to segments with a range-partitioned sort. Partition id breaks ties to avoid skew on duplicates."""
    sort_keys = ["conv_id", "turn", "role", "runs", "origin"]
    numbered = with_row_number(
        turns.withColumn("origin", spark_partition_id()), sort_keys, "position"
    )
    first_positions = materialize(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    segment = floor((col("position") - col("first")) / max_turns)
    return null_safe_join(
        numbered, broadcast_if_small(first_positions), ["conv_id"]
    ).withColumn("segment", segment)


def _assemble_segments(turns: DataFrame, target_role: str, is_whole: bool) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("turn", "role", "runs")))
    segments = turns.groupBy("conv_id", "segment").agg(
        *alias_columns(n_turns=count("*"), turns=sorted_turns)
    )
    runs = flatten(transform("turns", lambda turn: _build_turn_runs(turn, target_role)))

    def select_runs(kinds: tuple[str, ...], *fields: str) -> Column:
        matching_runs = F.filter("runs", lambda item: item["kind"].isin(*kinds))
        return transform(
            matching_runs,
            lambda item: struct(*(item[name].alias(name) for name in fields)),
        )

    columns = alias_columns(
        is_whole=lit(is_whole),
        text=array_join("runs.text", ""),
        loss_mask=select_runs(("learned",), "start", "end"),
        attachments=select_runs(
            ATTACHMENT_KINDS, "kind", "uri", "start", "end", "n_tokens"
        ),
    )
    return with_columns_evaluated_once(segments, runs=let(runs, _with_offsets)).select(
        "conv_id", "segment", "n_turns", *columns
    )


def _build_turn_runs(turn: Column, target_role: str) -> Column:
    """Build a turn's runs. Adjacent texts are merged before escaping, as together they could form a control token."""

    def merge_or_append(runs: Column, item: Column) -> Column:
        last = element_at(runs, -1)
        combined_run = run("text", text=concat(last["text"], item["text"]))
        merged = array_append(F.slice(runs, 1, size(runs) - 1), combined_run)
        return when(
            (last["kind"] == "text") & (item["kind"] == "text"), merged
        ).otherwise(array_append(runs, item))

    def label_and_escape(item: Column) -> Column:
        kind = when(
            (turn["role"] == target_role) & (item["text"] != ""), "learned"
        ).otherwise("text")
        escaped_run = item.withField("kind", kind).withField(
            "text", escape_control_tokens(item["text"])
        )
        return when(item["kind"] == "text", escaped_run).otherwise(item)

    header = run(
        "marker",
        text=concat(lit(START), escape_control_tokens(turn["role"]), lit(MESSAGE)),
    )
    runs = transform(
        aggregate(turn["runs"], array(header), merge_or_append), label_and_escape
    )
    return array_append(runs, run("marker", text=lit(END)))


def _with_offsets(runs: Column) -> Column:
    def append_offset(offsets: Column, text: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length(text))

    def assign_offsets(offsets: Column) -> Column:
        return transform(
            runs,
            lambda item, i: item.withField("start", offsets[i]).withField(
                "end", offsets[i + 1]
            ),
        )

    return aggregate(runs["text"], array(lit(0)), append_offset, assign_offsets)
