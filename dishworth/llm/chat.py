"""Format conversations for training as text segments with loss flags."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    regexp_replace,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishworth.llm.chat_template import (
    ESCAPE,
    INSTRUCTION_TEMPLATE,
    START,
    ChatTemplate,
)
from dishworth.storage.workspace import materialize

STRETCH_TURNS = 1024

_SUMMARY_FIELDS = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_problems bigint, is_complete boolean
"""


def format_turns(
    conversations: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format and validate rows of `conv_id`, `turn`, `role` and `text` with a chat template.

    Each input row produces one row with `conv_id`, a zero-based `position`, and `segments`, each a
    `text` with a `loss` flag. Concatenating them in order gives the formatted conversation.
    `problem` is `unknown_role`, `out_of_order` or null, and `completes` flags a last turn that ends
    in a final state. Invalid turns are still formatted, and the state machine continues from their
    role. Other input columns are ignored.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicates are preserved. Rows with a null id form one conversation. Long
    conversations are distributed across tasks in chunks of STRETCH_TURNS turn numbers. `stretch` is
    the chunk key, and `is_split` flags the rows of conversations that span multiple chunks.
    """
    turns = _with_states(conversations)
    role, state = col("role"), col("state")
    is_allowed = lit(False)
    for from_state, allowed_roles in template.transitions.items():
        is_allowed |= (state == from_state) & role.isin(*allowed_roles)
    problem = when(~role.isin(*template.roles), "unknown_role").when(
        ~is_allowed, "out_of_order"
    )
    return turns.select(
        "conv_id",
        "position",
        _render_segments(template).alias("segments"),
        problem.alias("problem"),
        (col("is_last") & role.isin(*template.final_states)).alias("completes"),
        "stretch",
        "is_split",
    )


def _with_states(conversations: DataFrame) -> DataFrame:
    """Add each turn's position and preceding state, sharing only aggregates between chunks."""
    # A struct join key is null-safe: unlike plain columns, null fields compare equal.
    chunk_key = struct("conv_id", expr(f"turn div {STRETCH_TURNS}").alias("number"))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(chunk_key.alias("stretch"), "turn", role, text)

    conv_window = Window.partitionBy("stretch.conv_id")
    running_window = conv_window.orderBy(asc_nulls_last("stretch.number"))
    n_rows = col("rows")
    chunk_stats = turns.groupBy("stretch").agg(
        count("*").alias("rows"),
        F.max(struct("turn", "role"))["role"].alias("last_role"),
    )
    entry_states = chunk_stats.select(
        "stretch",
        lag("last_role", 1, START).over(running_window).alias("entry_state"),
        (F.sum(n_rows).over(running_window) - n_rows).alias("rows_before"),
        F.sum(n_rows).over(conv_window).alias("all_rows"),
        (count("*").over(conv_window) > 1).alias("is_split"),
    )

    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    position = col("rows_before") + row_number().over(chunk_window) - 1
    return turns.join(materialize(entry_states).hint("merge"), "stretch").withColumns(
        {
            "conv_id": col("stretch.conv_id"),
            "position": position,
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
            "is_last": position == col("all_rows") - 1,
        }
    )


def _render_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    first_chars = re.escape("".join(token[0] for token in template.controls))
    control_pattern = "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        for token in template.controls
    )

    def escape(col_name: str) -> Column:
        backslashes_escaped = replace(col_name, lit(ESCAPE), lit(2 * ESCAPE))
        return regexp_replace(
            backslashes_escaped, f"(?=[{first_chars}])(?:{control_pattern})", r"$0\\"
        )

    opening, separator, closing = template.other_marks
    segments = array(
        *map(
            make_segment, (opening, escape("role"), separator, escape("text"), closing)
        )
    )
    for name, role in template.roles.items():
        role_segments = array(
            make_segment(role.opening),
            make_segment(escape("text"), role.is_learned),
            make_segment(role.closing, role.is_learned and template.learns_closing),
        )
        segments = when(col("role") == name, role_segments).otherwise(segments)
    bos_segment = when(col("position") == 0, array(make_segment(template.beginning)))
    return concat(bos_segment.otherwise(array()), segments)


def parse_and_summarize(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_turns` and summarize each conversation for round-trip checks.

    `turns_sha256` hashes each parsed turn's role and text, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text included in the loss. Partial digests can't be
    merged, so each conversation streams through a single task, one batch of turns at a time.
    """
    schema = StructType.fromDDL(_SUMMARY_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        conversations = groupby(turns, itemgetter("conv_id"))
        summaries = (
            _summarize_conversation(conv_id, conv_turns, template)
            for conv_id, conv_turns in conversations
        )
        while summary_batch := list(islice(summaries, 4096)):
            yield pa.RecordBatch.from_pylist(summary_batch, arrow_schema)

    # Unlike repartition, a window avoids a shuffle if rows are already partitioned by its key.
    chunk_position = row_number().over(
        Window.partitionBy("stretch").orderBy("position")
    )
    unsplit = formatted.where("NOT is_split").withColumn("position", chunk_position)
    split = formatted.where("is_split").repartition("conv_id")
    sorted_unsplit, sorted_split = (
        df.sortWithinPartitions("conv_id", "position") for df in (unsplit, split)
    )
    return sorted_unsplit.mapInArrow(summarize_partition, schema).union(
        sorted_split.mapInArrow(summarize_partition, schema)
    )


def _summarize_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_problems"), 0)
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        stats["formatted_chars"] += len(formatted)
        stats["n_problems"] += turn["problem"] is not None
        stats["is_complete"] = turn["completes"]
        for role, text in template.parse(formatted):
            stats["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for text in (
            template.unescape(segment["text"])
            for segment in turn["segments"]
            if segment["loss"]
        ):
            stats["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | stats | digests
