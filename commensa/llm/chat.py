"""Convert chat logs to training text: repair role sequences at minimum cost and render messages with a template.

Only the roles are sent to Python; the texts are merged and rendered in Spark. Conversations of any length are repaired
optimally by splitting them into parts of bounded size: each part computes a small matrix of state-to-state transition
costs, and those matrices determine the states at the part boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    isnull,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from commensa.llm.documents import let, text_or_empty
from commensa.llm.turn_automaton import ROLES, START, RepairCosts
from commensa.scaling.joins import null_safe_lookup_join
from commensa.scaling.ranking import with_row_number
from commensa.schemas import require_columns
from commensa.scratch import materialize

TURNS_PER_PART = 4096
# Maps alternative role names found in chat logs to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_EDIT_COLUMNS = ["cost", "n_merged", "n_relabelled", "n_inserted"]
_MESSAGES_SCHEMA = (
    "array<struct<role: string, first: int, n_turns: int, continues: boolean>>"
)
_REPAIR_SCHEMA = f"struct<messages: {_MESSAGES_SCHEMA}, {', '.join(f'{name}: long' for name in _EDIT_COLUMNS)}>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, content, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_turns: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in ``(conv_id, turn, role, text)``; other columns are ignored.

    Returns one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns, so usually only part 0. Each row has
    ``n_turns``, the ``messages`` with their role and content, the rendered ``text``, and the repair's ``cost``,
    ``n_merged``, ``n_relabelled`` and ``n_inserted``. Concatenating the parts' texts gives the full conversation;
    ``continues`` marks a message that began in the previous part.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows are dropped, null text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Null or unknown roles are inferred from
    context. Template markers inside a text are escaped by inserting a space, so no text can inject a turn.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "the conversations")
    role_mapping = {**{role: role for role in ROLES}, **ROLE_ALIASES}
    role_lookup = map_from_arrays(
        lit(list(role_mapping)), lit(list(role_mapping.values()))
    )
    turns = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        try_element_at(role_lookup, lower(trim("role"))).alias("role"),
        text_or_empty().alias("text"),
    )
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > part_turns)
        .select("conv_id"),
        "long",
    )
    parts = _group_sorted_turns(
        null_safe_lookup_join(turns, long_conv_ids, "conv_id", "left_anti"), "conv_id"
    )
    parts = parts.withColumns(
        {"part": lit(0), "entry": lit(START), "leave": lit(None).cast("string")}
    )
    if not long_conv_ids.isEmpty():
        long_conv_turns = null_safe_lookup_join(
            turns, long_conv_ids, "conv_id", "left_semi"
        )
        parts = parts.unionByName(_split_into_parts(long_conv_turns, costs, part_turns))

    repaired = parts.withColumn(
        "repair",
        _make_memoized_udf(costs.repair, _REPAIR_SCHEMA)(
            "turns.role", "entry", "leave"
        ),
    )
    repaired = repaired.withColumn(
        "messages",
        _fill_message_content(col("repair.messages"), col("turns.text"), template),
    )
    return repaired.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "messages",
        _render(template).alias("text"),
        *(f"repair.{name}" for name in _EDIT_COLUMNS),
    )


def _group_sorted_turns(turns: DataFrame, *keys: str) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_SORT_COLUMNS))).alias("turns")
    return turns.repartition(*keys).groupBy(*keys).agg(sorted_turns)


def _split_into_parts(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states in the minimum-cost repair."""
    numbered = with_row_number(turns.distinct(), "conv_id", _SORT_COLUMNS, "place")
    part_index = floor((col("place") - 1) / part_turns).cast("int")
    parts = _group_sorted_turns(
        numbered.withColumn("part", part_index), "conv_id", "part"
    )
    transition_costs = _make_memoized_udf(costs.crossing_costs, "array<array<double>>")(
        "turns.role"
    )
    parts = materialize(parts.withColumn("crossing", transition_costs), "chat-parts")

    join_parts_udf = _make_memoized_udf(
        costs.join_parts, "array<struct<entry: string, leave: string>>"
    )
    boundary_states = (
        parts.groupBy("conv_id")
        .agg(sort_array(collect_list(struct("part", "crossing"))).alias("parts"))
        .select(
            "conv_id",
            posexplode_outer(join_parts_udf("parts.crossing")).alias("part", "states"),
        )
        .select("conv_id", "part", "states.*")
    )
    return null_safe_lookup_join(
        parts.drop("crossing"), boundary_states, ["conv_id", "part"]
    )


def _make_memoized_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per distinct row in a batch, as most chats share role sequences."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_memoized(*columns: pa.Array) -> pa.Array:
        cached_func = cache(func)
        return pa.array(
            [
                cached_func(*row)
                for row in zip(
                    *(_to_hashable(column.to_pylist()) for column in columns)
                )
            ],
            arrow_type,
        )

    return apply_memoized


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _fill_message_content(
    message_plans: Column, texts: Column, template: ChatTemplate
) -> Column:
    """Build each planned message's content by concatenating its turns' texts and escaping template markers."""

    def build_message(plan: Column, texts: Column) -> Column:
        message_texts = array_remove(
            F.slice(texts, plan["first"] + 1, plan["n_turns"]), ""
        )
        content = array_join(message_texts, template.between_turns)
        for marker in filter(None, (template.opening, template.closing)):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return struct(
            plan["role"].alias("role"),
            content.alias("content"),
            plan["continues"].alias("continues"),
        )

    return let(
        texts,
        lambda bound_texts: transform(
            message_plans, lambda plan: build_message(plan, bound_texts)
        ),
    )


def _render(template: ChatTemplate) -> Column:
    """Render a part's messages. Closing a message is deferred until the next opens, as the next part may extend it."""
    closing = lit(f"{template.closing}\n")

    def render_message(message: Column, index: Column) -> Column:
        prev_closing = when((index > 0) | (col("entry") != START), closing)
        header = concat_ws(
            "", prev_closing, lit(template.opening), message["role"], lit("\n")
        )
        separator = when(message["content"] != "", template.between_turns)
        return concat_ws(
            "",
            when(message["continues"], separator).otherwise(header),
            message["content"],
        )

    return concat_ws(
        "", transform("messages", render_message), when(col("leave").isNull(), closing)
    )
