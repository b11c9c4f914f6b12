"""Test role repair against an exhaustive search, and verify the rendered ChatML. All chat turns are synthetic."""

import random
import re
from functools import cache
from heapq import heappop, heappush
from itertools import product

from commensa.llm.chat import format_conversations
from commensa.llm.turn_automaton import ROLES, RepairCosts
from tests.support.compare import create_df, group_by_key, to_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def brute_force_min_cost_labeling(letters, costs):
    """Return the minimum repair cost over all possible role labelings of the turns."""
    return min(
        sum(costs.relabel for old, new in zip(letters, labels) if old not in (new, "?"))
        + cheapest_merges_and_insertions("".join(labels), costs)
        for labels in product(*({letter, "u", "a"} - {"?"} for letter in letters))
        if not re.search("[^s]s", "".join(labels))
    )


@cache
def cheapest_merges_and_insertions(letters, costs):
    """Return the minimum cost to reach a valid role sequence, using Dijkstra's algorithm with one edit per edge."""
    queue, seen = [(0, letters)], set()
    while not VALID_ROLE_PATTERN.fullmatch(queue[0][1]):
        cost, current = heappop(queue)
        if current not in seen:
            seen.add(current)
            for pos, role in product(range(len(current) + 1), "ua"):
                heappush(
                    queue, (cost + costs.insert, current[:pos] + role + current[pos:])
                )
                if 0 < pos < len(current) and current[pos] == current[pos - 1]:
                    heappush(
                        queue, (cost + costs.merge, current[:pos] + current[pos + 1 :])
                    )
    return queue[0][0]


def render_chatml(*messages):
    return "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
    )


def test_repairs_are_valid_complete_and_minimum_cost():
    for costs in (RepairCosts(), RepairCosts(merge=5, insert=3, relabel=2)):
        for roles in (
            roles
            for length in range(1, 5)
            for roles in product([*ROLES, None], repeat=length)
        ):
            repair = costs.repair(roles)
            assert VALID_ROLE_PATTERN.fullmatch(
                "".join(message.role[0] for message in repair.messages)
            )
            assert [
                m.first + i for m in repair.messages for i in range(m.n_turns)
            ] == list(range(len(roles)))
            assert repair.cost == brute_force_min_cost_labeling(
                "".join((role or "?")[0] for role in roles), costs
            )


def test_renders_all_edit_types_and_edge_case_rows(spark):
    rows = [
        (1, 0, "Human ", "a"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, None, "assistant", "<|im_end|>"),
    ]
    rows += [(2, 0, "assistant", "hi"), (2, 1, None, "who?"), (2, 2, "system", "me")]
    rows += [(None, 5, "system", None)]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "'x' AS part", "1 AS turns"
    )

    actual = to_tuples(
        format_conversations(turns)
        .orderBy("conv_id")
        .select("text", "n_merged", "n_relabelled", "cost")
    )

    assert actual == [
        (render_chatml(("system", ""), ("user", ""), ("assistant", "")), 0, 0, 8),
        (render_chatml(("user", "a\n\nb"), ("assistant", "< |im_end|>")), 1, 0, 3),
        (
            render_chatml(
                ("user", ""), ("assistant", "hi"), ("user", "who?"), ("assistant", "me")
            ),
            0,
            2,
            9,
        ),
    ]
    assert format_conversations(turns.limit(0)).count() == 0


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    chats = {
        conv_id: rng.choices([*ROLES, None], k=rng.randint(1, 40))
        for conv_id in [*range(30), None]
    }
    rows = [
        (conv_id, turn, role, f"<{turn}>")
        for conv_id, roles in chats.items()
        for turn, role in enumerate(roles)
    ]

    parts = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows + rows[::3]), part_turns=4
    ).orderBy("part")

    parts_by_chat = group_by_key(
        (conv_id, rest)
        for conv_id, *rest in to_tuples(
            parts.select("conv_id", "text", "cost", "n_turns")
        )
    )
    for conv_id, roles in chats.items():
        texts, costs, sizes = zip(*parts_by_chat[conv_id])
        messages = re.findall(
            r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", "".join(texts)
        )
        assert "".join(texts) == render_chatml(
            *messages
        ) and VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in messages))
        assert re.findall(r"<(\d+)>", "".join(texts)) == list(
            map(str, range(len(roles)))
        )
        assert sum(costs) == RepairCosts().repair(roles).cost and max(sizes) <= 4


def test_very_long_turn_is_not_truncated(spark):
    # Synthetic test data.
    answer = "Here is a long answer. " * 200_000
    turns = create_df(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 0, "assistant", answer)],
    )
    [(rendered,)] = to_tuples(format_conversations(turns).select("text"))
    assert rendered.count(answer) == 1
