"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsieve.llm import queries
from reqsieve.llm.conversation_repair import repair_conversations, build_repair_report
from reqsieve.llm.repair_grammar import best_phrase, parse_rows
from tests.llm.support import create_df, add_clashing_columns
from tests.support.tables import assert_rows_equal, collect_records, collect_tuples

SCHEMA = queries.SCHEMAS["conversations"]


def min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the minimum-cost repair.

    Exhaustively tries every edit at each ``(role, text, fault)`` row.
    """

    @cache
    def search(index: int, role_prefix: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else [(10**9, "", ())]
        )
        edits = [
            (2, "I", (new_role, ""), 0)
            for new_role in ("user", "assistant")
            if n_inserted < 3
        ]
        for role, text, fault in rows[index : index + 1]:
            edits.append((3, "D", None, 1))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", (role, text), 1))
                edits += [
                    (2 + bool(fault), "R", (new_role, text), 1)
                    for new_role in ("user", "assistant")
                ]
        for cost, edit_code, turn, step in edits:
            next_prefix = (
                role_prefix + (turn[0][:1] or "?") if turn else role_prefix
            ).replace("uaua", "ua")
            if re.fullmatch("s?(ua)*u?", next_prefix):
                rest = search(index + step, next_prefix, 0 if step else n_inserted + 1)
                candidates.append(
                    (
                        cost + rest[0],
                        edit_code + rest[1],
                        (turn, *rest[2]) if turn else rest[2],
                    )
                )
        return min(candidates)

    return search(0, "", 0)


def brute_force(rows: list[tuple]) -> list[tuple]:
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages, turn_numbers, faults = (
            [turn[2:] for turn in sorted(turns)],
            {turn[1] for turn in turns if turn[0]},
            [],
        )
        for index, (role, text) in enumerate(messages):
            stripped = text.strip(" \t\n\v\f\r")
            fault_flags = {
                "blank": not stripped,
                "duplicate": (role, text) in messages[:index],
                "truncated": stripped[-1:] not in ".!?",
            }
            faults.append(next(filter(fault_flags.get, fault_flags), None))
        cost, audit, repaired = min_cost_repair(
            [(*turn, fault) for turn, fault in zip(messages, faults)]
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report.append(
            (conv_id, n_gaps, *fault_counts, n_illegal_transitions, cost, audit, digest)
        )
    return report


def assert_parsed_like_brute_force(symbols: str) -> None:
    fault_by_symbol = {"-": "blank"} | dict.fromkeys("SUAO", "truncated")
    rows = [(symbol.lower(), "", fault_by_symbol.get(symbol)) for symbol in symbols]
    cell = parse_rows(symbols)
    assert cell[best_phrase(cell)][:2] == min_cost_repair(rows)[:2]


def test_finds_min_cost_repair_for_all_short_conversations():
    for length in (1, 2, 3):
        for symbols in product("suaoSUAO-", repeat=length):
            assert_parsed_like_brute_force("".join(symbols))


@settings(deadline=None)
@given(st.text("suaoSUAO-", min_size=4, max_size=80))
def test_finds_min_cost_repair_for_conversations_exceeding_chart_width(symbols):
    assert_parsed_like_brute_force(symbols)


def test_repair_inserts_deletes_and_relabels_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("tool", "Because."),
    ]
    (row,) = collect_records(
        repair_conversations(
            create_df(
                spark, [(1, 2 * n, *turn) for n, turn in enumerate(messages)], SCHEMA
            )
        )
    )
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (
        4,
        1,
        3,
        7,
        "KIKKDR",
    )
    expected = [
        (0, *messages[0]),
        (None, "user", ""),
        (2, *messages[1]),
        (4, *messages[2]),
        (8, "assistant", "Because."),
    ]
    assert [tuple(turn.values()) for turn in row.turns] == expected


@pytest.mark.parametrize("turns_per_segment", [1_024, 4])
def test_random_and_edge_case_rows_match_brute_force_across_segment_sizes(
    spark, turns_per_segment
):
    rng = random.Random(1)
    rows = [(0, 0, "user", "long " * 200_000), *[(-1, None, "user", "Again.")] * 20]
    roles = ["user", "assistant"] * 5 + ["system", "User", "admin", "", None]
    for conv_id in [None, *range(150)]:
        for turn in range(70 if conv_id == 7 else rng.randint(1, 14)):
            text = rng.choice(
                [
                    None,
                    " \v",
                    "Yes.",
                    "\xa0",
                    f"cut {turn}",
                    *[f"Turn {turn}.", f"Turn {turn}?\n"] * 4,
                ]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([turn] * 8 + [None, 0, -5, 3 * turn]),
                    rng.choice(roles),
                    text,
                )
            )
    rng.shuffle(rows)
    repaired = repair_conversations(
        add_clashing_columns(create_df(spark, rows, SCHEMA), "rows", "segment_no"),
        turns_per_segment,
    )
    assert_rows_equal(build_repair_report(repaired), brute_force(rows))
    assert all(
        len(audit.replace("I", "")) <= turns_per_segment
        for (audit,) in collect_tuples(repaired.select("audit"))
    )


def test_report_handles_empty_conversations(spark):
    repaired = repair_conversations(create_df(spark, [], SCHEMA))
    expected_ids = create_df(spark, [(1,), (1,), (None,)], SCHEMA)
    assert build_repair_report(repaired).isEmpty()
    assert_rows_equal(
        build_repair_report(repaired, expected_ids),
        [(n, *[0] * 6, "", hashlib.sha256().hexdigest()) for n in (1, None)],
    )


def test_sample_data_matches_brute_force(spark, sample):
    assert_rows_equal(
        queries.conversation_repair(spark, sample.dir),
        brute_force(collect_tuples(sample.arrow("conversations"))),
    )
