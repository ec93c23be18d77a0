"""Tests for chat windowing against a reference implementation. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import as_dicts, values
from tunelens.llm.chat import (
    WindowBudget,
    conversation_digests,
    format_conversations,
    parse_windows,
)

BUDGET = WindowBudget(tokens=90, history_turns=2, history_tokens=40, segment_turns=16)


def reference_windows(turns, budget):
    """Yield (1-based position of the first new turn, context turns, new turns) for each window."""

    def count_tokens(window_turns):
        return sum(len(text) + 5 for _, text in window_turns)

    system = turns[:1] if turns[0][0] == "system" else []
    start = 0
    while start < len(turns):
        prefix = system if start else []
        history_start = start
        stop = start + 1
        while (
            history_start > max(len(system), start - budget.history_turns)
            and count_tokens(turns[history_start - 1 : start]) <= budget.history_tokens
            and count_tokens(prefix + turns[history_start - 1 : stop]) <= budget.tokens
        ):
            history_start -= 1
        while stop < len(turns) and stop % budget.segment_turns:
            if count_tokens(prefix + turns[history_start : stop + 1]) > budget.tokens:
                break
            stop += 1
        yield start + 1, prefix + turns[history_start:start], turns[start:stop]
        start = stop


@pytest.mark.parametrize("is_sliced", [False, True])
def test_windows_match_reference_implementation(spark, request, is_sliced):
    if is_sliced:
        request.getfixturevalue("small_slices")
    rng, rows, expected = random.Random(0), [], []
    for conv_id, length in enumerate([1, 1, 2, 15, 16, 16, 17, 17, 40, 300]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], k=length
        )
        turns = [
            (role, rng.choice("é😀x") * rng.choice([0, 3, 9, 20, 99])) for role in roles
        ]
        rows += [(conv_id, 10 * position, *turn) for position, turn in enumerate(turns)]
        for first_turn, context_turns, new_turns in reference_windows(turns, BUDGET):
            window_turns = context_turns + new_turns
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n"
                for role, content in window_turns
            )
            num_tokens = sum(len(content) + 5 for _, content in window_turns)
            targets = [content for role, content in new_turns if role == "assistant"]
            expected.append(
                (
                    conv_id,
                    first_turn,
                    text,
                    num_tokens,
                    len(context_turns),
                    targets,
                    num_tokens > 90,
                )
            )

    shuffled = table(spark, "conversations", rng.sample(rows, len(rows)))
    windows = as_dicts(format_conversations(shuffled, BUDGET, F.length))
    for row in windows:
        row["loss_spans"] = [
            row["text"][s["start"] :][: s["length"]] for s in row["loss_spans"]
        ]
    assert values(windows, *windows[0]) == expected


def test_text_and_role_cannot_inject_special_tokens(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "assistant",
        "$1",
        "%",
        " +",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)]
    turns = [(rng.choice(["assistant", text]), text) for text in texts]
    rows = [(0, position, *turn) for position, turn in enumerate(turns)]
    windows = parse_windows(
        format_conversations(table(spark, "conversations", rows), BUDGET)
    )
    windows = sorted(windows.collect(), key=lambda window: window.first_turn)
    assert [tuple(turn) for window in windows for turn in window.turns] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(window.loss_text for window in windows) == assistant_text
    assert all(w.text.count("<|") == 2 * (w.n_repeated + len(w.turns)) for w in windows)


def test_edge_case_rows_round_trip_without_python_udfs(spark, capsys):
    long_text = "many words " * 50_000
    rows = [(1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, None, "first")]
    rows += [
        (None, 0, "user", "x"),
        (1, 3, "assistant", None),
        *[(1, 4, "assistant", long_text)] * 2,
    ]
    conflicting_cols = dict.fromkeys(
        ["tokens", "place", "turns", "system"], F.lit("mine")
    )
    turns = table(spark, "conversations", rows).withColumns(conflicting_cols)
    digests = conversation_digests(format_conversations(turns))
    transcript = (
        "\nfirst\nuser\na\nuser\nb\nassistant\n\n" + f"assistant\n{long_text}\n" * 2
    )
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text * 2)
    ]
    assert [tuple(row)[:5] for row in digests.collect()] == [
        (1, 6, hashes[0], 2 * len(long_text), hashes[1])
    ]
    digests.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_no_windows(spark):
    assert format_conversations(table(spark, "conversations", [])).collect() == []
