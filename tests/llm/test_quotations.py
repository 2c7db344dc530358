"""Tests for quote-based message threading. All chat messages are synthetic."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortloom.llm import jobs, quotations
from cohortloom.llm.quotations import format_chats, thread_messages
from cohortloom.sources.scratch import new_scratch_folder, scratch_scope
from tests.helpers import local, collect_sorted_rows
from tests.llm.corpus import generate_text

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(params=["short", "long"])
def either_way(request, monkeypatch):
    """Run a test with the default threshold, then with the long-conversation code path forced."""
    if request.param == "long":
        monkeypatch.setattr(quotations, "_SHORT_MESSAGES", 0)


def test_threads_replies_under_quoted_messages(cluttered, either_way):
    messages_df = cluttered(
        MESSAGES_SCHEMA,
        (1, 0, "ann", "Shall we meet on Monday at the harbour? I can bring the maps."),
        (
            1,
            1,
            "bob",
            "On Friday, Ann wrote:\n\n> shall we MEET on Monday\n> at the harbour?\nMonday is bad for me.",
        ),
        (1, 2, "cyd", ">I can bring the maps.\r\nPlease do."),
        (
            1,
            3,
            "ann",
            "> Ann wrote:\n> > I can bring the maps.\n> Monday is bad for me.\nTuesday, then.",
        ),
        (1, 4, "dee", "> From a message that was lost.\n>> Please do.\nAgreed."),
        (1, 5, "bob", "Before\n> A line of some poem.\nand after."),
        (2, 0, "eve", "> Please do.\n> Written only later.\nAnother conversation."),
        (2, 1, "fay", "Written only later."),
    )
    assert collect_sorted_rows(thread_messages(messages_df)) == [
        (
            1,
            0,
            None,
            0,
            None,
            0,
            "ann",
            "Shall we meet on Monday at the harbour? I can bring the maps.",
        ),
        (1, 1, 0, 1, 1, 1, "bob", "Monday is bad for me."),
        (1, 2, 1, 2, 1, 3, "ann", "Tuesday, then."),
        (1, 3, 0, 1, 1, 2, "cyd", "Please do."),
        (1, 4, 3, 2, 2, 4, "dee", "> From a message that was lost.\nAgreed."),
        (1, 5, 4, 3, None, 5, "bob", "Before\n> A line of some poem.\nand after."),
        (
            2,
            0,
            None,
            0,
            None,
            0,
            "eve",
            "> Please do.\n> Written only later.\nAnother conversation.",
        ),
        (2, 1, 0, 1, None, 1, "fay", "Written only later."),
    ]


def test_removes_only_quotes_of_earlier_messages(cluttered, either_way):
    reply_body = "Try:\n```python\n>>> 1 + 1\n> Which version?\n```\nAs Knuth said:\n> Beware of bugs.\n>= 3.8 is needed"
    messages_df = cluttered(
        MESSAGES_SCHEMA,
        (1, 0, "ann", "Which version? It fails\nhere every time."),
        (1, 1, "bob", f"Ann wrote:\n> Which version?\n{reply_body}"),
        (
            1,
            2,
            "cyd",
            "Bob wrote:\n> Ann wrote:\n>> Which version?\n> >>> 1 + 1\n> Not by Bob.\nHm.\n> :-)",
        ),
        (
            1,
            3,
            "dee",
            "> It fails here\n> every time.\n> Mine too. Which version?\nSame.",
        ),
    )
    assert collect_sorted_rows(thread_messages(messages_df), "turn", "text")[1:] == [
        (1, reply_body),
        (2, "> Not by Bob.\nHm.\n> :-)"),
        (3, "> Mine too. Which version?\nSame."),
    ]


@pytest.mark.parametrize(
    ("short", "block_messages"), [(128, 1 << 16), (0, 1 << 16), (0, 7)]
)
def test_random_quote_linking_and_removal_match_reference(
    cluttered, monkeypatch, short, block_messages
):
    monkeypatch.setattr(quotations, "_SHORT_MESSAGES", short)
    monkeypatch.setattr(quotations, "_BLOCK_MESSAGES", block_messages)
    rng, rows, expected = random.Random(9), [], []
    sentences = [f"{generate_text(seed, seed + 1)}." for seed in range(25)]
    for conv_id in range(6):
        source_turns: dict[str, int] = {}
        for turn in range(20):
            quoted_lines, body_lines = rng.sample(
                sentences, rng.randrange(4)
            ), rng.sample(sentences, 2)
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "\n".join([*(f"> {line}" for line in quoted_lines), *body_lines]),
                )
            )
            letter_counts = Counter()
            for line in filter(source_turns.__contains__, quoted_lines):
                letter_counts[source_turns[line]] += sum(map(str.isalpha, line))
            parent = max(
                letter_counts,
                key=lambda source: (letter_counts[source], source),
                default=turn - 1 if turn else None,
            )
            text = "\n".join(
                [
                    *(f"> {line}" for line in quoted_lines if line not in source_turns),
                    *body_lines,
                ]
            )
            expected.append((conv_id, turn, parent, text))
            source_turns |= dict.fromkeys(body_lines, turn)
    threaded_rows = thread_messages(cluttered(MESSAGES_SCHEMA, *rows)).collect()
    turn_by_position = {(row.conv_id, row.position): row.turn for row in threaded_rows}
    actual = (
        (
            row.conv_id,
            row.turn,
            turn_by_position.get((row.conv_id, row.reply_to)),
            row.text,
        )
        for row in threaded_rows
    )
    assert sorted(actual) == expected


@pytest.mark.parametrize("short", [128, 300])
def test_large_random_thread_is_ordered_depth_first(
    cluttered, configured, monkeypatch, short
):
    monkeypatch.setattr(quotations, "_SHORT_MESSAGES", short)
    rng = random.Random(4)
    bodies = [
        f"{generate_text(turn, 12)}. {generate_text(turn + 1000, 12)}."
        for turn in range(300)
    ]
    parents = {
        turn: max(turn - rng.choice([1, 1, 1, 2, 5, 40]), 0) for turn in range(1, 300)
    }
    quotes = {
        turn: textwrap.indent(textwrap.fill(bodies[parent], 30), "> ")
        for turn, parent in parents.items()
    }

    def walk(turn: int) -> list[int]:
        return [
            turn,
            *(
                descendant
                for reply in parents
                if parents[reply] == turn
                for descendant in walk(reply)
            ),
        ]

    expected_order = walk(0)
    rows = [
        (9, turn, "user", f"{quotes.get(turn, '')}\n{body}")
        for turn, body in enumerate(bodies)
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chats = (
            format_chats(thread_messages(cluttered(MESSAGES_SCHEMA, *rows)), "%s: %s\n")
            .toArrow()
            .sort_by("part")
        )
    assert chats["part"].to_pylist() == [0, 1, 2]
    assert "".join(chats["text"].to_pylist()) == "".join(
        f"user: {bodies[turn]}\n" for turn in expected_order
    )
    messages = [message for part in chats["messages"].to_pylist() for message in part]
    assert {
        message["turn"]: expected_order[message["reply_to"]] for message in messages[1:]
    } == parents


def test_deeply_branching_thread_uses_linear_storage(spark):
    # Each even turn has two replies, and the thread continues from the second one.
    turns_df = spark.range(8000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role"
    )
    messages_df = turns_df.selectExpr(
        "*", r"concat('> Note ', (turn - 1) DIV 2 * 2, '\nNote ', turn) AS text"
    )
    with scratch_scope(spark):
        actual = collect_sorted_rows(
            thread_messages(messages_df), "turn", "position", "reply_to", "depth"
        )
        scratch_bytes = sum(
            pq.read_table(file).nbytes
            for file in local(new_scratch_folder(spark, "any")).parent.rglob("part-*")
        )
    assert actual[1:] == [
        (turn, turn, (turn - 1) // 2 * 2, (turn + 1) // 2) for turn in range(1, 8000)
    ]
    assert 0 < scratch_bytes < 2000 * len(actual)


def test_edge_case_rows_are_threaded_exactly_once(cluttered):
    long_text = generate_text(1, 60_000).replace(" a", "\na")
    rows = [
        (1, None, None, None),
        (1, 0, "b", long_text),
        (1, 0, "a", ""),
        (1, 0, "a", ""),
        (1, 1, "a", "in between"),
        (1, 2, "b", textwrap.indent(long_text, "> ")),
        (None, 5, "a", "x"),
        (None, 6, "b", "> x\ny"),
    ]
    threaded_df = thread_messages(cluttered(MESSAGES_SCHEMA, *rows))
    assert collect_sorted_rows(
        threaded_df, "conv_id", "position", "reply_to", "role", "text"
    ) == [
        (None, 0, None, "a", "x"),
        (None, 1, 0, "b", "y"),
        (1, 0, None, None, ""),
        (1, 1, 0, "a", ""),
        (1, 2, 1, "b", long_text),
        (1, 3, 2, "a", "in between"),
        (1, 4, 2, "b", ""),
    ]
    assert (
        format_chats(threaded_df, "[%s|%s]")
        .where("conv_id = 1")
        .first()
        .text.startswith("[unknown|][a|][b|")
    )


def test_quoted_text_distinguishes_messages_without_being_stored(
    cluttered, monkeypatch
):
    monkeypatch.setattr(quotations, "_SHORT_MESSAGES", 0)
    questions = [(1, 0, "ann", "Tea at 4.30?\n\nOr later"), (1, 1, "bob", "Coffee?")]
    answers = [
        (1, 2, "cyd", "> Or\n> later\nYes."),
        (1, 2, "cyd", "> Coffee?\n> Lost words.\nYes."),
    ]
    threaded_df = thread_messages(
        cluttered(MESSAGES_SCHEMA, *questions, *answers, *answers)
    )
    assert collect_sorted_rows(
        threaded_df, "position", "reply_to", "quote_level", "turn"
    ) == [
        (0, None, None, 0),
        (1, 0, None, 1),
        (2, 1, 1, 2),
        (3, 0, 1, 2),
    ]
    stored_contents = str(
        [pq.read_table(local(file)).to_pylist() for file in threaded_df.inputFiles()]
    )
    assert "Yes." in stored_contents and "lost" not in stored_contents.lower()


def test_short_and_long_conversation_paths_return_same_result(cluttered, monkeypatch):
    rng = random.Random(2)
    lines = [
        "",
        "```",
        "Ann wrote:",
        ":-)",
        "One. Two",
        *(f"{generate_text(seed, 3)}." for seed in range(6)),
    ]

    def generate_message() -> str | None:
        message_lines = (
            rng.choice(["", "", "> ", ">> "]) + rng.choice(lines)
            for _ in range(rng.randrange(7))
        )
        return "\n".join(message_lines) or None

    conv_ids = [None, *range(15)]
    turns = [None, *range(12)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turns),
            rng.choice([None, "a"]),
            generate_message(),
        )
        for _ in range(250)
    ]
    messages_df = cluttered(MESSAGES_SCHEMA, *rows, *rows[:30])
    window_result_df = thread_messages(messages_df)
    monkeypatch.setattr(quotations, "_SHORT_MESSAGES", 0)
    join_result_df = thread_messages(messages_df)
    assert window_result_df.dtypes == join_result_df.dtypes
    assert collect_sorted_rows(window_result_df) == collect_sorted_rows(join_result_df)


def test_short_conversations_are_shuffled_once(spark, corpus_dir):
    plan = (
        jobs.chat_transcripts(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange ") == 1


def test_conversations_without_quotes_keep_turn_order_and_use_no_python_udfs(
    spark, corpus_dir, executed_plans
):
    expected: dict[int, str] = {}
    for conv_id, _, role, text in collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/conversations.parquet")
    ):
        expected[conv_id] = (
            f"{expected.get(conv_id, '')}<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    assert (
        dict(
            collect_sorted_rows(
                jobs.chat_transcripts(spark, corpus_dir), "conv_id", "text"
            )
        )
        == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(executed_plans())
    )


def test_empty_input_returns_no_chats(cluttered):
    assert (
        collect_sorted_rows(format_chats(thread_messages(cluttered(MESSAGES_SCHEMA))))
        == []
    )
