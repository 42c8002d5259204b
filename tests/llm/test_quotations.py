"""Tests for quote-based reply threading. All chat turns are synthetic."""

import random

from millwatch.llm.quotations import link_replies, parse_message, build_transcripts
from millwatch.llm.reply_trees import compute_reply_order
from tests.llm.corpus import sort_rows, random_text, collect_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_replies_to_quoted_messages(spark):
    turns = [
        "Is the lathe free? The mill is broken.",
        "Kim wrote:\n> is the LATHE\n> free\n\nYes, until noon.",
        "> The mill is broken.\nSince when?",
        "Sam wrote:\r\n> Kim wrote:\r\n> > Is the lathe free? The mill is broken.\r\n> Yes, until noon.\r\nThanks!",
        "> Nobody said this.\n> Bye.\nYou are welcome.",
        "Bye.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(turns)] + [
        (2, 0, "user", "> Since when?\nHello.")
    ]
    linked_df = link_replies(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert collect_sorted_tuples(
        linked_df,
        "conv_id",
        "position",
        "message",
        "reply_to",
        "depth",
        "quoted",
        "untraced",
        "text",
    ) == [
        (1, 0, 1, None, 0, [], 0, turns[0]),
        (1, 1, 2, 1, 1, [1], 0, "Yes, until noon."),
        (1, 2, 4, 2, 2, [1, 2], 0, "Thanks!"),
        (1, 3, 5, 4, 3, [], 2, "You are welcome."),
        (1, 4, 6, 5, 4, [], 0, "Bye."),
        (1, 5, 3, 1, 1, [1], 0, "Since when?"),
        (2, 0, 1, None, 0, [], 1, "Hello."),
    ]
    [last_page] = (
        build_transcripts(linked_df, page_messages=4).filter("page = 1").collect()
    )
    assert last_page.messages == [("user", "Bye."), ("user", "Since when?")]


def test_handles_edge_case_messages(spark):
    long_text = random_text(0, 30_000)
    rows = [
        (1, None, None, None),
        (1, 0, "b", long_text),
        (1, 0, "b", long_text),
        (1, 0, "a", ""),
        (1, 1, "a", f">{long_text}"),
    ]
    messages_df = spark.createDataFrame(
        [*rows, (None, 0, "a", "lost")], MESSAGES_SCHEMA
    ).selectExpr("*", "0 AS message")
    assert collect_sorted_tuples(
        link_replies(messages_df), "position", "turn", "role", "text", "quoted"
    ) == [
        (0, None, None, "", []),
        (1, 0, "a", "", []),
        (2, 0, "b", long_text, []),
        (3, 1, "a", "", [3]),
    ]
    assert link_replies(messages_df.limit(0)).count() == 0


def test_code_blocks_and_comparisons_are_not_parsed_as_quotes():
    text = "She wrote:\n```\n>>> 2 > 1\n```\n\n\n\nSo 2 > 1."
    assert parse_message(text).text == text


def test_multi_block_conversation_is_ordered_depth_first(spark, slice_rows):
    slice_rows(40)
    rng = random.Random(0)
    parents = {
        1: None,
        **{n: rng.choice([1, n - 1, rng.randrange(1, n)]) for n in range(2, 121)},
    }

    def traverse_depth_first(message, depth):
        yield message, depth
        for reply in [child for child in parents if parents[child] == message]:
            yield from traverse_depth_first(reply, depth + 1)

    edges = [(5, *edge) for edge in parents.items()]
    replies_df = spark.createDataFrame(
        edges, "conv_id long, message long, reply_to long"
    )
    expected = [
        (5, message, position, depth)
        for position, (message, depth) in enumerate(traverse_depth_first(1, 0))
    ]
    assert collect_sorted_tuples(
        compute_reply_order(replies_df, block_messages=16)
    ) == sort_rows(expected)
