import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns, generate_text
from trackmill.llm.quotations import format_conversations, link_replies

# All messages are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
LONG_TEXT = ".\n".join(generate_text(i, 12) for i in range(5000))

# turn -> (text, expected parent turn, expected content with quotes stripped or None if unchanged)
THREAD = {
    0: ("Shall we meet on Friday? The hall is free.\nBring the maps.", None, None),
    1: (
        "On Monday, Ann wrote:\r\n> shall we MEET\r\n> on Friday?\r\n\r\nFriday suits me.",
        0,
        "Friday suits me.",
    ),
    2: (
        "> > Shall we meet on Friday? The hall is free.\n> Friday suits me.\nNot me.",
        1,
        "Not me.",
    ),
    3: (">The hall is free.\nIs it?\n>Bring the maps.\nI will.", 0, "Is it?\nI will."),
    4: (
        ">> Bring the maps.\n> This message was lost on the way. I will.\nWho wrote that?",
        0,
        "Who wrote that?",
    ),
    5: (
        "> Words from a book that nobody here has written.\nA fine line, a > b.",
        None,
        "A fine line, a > b.",
    ),
    6: ("> Not me.\n\n> Who wrote that?", 4, ""),
    7: ("> Something said later.\nToo early.", None, "Too early."),
    8: ("Something said later.", None, None),
    9: (None, None, ""),
    10: ("", None, ""),
    11: (LONG_TEXT, None, None),
    12: (f"> {LONG_TEXT.splitlines()[-1]}\nRead to the end.", 11, "Read to the end."),
    13: ("> Not me.\n\n> I will.\nA tie.", 3, "A tie."),
    None: ("> Read to the end.\nUndated.", 12, "Undated."),
}


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (1, 1, None)
        for turn, (text, _, _) in THREAD.items()
    ]
    rows.append((2, 5, "user", "> Bring the maps.\nElsewhere."))
    linked = link_replies(
        make_df_with_conflicting_columns(spark, rows, MESSAGES_SCHEMA)
    ).collect()
    turn_by_id = {row.message_id: row.turn for row in linked}
    expected = [
        (conv_id, turn, parent, text if content is None else content)
        for conv_id in (1, None)
        for turn, (text, parent, content) in THREAD.items()
    ]
    actual = [
        (row.conv_id, row.turn, turn_by_id.get(row.reply_to), row.content)
        for row in linked
    ]
    assert_same_rows(actual, [*expected, (2, 5, None, "Elsewhere.")])
    first_thread = [
        row for row in linked if (row.conv_id, turn_by_id[row.thread_id]) == (1, 0)
    ]
    positions = sorted((row.place, row.turn, row.depth) for row in first_thread)
    assert positions == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 3, 1),
        (4, 4, 1),
        (5, 2, 2),
        (6, 6, 2),
        (7, 13, 2),
    ]


def get_reply_links(spark, turns) -> list[tuple]:
    linked = link_replies(
        make_df_with_conflicting_columns(
            spark, [(1, turn, "user", text) for turn, text in turns], MESSAGES_SCHEMA
        )
    ).collect()
    turn_by_id = {row.message_id: row.turn for row in linked}
    return [(row.turn, turn_by_id.get(row.reply_to)) for row in linked]


def test_full_quote_disambiguates_messages_with_shared_text(spark):
    footer = generate_text(0, 80)
    turns = [
        (0, f"Tell a story. {footer}", None),
        (1, f"Once upon a time. {footer}", None),
        (2, f"> Once upon a time. {footer}\nContinue.", 1),
        (3, "> Continue.\nThere was a fox.", 2),
        (4, "> There was a fox.\nContinue.", 3),
        (5, ">> There was a fox.\n> Continue.\nIt ran off.", 4),
        (6, "> It ran off.\nContinue.", 5),
        (7, ">> There was a fox.\n> Continue.\nIt stayed.", 4),
        (8, "> Continue.\nThe end.", 6),
        (8, "Continue.", None),
    ]
    assert_same_rows(
        get_reply_links(spark, [turn[:2] for turn in turns]),
        [turn[::2] for turn in turns],
    )


def test_links_to_latest_duplicate_across_partitions(plain_session):
    turns = [
        (i, f"> Continue.\nNumber {i}." if i % 2 else "Continue.") for i in range(200)
    ]
    assert_same_rows(
        get_reply_links(plain_session, turns),
        [(i, i - 1 if i % 2 else None) for i in range(200)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_deep_and_wide_threads_are_chunked_without_python_udfs(spark):
    deep = [(1, i, "user", f"> Number {i - 1}.\nNumber {i}.") for i in range(70)]
    wide = [
        (2, 0, None, "Hello."),
        *((2, i, "user", f"> Hello.\nNumber {i}.") for i in range(1, 70)),
    ]
    conversations_df = format_conversations(
        link_replies(
            make_df_with_conflicting_columns(spark, deep + wide, MESSAGES_SCHEMA)
        ),
        max_messages=50,
    )
    turns = [f"<|im_start|>user\nNumber {i}.<|im_end|>\n" for i in range(70)]
    wide_first_part = "<|im_start|>unknown\nHello.<|im_end|>\n" + "".join(turns[1:50])
    second_parts = [(conv_id, 1, 20, "".join(turns[50:])) for conv_id in (1, 2)]
    assert_same_rows(
        conversations_df.select("conv_id", "part", "n_messages", "chat"),
        [(1, 0, 50, "".join(turns[:50])), (2, 0, 50, wide_first_part), *second_parts],
    )
    assert "Python" not in conversations_df._jdf.queryExecution().toString()


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            link_replies(make_df_with_conflicting_columns(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
