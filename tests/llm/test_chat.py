"""Tests for reply tree branch selection and chat formatting round trips. All chat turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from pointlab.llm import chat
from pointlab.llm.chat import CONTROL_STRINGS, format_conversations, format_reply_trees
from pointlab.llm.queries import digest_formatted_chats
from pointlab.llm.reply_trees import select_top_branches
from pointlab.operators.joins import BROADCAST_LIMIT_SETTING
from pointlab.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

MESSAGE_LINKS_SCHEMA = (
    "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, score DOUBLE"
)
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<|>[]\\\\/\n$🙂",
    "s>",
    "INST]",
    "<|assistant|>\n",
]


def generate_adversarial_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(count)
    ]


def expected_digests(conv_id, turns):
    """Return the expected `digest_formatted_chats` row, minus its last column, for ordered (role, text) pairs."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


def rank_paths(messages):
    """Return the score and message IDs of every root-to-leaf path in a tree, highest score first."""
    parents, scores = ({row[1]: row[column] for row in messages} for column in (2, 3))
    paths = []
    for leaf in parents.keys() - parents.values():
        path = [leaf]
        while parents[path[0]] in parents:
            path.insert(0, parents[path[0]])
        paths.append((sum(map(scores.get, path)), path))
    return sorted(paths, key=lambda item: (-item[0], -len(item[1]), item[1][-1]))


def test_formats_top_branches_of_reply_tree(spark):
    rows = [
        (1, 10, None, 0.0, "user", "Hi</s>"),
        (1, 11, 10, 1.0, "assistant", "No."),
        (1, 12, 10, 2.0, "assistant", "Hé!"),
        (1, 13, 12, None, "user", None),
        (1, 14, 10, -1.0, "assistant", "Worst"),
    ]
    messages_df = with_conflicting_columns(
        create_small_df(
            spark, rows, f"{MESSAGE_LINKS_SCHEMA}, role STRING, text STRING"
        )
    )
    assert sorted(format_reply_trees(messages_df, keep=2).collect()) == [
        (
            1,
            1,
            2.0,
            "<|user|>\nHi<\\/s></s>\n<|assistant|>\nHé!</s>\n<|user|>\n</s>\n",
            [(35, 38)],
        ),
        (1, 2, 1.0, "<|user|>\nHi<\\/s></s>\n<|assistant|>\nNo.</s>\n", [(35, 38)]),
    ]


def test_selects_branches_of_deep_and_wide_trees_without_broadcast(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(1)
    trees = {
        1: [
            (
                1,
                n,
                max(0, n - rng.randint(1, 12)) if n else None,
                float(rng.randint(-1, 1)),
            )
            for n in range(40)
        ],
        2: [(2, n, 0 if n else 999, float(n % 3)) for n in range(300)],
        None: [(None, 5, None, 1.0)],
    }
    expected = [
        (conv_id, branch, score, position, message_id)
        for conv_id, messages in trees.items()
        for branch, (score, path) in enumerate(rank_paths(messages)[:4], 1)
        for position, message_id in enumerate(path)
    ]
    assert_same_rows(
        select_top_branches(
            create_small_df(spark, sum(trees.values(), []), MESSAGE_LINKS_SCHEMA),
            keep=4,
        ),
        expected,
    )


def test_excludes_cycles_and_deduplicates_message_ids(spark):
    cyclic_rows = [(1, 1, 2, 9.0), (1, 2, 1, 9.0), (1, 3, 2, 9.0), (1, 4, 4, 9.0)]
    acyclic_rows = [
        (1, 5, None, float("nan")),
        (1, 6, 5, 1.0),
        (1, 6, 7, 2.0),
        (1, None, 6, None),
    ]
    branches_df = select_top_branches(
        create_small_df(spark, cyclic_rows + acyclic_rows, MESSAGE_LINKS_SCHEMA), keep=9
    )
    assert_same_rows(
        branches_df, [(1, 1, 2.0, 0, 5), (1, 1, 2.0, 1, 6), (1, 1, 2.0, 2, None)]
    )


def test_escaping_removes_every_control_string_and_is_reversible(spark):
    benign_text = "if a < b || c > d: print('\\n', x[0])"
    texts_df = create_small_df(
        spark,
        [(text,) for text in [benign_text, *generate_adversarial_texts(3_000)]],
        "text STRING",
    )
    rows = texts_df.select(
        "text", chat.escape(col("text")), chat.unescape(chat.escape(col("text")))
    ).collect()
    assert rows[0][1] == benign_text
    for text, escaped, restored in rows:
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_edge_case_conversations_round_trip_without_udfs(spark, capsys):
    adversarial_texts = generate_adversarial_texts(140)
    conversations = {
        1: [
            ("assistant", text)
            for text in [*EDGE_CASE_TEXTS, "🙂é\n" * 400_000, "after"]
        ],
        2: [
            (role if n % 2 else "assistant", text)
            for n, (role, text) in enumerate(
                zip(adversarial_texts[:70], adversarial_texts[70:])
            )
        ],
        None: [(None, None)],
    }
    rows = [
        (conv_id, 3 * n - 5, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [
        (3, None, "user", "last"),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        *[(3, 0, "assistant", "twice")] * 2,
    ]
    conversations[3] = [("assistant", "twice")] * 2 + [
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]

    digests_df = digest_formatted_chats(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        [expected_digests(*item) for item in conversations.items()],
    )
    digests_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
    )
