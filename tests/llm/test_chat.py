"""Chat formatting tests. All turns are synthetic, including the turn injection attempts."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rental_lake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Turn,
    digest_conversations,
    format_conversations,
)
from tests.llm.corpus import read_sample_table, add_conflicting_columns
from tests.support import (
    get_data_dir,
    make_df,
    sort_rows,
    collect_dicts,
    collect_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKERS = "[INST] [/INST] [REPLY] </s> <s> <<SYS>> <</SYS>> [ROLE] [/ROLE] [END]"
FRAGMENTS = f"{MARKERS} [ < \\ /s> INST] a"
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS.split()), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    digests = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(content.encode()).hexdigest() for content in (full_text, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return sort_rows(digests)


@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT)))
def test_arbitrary_conversations_round_trip(turns):
    rendered, _ = INSTRUCTION_TEMPLATE.round_trip(turns)
    assert [turn for turn, _, _ in INSTRUCTION_TEMPLATE.parse(rendered)] == turns
    assert rendered.count("</s>") == sum(turn.role == "assistant" for turn in turns)


def test_escapes_only_turns_containing_markers(spark):
    rows = [(1, 1, "assistant", "a</s>[INST]😀"), (1, 0, "user", r"C:\dir [x]")]
    (row,) = collect_dicts(format_conversations(make_df(spark, TURNS_SCHEMA, rows)))
    assert row["text"] == r"[INST]C:\dir [x][/INST][REPLY]a<\/s>[\INST]😀</s>"
    assert (row["loss_spans"], row["n_escaped"]) == ([{"start": 30, "end": 44}], 1)


@pytest.mark.parametrize("closer", ["<a>x", "##", "\\n", ">"])
def test_rejects_ambiguous_template(closer):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate({"user": ("<a>", closer)}, ("[r]", "[t]", "[e]"))


def test_edge_cases_and_long_conversations_round_trip(spark, many_tasks):
    rows = [(1, 0, "user", None), (1, 1, None, ""), (1, None, "assistant", "last")]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "tool[END]", "c")]
    rows += [(None, 0, "user", "")]
    rows += [(3, 5, "assistant", "again </s>")] * 20 + [
        (4, 0, "assistant", "[INST] é" * 400_000)
    ]
    rows += [
        (5, turn, ["user", "assistant"][turn % 2], f"{turn}<s>")
        for turn in range(-9, 100)
    ]
    turns = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "section", "part", "loss_spans"
    )
    formatted = format_conversations(turns, turns_per_row=8)
    assert collect_tuples(
        digest_conversations(formatted), *DIGEST_COLUMNS
    ) == expected_digests(rows)
    assert formatted.where("conv_id = 5").count() == 15


def test_is_whole_flags_only_single_row_conversations(spark, many_tasks):
    turn_numbers = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 0, 0],
        4: [0, None],
        5: [-1, 0],
        None: [0, 7],
    }
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_row=2
    )
    assert collect_tuples(formatted.where("is_whole"), "conv_id") == [(1,)]
    assert collect_tuples(
        digest_conversations(formatted), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )


def test_sample_conversations_round_trip(spark):
    turns = spark.read.parquet(f"{get_data_dir('sf0.01')}/conversations.parquet")
    expected = expected_digests(
        tuple(row.values()) for row in read_sample_table("conversations")
    )
    assert (
        collect_tuples(
            digest_conversations(format_conversations(turns)), *DIGEST_COLUMNS
        )
        == expected
    )
