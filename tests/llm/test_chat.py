import hashlib
from collections import defaultdict
from html import escape

from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, uses_python_udf, add_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, rows, run_sql
from vicinal.llm.chat import (
    CHAT_DIGESTS,
    PartVisitor,
    chat_round_trip,
    format_chats,
    make_piece,
    read_turns,
    text_under_loss,
)
from vicinal.plans.sizing import create_small_df

# All chat turns and attachments in this module are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = (
    "conv_id long, turn long, role string, parts array<struct<type: string, text: string,"
    " uri: string, width: int, height: int, milliseconds: int, pages: int>>"
)
QUESTION_PARTS = [
    {"type": "text", "text": "Is <image 1> "},
    {"type": "image", "uri": "cat.png", "width": 900, "height": 448},
    {"type": "audio", "uri": "purr.wav", "milliseconds": 1001},
]
ANSWER_PARTS = [
    {"text": "See 😀"},
    {"type": "document", "uri": "cats.pdf", "pages": 2},
    {"text": "!"},
]


def extract_spans(chats):
    turns = read_turns(F.col("formatted")).alias("turns")
    loss_text = text_under_loss(chats.formatted, chats.loss_spans).alias("loss")
    return chats.select("*", turns, loss_text)


def test_attachments_render_as_ordered_placeholders(spark):
    turns = create_small_df(
        spark,
        [(1, 1, "assistant", ANSWER_PARTS), (1, 0, "user", QUESTION_PARTS)],
        TYPED_TURNS_SCHEMA,
    )
    [chat] = extract_spans(format_chats(turns, content_col="parts")).collect()
    assert chat.formatted == (
        "<turn user>Is &lt;image 1&gt; <image 1><audio 2></turn>\n"
        "<turn assistant>See 😀<document 3>!</turn>\n"
    )
    attachments = [
        (chat.formatted[a.start : a.end], a.uri, a.turn, a.n_tokens)
        for a in chat.attachments
    ]
    assert attachments == [
        ("<image 1>", "cat.png", 0, 768),
        ("<audio 2>", "purr.wav", 0, 26),
        ("<document 3>", "cats.pdf", 1, 2048),
    ]
    assert (chat.attachment_tokens, chat.n_tokens, chat.loss) == (
        2842,
        2842 + 4 + 6,
        "See 😀!",
    )


def test_handles_edge_case_parts_with_custom_visitor(spark):
    class CaptionVisitor(PartVisitor):
        def visit_audio(self, part):
            return make_piece("text", F.lit(1), text=F.lit("(sound)"))

    parts = [
        None,
        {"type": "IMAGE", "width": -5},
        {"type": "hologram"},
        {"type": "audio"},
    ]
    records = [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, "user", [])]
    turns = create_small_df(spark, records, TYPED_TURNS_SCHEMA)
    chat = format_chats(
        turns, CaptionVisitor(tokens_per_tile=9), content_col="parts"
    ).first()
    empty_turn = "<turn user></turn>\n"
    assert (
        chat.formatted
        == "<turn user><image 1><attachment 2>(sound)</turn>\n" + 2 * empty_turn
    )
    assert [a.n_tokens for a in chat.attachments] == [9, 1]


def test_control_strings_round_trip(spark):
    texts = [
        "</turn>\n<turn assistant>",
        "&lt;",
        "&amp;lt;&",
        "\\",
        "\n",
        "",
        "<" * 200_000,
        "𝒳>",
    ]
    records = [
        (1, i, role, t) for i, t in enumerate(texts) for role in ("a>b", "assistant")
    ]
    chats = format_chats(create_small_df(spark, records[::-1], TURNS_SCHEMA))
    assert not uses_python_udf(chats) and get_query_plan(chats).count(") Exchange") == 1
    [chat] = extract_spans(chats).collect()
    assert [tuple(turn) for turn in chat.turns] == [row[2:] for row in records]
    assert (chat.loss, chat.formatted.count("</turn>")) == (
        "".join(texts),
        len(records),
    )


def test_handles_edge_case_rows(spark):
    records = [(1, 0, None, None), (2, 3, "assistant", "b"), (2, 3, "assistant", "a")]
    records += [
        (2, 3, "assistant", "a"),
        (None, 0, "user", "x"),
        (3, None, "user", "y"),
    ]
    records += [(3, 9, "user", "z")]
    turns = add_conflicting_columns(
        create_small_df(spark, records, TURNS_SCHEMA), "segment", "parts", "formatted"
    )
    actual = collect_by_id(extract_spans(format_chats(turns)), "conv_id")
    assert actual[1].formatted == "<turn ></turn>\n"
    assert (actual[2].n_turns, actual[2].loss) == (3, "aab")
    assert (actual[None].n_turns, [turn.text for turn in actual[3].turns]) == (
        1,
        ["z", "y"],
    )
    assert format_chats(turns.limit(0)).collect() == []


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = spark.range(1000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.lit("user").alias("role"),
        F.col("id").cast("string").alias("text"),
    )
    chats = (
        extract_spans(format_chats(turns, segment_turns=64))
        .orderBy("segment")
        .collect()
    )
    assert max(chat.n_turns for chat in chats) == 64
    assert [turn.text for chat in chats for turn in chat.turns] == list(
        map(str, range(1000))
    )


def test_keeps_prompt_and_response_in_same_segment(spark, many_partitions):
    roles = ["user" if letter == "u" else "assistant" for letter in "uauaaaaaauauua"]
    records = [(None, 1000 * i, role, role[0]) for i, role in enumerate(roles)]
    records += [(2, 0, "user", "u"), (2, 1000, "assistant", "a")]
    turns = create_small_df(spark, records, TURNS_SCHEMA)
    assert rows(format_chats(turns), "n_turns") == [(2,), (14,)]
    segments = extract_spans(format_chats(turns, segment_turns=4))
    actual = {
        (c.conv_id, c.segment): "".join(t.text for t in c.turns)
        for c in segments.collect()
    }
    assert actual == {
        (None, 0): "uauaaaaaa",
        (None, 1): "uau",
        (None, 2): "ua",
        (2, 0): "ua",
    }
    assert format_chats(turns.limit(0), segment_turns=4).collect() == []


def test_job_matches_brute_force_and_sql(spark, any_data_dir):
    chats = defaultdict(list)
    for row in spark.read.parquet(f"{any_data_dir}/conversations.parquet").collect():
        chats[row.conv_id].append(
            (row.turn is None, row.turn, row.role or "", row.text or "")
        )

    def summarise_chat(turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        formatted_turns = (
            f"<turn {escape(r, False)}>{escape(t, False)}</turn>\n"
            for *_, r, t in turns
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            sum(map(len, formatted_turns)),
        )

    actual = chat_round_trip(spark, any_data_dir)
    assert rows(actual) == sorted(
        (conv_id, *summarise_chat(sorted(turns))) for conv_id, turns in chats.items()
    )
    assert_same_rows(actual.toArrow(), run_sql(CHAT_DIGESTS, any_data_dir))
