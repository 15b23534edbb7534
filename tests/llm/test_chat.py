import random
from hashlib import sha256

from pyspark.sql import functions as F

from staycourse.llm import chat
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import with_clashing_columns

# All conversations in this module are synthetic.
EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_resolves_final_messages_regardless_of_row_order(spark):
    event_log = [
        (0, "message", "user", "Wat is two and two?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Fi"),
        (0, "edit", None, "What is two and two?"),
        (1, "delta", None, "ve"),
        (1, "regenerate", None, ""),
        (1, "delta", None, "Fo"),
        (1, "heartbeat", None, "..."),
        (1, "delta", None, "ur"),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "message", "user", "Thnaks"),
        (3, "delete", None, None),
        (3, "edit", None, "Thanks"),
        (4, "delta", "assistant", "Never opened"),
    ]
    rows = [(1, turn, seq, *event) for seq, (turn, *event) in enumerate(event_log)]
    events_df = create_literal_df(
        spark, random.Random(1).sample(rows, len(rows)), EVENT_SCHEMA
    )
    messages_df = chat.resolve_messages(
        with_clashing_columns(events_df, "part", "version")
    ).orderBy("turn")
    assert messages_df.select("turn", "role", "text").collect() == [
        (0, "user", "What is two and two?"),
        (1, "assistant", "Four"),
        (3, "user", "Thanks"),
        (4, "assistant", "Never opened"),
    ]


def test_template_delimits_turns_and_limits_loss_spans_to_assistant(spark, capsys):
    turns_df = create_literal_df(
        spark, [(1, 0, "user", "🙂?"), (1, 1, "assistant", "a</turn>")], TURN_SCHEMA
    )
    rendered_df = chat.render_conversations(
        chat.resolve_messages(chat.turns_to_events(turns_df))
    )
    (row,) = rendered_df.collect()
    assert (
        row.formatted
        == "<turn>user<say>🙂?</turn>\n<turn>assistant<say>a<\\/turn></turn>\n"
    )
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        "a<\\/turn>"
    ]
    rendered_df.select("*").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_arbitrary_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<say>",
        "<\\say>",
        "<",
        "\\",
        "turn>",
        "$1",
        "\n",
        " ",
        "é🙂",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None, "<say>\n"]
    rows = [
        (n % 3 and n % 40, n // 3 - 70, rng.choice(roles), make_fuzz_text())
        for n in range(900)
    ]
    rows += [
        (None, 0, "user", None),
        (50, None, "user", "last"),
        (50, 1, "user", "z" * 10**6),
    ]
    rows += [(50, 1, "assistant", "twice")] * 2
    turns_df = create_literal_df(spark, rows, TURN_SCHEMA)

    def compute_digests(df):
        rendered_df = chat.render_conversations(
            chat.resolve_messages(chat.turns_to_events(df))
        )
        return chat.digest_conversations(rendered_df).drop("formatted_chars")

    def build_expected_row(conv_id):
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn, role or "", text or "") for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), turns_digest, len(loss_text), loss_digest

    assert set(compute_digests(turns_df).collect()) == {
        build_expected_row(row[0]) for row in rows
    }
    assert compute_digests(turns_df.limit(0)).isEmpty()


def test_renders_long_conversation_in_bounded_parts(spark):
    turns_df = spark.range(1000).selectExpr(
        "1L conv_id", "id turn", "'user' role", "'hi' text"
    )
    rendered_df = chat.render_conversations(
        chat.resolve_messages(chat.turns_to_events(turns_df))
    )
    sizes = [
        row[0]
        for row in rendered_df.select(F.size(chat.parse_turns("formatted"))).collect()
    ]
    assert sum(sizes) == 1000 and max(sizes) == chat.TURNS_PER_PART
