"""Convert a chat event log to training text with a loss mask, using only DataFrame functions.

The log has one row per event, with ``conv_id``, ``turn``, a chronological sequence number ``seq``,
the event type ``kind``, ``role`` and ``text``. The event types are:

- ``message`` starts a message with its role and initial text;
- ``delta`` appends streamed text to the turn's latest message;
- ``edit`` and ``regenerate`` replace that message's text, and further deltas may follow;
- ``delete`` removes the message, unless an edit or a regeneration follows.

Conversations are partitioned into parts with a fixed number of turns, so very long ones are
distributed across tasks. Message resolution and rendering share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 64

# Chat template: each turn is rendered as OPEN + role + SAY + text + CLOSE + newline.
OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
_AFTER_BRACKET = r"(\\*+(?:turn|say|/turn)>)"


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of every template tag, even if already escaped."""
    return F.regexp_replace(text, f"<{_AFTER_BRACKET}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove one level of escaping added by ``escape``."""
    return F.regexp_replace(text, rf"<\\{_AFTER_BRACKET}", "<$1")


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns to an event log with one ``message`` event per row."""
    return turns_df.selectExpr(
        "conv_id", "turn", "turn AS seq", "'message' AS kind", "role", "text"
    )


def resolve_messages(events_df: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``number``, ``role`` and ``text``, where
    ``number`` orders the messages within a turn. Ties on ``seq`` are broken by event type (message,
    edit, regenerate, delete, delta), then by role and text. Null turns and sequence numbers sort
    last, null texts and roles become empty strings, and null IDs form one conversation. Events are
    not deduplicated. Events before a turn's first ``message`` event form a separate message.
    Unknown event types and extra columns are ignored.
    """
    precedence = "array_position(array('message', 'edit', 'regenerate', 'delete', 'delta'), kind)"
    valid_df = events_df.selectExpr(
        "conv_id",
        f"turn DIV {TURNS_PER_PART} AS part",
        "turn",
        "seq",
        "kind",
        f"{precedence} AS precedence",
        "role",
        "coalesce(text, '') AS text",
    ).filter("precedence > 0")
    turn_keys = ["conv_id", "part", "turn"]
    event_window = Window.partitionBy(*turn_keys).orderBy(
        F.asc_nulls_last("seq"), "precedence", "role", "text"
    )
    cumulative_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    versioned_df = valid_df.repartition("conv_id", "part").withColumns(
        {
            "step": F.row_number().over(event_window),
            "number": F.expr("count_if(kind = 'message')").over(cumulative_window),
            "version": F.expr("count_if(kind != 'delta')").over(cumulative_window),
        }
    )
    history_df = versioned_df.groupBy(*turn_keys, "number").agg(
        F.expr("min_by(role, if(role IS NULL, NULL, step)) AS role"),
        F.expr("max(version) AS version"),
        F.expr("max(if(kind = 'delete', version, NULL)) AS withdrawn"),
        F.expr("sort_array(collect_list(struct(step, version, text))) AS steps"),
    )
    return history_df.filter("NOT withdrawn <=> version").selectExpr(
        *turn_keys,
        "number",
        "coalesce(role, '') AS role",
        "array_join(filter(steps, step -> step.version = version).text, '') AS text",
    )


def render_conversations(
    messages_df: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Render resolved messages to ``formatted`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of the text of a
    ``target_role`` message. Concatenating the parts in order, nulls last, gives the full text.
    """
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SAY))
    rendered_df = messages_df.select(
        *["conv_id", "part", "turn", "number"],
        (F.col("role") == target_role).alias("trained"),
        F.length(header).alias("head"),
        F.concat(header, escape(F.col("text")), F.lit(f"{CLOSE}\n")).alias("piece"),
    ).withColumn("size", F.length("piece").cast("bigint"))
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "number"
    )
    end_offset = F.sum("size").over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span_sql = (
        f"struct(stop - size + head AS start, size - head - {len(CLOSE) + 1} AS length)"
    )
    concat_sql = "array_join(sort_array(collect_list(struct(stop, piece))).piece, '')"
    return (
        rendered_df.withColumn("stop", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.expr(f"{concat_sql} AS formatted"),
            F.expr(
                f"sort_array(collect_list(if(trained, {span_sql}, NULL))) AS loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of turns with unescaped ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, SAY, 1)
        role = F.substring_index(header, OPEN, -1)
        text = F.substring_index(turn, SAY, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, f"{CLOSE}\n"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span["start"] + 1, span["length"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def digest_conversations(rendered_df: DataFrame) -> DataFrame:
    """Parse each rendered conversation and compute its sizes and SHA-256 digests.

    Each turn is serialized as role + newline + text + newline. Hashing requires the full text in a
    single value, so unlike the preceding steps, this one is limited to conversations under 2 GB.
    """
    formatted = F.col("formatted")
    parsed_df = rendered_df.select(
        "conv_id",
        F.struct(F.isnull("part"), "part").alias("place"),
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).alias("size"),
    )
    lines = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.expr("sum(size(turns)) AS n_turns"),
        F.expr(
            f"sort_array(collect_list(struct(place, {lines} AS lines, loss))) AS parts"
        ),
        F.expr("sum(length(loss)) AS loss_chars"),
        F.expr("sum(size) AS formatted_chars"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
