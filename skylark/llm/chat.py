"""Chat conversations as marked-up training text that reads back exactly.

A turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a line
feed.  Every turn is parsed back after writing; if that does not give the same turn, because its
text holds markers of the template or its role a line feed, it is written escaped.  Escaping puts a
backslash between ``<`` and ``|`` (one more where there are some already), which the parser removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_MARKER = r"<\|im_(start|end)\|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write_role(role: Column) -> Column:
    return F.concat(F.lit("%"), F.url_encode(role))


def _read_role(role: Column) -> Column:
    return F.when(role.startswith("%"), F.try_url_decode(F.substring(role, 2, 1 << 30))).otherwise(role)


def _write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _body(turn: Column) -> Column:
    """A written turn without its markers; null where the markers are not in their places."""
    inner = F.substring(turn, len(START) + 1, F.char_length(turn) - len(START + END) - 1)
    framed = turn.startswith(START) & turn.endswith(END + "\n") & inner.contains("\n")
    return F.when(framed & ~inner.rlike(_MARKER), inner)


def _read_turn(turn: Column) -> Column:
    body = _body(turn)
    written = F.substring_index(body, "\n", 1)
    return F.struct(
        _read_role(written).alias("role"), _unescape(F.substring(body, F.char_length(written) + 2, 1 << 30)).alias("text")
    )


def _pieces(formatted: Column) -> Column:
    """The written turns of a conversation, each with its markers."""
    ends = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda piece: F.concat(piece, F.lit(END + "\n")))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    return F.transform(_pieces(formatted), _read_turn)


def _safe_turn(turn: Column) -> Column:
    plain = _write_turn(turn["role"], turn["text"])
    escaped = _write_turn(turn["role"], _escape(turn["text"]))
    coded = _write_turn(_write_role(turn["role"]), _escape(turn["text"]))
    same = F.struct(turn["role"].alias("role"), turn["text"].alias("text"))
    return (
        F.when(_read_turn(plain).eqNullSafe(same), plain)
        .when(_read_turn(escaped).eqNullSafe(same), escaped)
        .otherwise(coded)
    )


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``n_turns`` and ``loss_spans``.

    Turns follow ``turn``, then role and text; null turns come first, repeated rows stay.  Null
    roles and texts count as empty; rows without ``conv_id`` form one conversation.  ``loss_spans``
    holds the places (code points, end exclusive) of the ``trained_role``'s texts in ``formatted``.
    A conversation whose turns do not read back from the finished text stops the job.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    grouped = grouped.withColumn("_source", F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    grouped = grouped.withColumn("formatted", F.array_join(F.transform("_source", _safe_turn), ""))
    checked = F.when(parse_conversation(F.col("formatted")).eqNullSafe(F.col("_source")), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("a conversation does not read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    )
    grouped = grouped.withColumn("formatted", checked)
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    zero = F.lit(0).cast("bigint")

    def step(seen: Column, piece: Column) -> Column:
        written = F.substring_index(_body(piece), "\n", 1)
        start = seen["at"] + len(START) + F.char_length(written) + 1
        end = seen["at"] + F.char_length(piece) - len(END) - 1
        span = F.array(F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end")))
        spans = F.when(_read_role(written) == trained_role, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((seen["at"] + F.char_length(piece)).cast("bigint").alias("at"), spans.alias("spans"))

    spans = F.aggregate(_pieces(F.col("formatted")), F.struct(zero.alias("at"), empty.alias("spans")), step)["spans"]
    return grouped.select("conv_id", "formatted", F.size("_turns").cast("bigint").alias("n_turns"), spans.alias("loss_spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what reads back from the formatted conversations, to compare corpora by.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` the
    unescaped text under the loss spans.
    """
    formatted = format_conversations(conversations).withColumn("_turns", parse_conversation(F.col("formatted")))
    spoken = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform(
        "loss_spans",
        lambda s: _unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    read = formatted.withColumns({"_n": F.size("_turns").cast("bigint"), "_spoken": spoken, "_loss": F.array_join(masked, "")})
    return read.select(
        "conv_id",
        F.col("_n").alias("n_turns"),
        F.sha2("_spoken", 256).alias("turns_sha256"),
        F.char_length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
