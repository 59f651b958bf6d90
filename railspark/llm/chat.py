r"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context,
and only its reply is trainable.  Turns after the last reply make one more example in
which nothing is trainable, so that the examples hold the whole conversation.

A turn is written ``<role>text</turn>``.  In roles and texts, ``\``, ``<`` and ``>`` are
written ``\b``, ``\l`` and ``\g``, so they cannot hold a mark and can be read back.
Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
TRAINED_ROLE = "assistant"
_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


def escaped(text: Column) -> Column:
    """The text without characters that marks are made of."""
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples of conversations given as rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 1 on), ``formatted``, and the trainable part
    as ``loss_start`` (from 1 on) and ``loss_chars``, both counted in characters.

    Turns are ordered by number, then role and text; repeated rows stay.  Null roles and
    texts are empty, null turn numbers come first, and rows without a conversation id are
    one conversation.  Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    written = ordered.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(F.lit("<"), escaped(t.role), F.lit(">"),
                                                escaped(t.text), F.lit(END))).alias("written"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.element_at("turns", i).role == TRAINED_ROLE) | (i == F.size("turns")))
    examples = written.select("conv_id", "turns", "written",
                              F.posexplode(places).alias("before", "place"))
    last = F.element_at("turns", F.col("place"))
    formatted = F.array_join(F.slice("written", 1, F.col("place")), "")
    trained = F.when(last.role == TRAINED_ROLE, F.char_length(escaped(last.text))).otherwise(0)
    return examples.select(
        "conv_id", (F.col("before") + 1).alias("example"), formatted.alias("formatted"),
        trained.alias("loss_chars")).select(
        "conv_id", "example", "formatted",
        (F.char_length("formatted") - len(END) - F.col("loss_chars") + 1).alias("loss_start"),
        "loss_chars")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescaped(F.substring_index(F.substr(piece, F.lit(2)), ">", 1)).alias("role"),
        unescaped(F.substr(piece, F.position(F.lit(">"), piece) + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say, read back from their text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (of the trainable texts in order) and
    ``formatted_chars`` (of all examples).
    """
    trained = F.expr("substr(formatted, loss_start, loss_chars)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.sort_array(F.collect_list(F.struct("example", unescaped(trained).alias("text"))))
        .alias("trained"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    read = whole.select("conv_id", "formatted_chars", parsed_turns(F.col("formatted")).alias("turns"),
                        F.array_join(F.col("trained.text"), "").alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
