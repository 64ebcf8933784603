r"""Chat formatting: conversations as single training texts with a loss mask.

A formatted conversation reads ``<|turn:user|>`` newline, text, ``<|end|>`` newline, and so on.
Neighbouring turns of one role become one turn, their texts parted by ``<|and|>``. Texts can't
forge a marker: in a text, ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on, which
``unescape`` undoes exactly; everything else stays as written. In a role, line ends are written
``%0A`` and ``%`` is ``%25``, so that a role ends where its line does.

``mask`` gives run lengths in characters, starting with a run outside the loss: skip, learn,
skip, learn ... The learned runs are the assistant's texts, without markers.

Turns are ordered by (turn, role, text), nulls first; repeated rows are repeated turns. Null
texts and roles count as empty. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END, AND = "<|end|>\n", "<|and|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``mask`` per conversation, from rows of
    ``conv_id, turn, role, text``."""
    clean = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    convs = (turns.select("conv_id", F.struct("turn", *clean).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    # Positions at which another role begins to speak; each run up to the next is one turn.
    convs = convs.withColumn("first", F.filter(
        F.sequence(F.lit(1), F.size("t")),
        lambda i: ~F.get("t", i - 2)["role"].eqNullSafe(F.get("t", i - 1)["role"])))
    convs = convs.withColumn("said", F.transform("first", lambda s, i: F.struct(
        F.get("t", s - 1)["role"].alias("role"),
        F.transform(F.slice("t", s, F.coalesce(F.get("first", i + 1), F.size("t") + 1) - s),
                    lambda x: escape(x["text"])).alias("texts"))))

    def head(x: Column) -> Column:
        return F.concat(F.lit("<|turn:"), _write_role(x["role"]), F.lit("|>\n"))

    def runs(x: Column) -> Column:
        """Lengths of marker and text by turns; texts that aren't learned count as markers."""
        learned = x["role"] == LEARNED_ROLE
        one = F.transform(x["texts"], lambda s, i: F.struct(
            F.when(i == 0, F.length(head(x))).otherwise(len(AND)).alias("skip"), F.length(s).alias("learn")))
        whole = F.length(head(x)) + F.length(F.array_join(x["texts"], AND)) + len(END)
        return F.when(learned, F.flatten(F.array(F.flatten(F.transform(
            one, lambda r: F.array(r["skip"], r["learn"]))), F.array(F.lit(len(END)), F.lit(0))))
        ).otherwise(F.array(whole, F.lit(0)))

    return convs.select(
        "conv_id",
        F.array_join(F.transform("said", lambda x: F.concat(head(x), F.array_join(x["texts"], AND), F.lit(END))),
                     "").alias("formatted"),
        F.flatten(F.transform("said", runs)).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``, one for each original
    turn."""
    said = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda s: s != "")
    return F.flatten(F.transform(said, lambda s: F.transform(
        F.split(F.regexp_replace(s, r"^<\|turn:(?s:.*?)\|>\n", ""), r"<\|and\|>\n"),
        lambda text: F.struct(_read_role(F.regexp_extract(s, r"^<\|turn:((?s:.*?))\|>\n", 1)).alias("role"),
                              unescape(text).alias("text")))))


def read_learned(formatted: Column, mask: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between the parts."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("out"))
    pairs = F.sequence(F.lit(0), F.greatest(F.size(mask), F.lit(2)) - 2, F.lit(2))

    def step(acc, i):
        at = acc["at"] + F.coalesce(F.get(mask, i), F.lit(0))
        n = F.coalesce(F.get(mask, i + 1), F.lit(0))
        return F.struct((at + n).alias("at"), F.when(n > 0, F.concat(acc["out"], F.array(
            unescape(F.substring(formatted, at, n))))).otherwise(acc["out"]).alias("out"))

    return F.array_join(F.aggregate(pairs, start, step, lambda acc: acc["out"]), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads the result back: what a trainer would see, in figures."""
    out = (format_conversations(turns)
           .withColumn("back", read_turns(F.col("formatted")))
           .withColumn("learned", read_learned(F.col("formatted"), F.col("mask"))))
    flat = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
