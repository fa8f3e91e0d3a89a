"""Chat transcripts as training text that can be read back exactly.

Each turn is written with the marks of its role.  The text is then parsed again: where the
recovered turns differ from the source, what a speaker wrote has been taken for a mark, and
those turns are written again with such strings escaped, until both are identical.

    user       [INST] text [/INST]
    assistant  ␣text </s>
    system     <<SYS>>\\ntext\\n<</SYS>>
    others     [ROLE name] text [/ROLE]

An escape is a backslash behind a mark's first character; one that is there already gets
another, so unescaping gives back every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may follow the first character of a mark.
_MARK = r"(?=/?INST\]|/?s>|</?SYS>>|/?ROLE[ \]])"
_TURN = (r"(?s)\G(?:\[INST\] .*? \[/INST\]|<<SYS>>\n.*?\n<</SYS>>"
         r"|\[ROLE [^\]]*\] .*? \[/ROLE\]| .*? </s>)")
#: Opening and closing mark by role.
_ROLES = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>\n", "\n<</SYS>>")}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + _MARK, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _MARK, "$1$2")


def _marks(role: Column) -> tuple[Column, Column]:
    first, last = F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("] ")), F.lit(" [/ROLE]")
    for name, (a, b) in _ROLES.items():
        first, last = F.when(role == name, a).otherwise(first), F.when(role == name, b).otherwise(last)
    return first, last


def _write(turns: Column, escaped) -> Column:
    """The turns as one text; ``escaped(turn, position)`` says whose text is escaped."""
    def turn(t: Column, i: Column) -> Column:
        first, last = _marks(t["role"])
        return F.concat(first, F.when(escaped(t, i), escape(t["text"])).otherwise(t["text"]), last)
    return F.array_join(F.transform(turns, turn), "")


def parse(formatted: Column) -> Column:
    """Array of (role, text, chars before, in and after the text as written) from formatted text."""
    def turn(t: Column) -> Column:
        role = F.url_decode(F.regexp_extract(t, r"^\[ROLE ([^\]]*)\]", 1))
        for name, (first, _) in _ROLES.items():
            role = F.when(t.startswith(first), name).otherwise(role)
        return F.struct(role.alias("role"), t.alias("written"))

    def text(t: Column) -> Column:
        before, after = (F.length(m) for m in _marks(t["role"]))
        chars = F.length(t["written"]) - before - after
        return F.struct(t["role"].alias("role"), unescape(F.substring(t["written"], before + 1, chars)).alias("text"),
                        before.alias("before"), chars.alias("chars"), after.alias("after"))
    return F.transform(F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn), text)


def _source(parsed: Column) -> Column:
    return F.transform(parsed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), a row for each.

    Returns conv_id, formatted, parsed (the turns read back from it) and loss_runs: lengths in
    characters of consecutive stretches of ``formatted``, learned or not; exactly what assistants
    say is learned.  Turns are ordered by turn, null first, then role and text; null roles and
    texts count as empty, repeated rows are turns of their own, and a null conv_id is a
    conversation like others.  A conversation is one value, so its turns must fit in a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
              .select("conv_id", _source(F.col("turns")).alias("turns")))
    plain = source.withColumn("plain", _write(F.col("turns"), lambda t, i: F.lit(False)))
    read = plain.withColumn("read", _source(parse(F.col("plain"))))
    wrong = read.withColumn("some", F.when(F.col("read") == F.col("turns"), F.col("plain")).otherwise(
        _write(F.col("turns"), lambda t, i: ~F.coalesce(F.get("read", i) == t, F.lit(False)))))
    # A misread turn can hide the next one's conflict; with all texts escaped none is left.
    final = wrong.withColumn("formatted", F.when(_source(parse(F.col("some"))) == F.col("turns"), F.col("some"))
                             .otherwise(_write(F.col("turns"), lambda t, i: F.lit(True))))
    parsed = final.select("conv_id", "formatted", parse(F.col("formatted")).alias("parsed"))

    def runs(t: Column) -> Column:
        run = lambda n, learned: F.struct(t[n].alias("chars"), learned.alias("learned"))
        return F.array(run("before", F.lit(False)), run("chars", t["role"] == "assistant"), run("after", F.lit(False)))
    return parsed.withColumn("loss_runs", F.flatten(F.transform("parsed", runs)))


def masked_text(formatted: Column, loss_runs: Column) -> Column:
    """Everything under the loss mask of a formatted conversation, unescaped."""
    def read(state: Column, run: Column) -> Column:
        said = F.when(run["learned"], F.array(unescape(F.substring(formatted, state["at"], run["chars"])))).otherwise(F.array().cast("array<string>"))
        return F.struct((state["at"] + run["chars"]).alias("at"), F.concat(state["said"], said).alias("said"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("said"))
    return F.array_join(F.aggregate(loss_runs, start, read, lambda s: s["said"]), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when read back, to compare with their source."""
    said = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    out = format_conversations(turns).withColumn("learned", masked_text(F.col("formatted"), F.col("loss_runs")))
    return out.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
