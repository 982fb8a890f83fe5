r"""Turn conversations of typed content parts into training text, and read it back.

Each turn becomes ``<|im_start|>role``, a line break, its content and
``<|im_end|>``. Content is a list of parts. Text is copied; an image, audio or
document part leaves a placeholder such as ``<|image|>`` in its place and is
recorded as an attachment with the number of tokens that it expands to. A text
that itself holds ``<|`` gets a backslash between the two characters (one more
if some are there already), so that it can't end a turn and can be restored.

Defined results for odd input: a null text or role is empty; turns of equal
number are ordered by role and content, and repeated rows are repeated turns; a
null conversation id is one conversation; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}
PART = "struct<type: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """Content of a single text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units"))).cast(f"array<{PART}>")


def _visit(parts: Column) -> Column:
    """What the parts leave in the text. Neighbouring texts are joined first, so that no control string forms between them."""
    def add(seen: Column, part: Column) -> Column:
        placeholder = F.concat(seen["done"], escape(seen["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        return F.when(part["type"].isin(list(UNIT_TOKENS)), F.struct(placeholder.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(seen["done"].alias("done"), F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))).alias("text")))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), add,
                       lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one row per conversation: ``conv_id, formatted, loss_spans, attachments``.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (an array of ``PART``).
    ``loss_spans`` has the start and length, in bytes, of what the trained role
    says. ``attachments`` are in the order of their placeholders.
    """
    unit_tokens = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    # A line break would end the role.
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    attached = F.transform(F.filter("parts", lambda p: p["type"].isin(list(UNIT_TOKENS))), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * unit_tokens[p["type"]]).alias("tokens")))
    rows = turns.select(
        "conv_id", "turn", (F.coalesce("role", F.lit("")) == trained_role).alias("trained"),
        F.concat(F.lit(START), escape(role), F.lit("\n")).alias("head"),
        F.coalesce(_visit(F.col("parts")), F.lit("")).alias("body"),
        F.coalesce(attached, F.array()).alias("attached"))
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    before = F.sum(size.cast("long")).over(
        Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("at", F.coalesce(before, F.lit(0)))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END)).alias("text"), "trained",
        F.octet_length("head").alias("skip"), F.octet_length("body").alias("length"), "attached"))).alias("turns"))
    return gathered.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(
            (t["at"] + t["skip"]).alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text; placeholders stay."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    bodies = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda t: F.substring(t, len(START) + 1, 2**31 - 1))
    return F.transform(bodies, lambda t: F.struct(
        F.replace(F.replace(unescape(F.substring_index(t, "\n", 1)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
        unescape(F.substr(t, F.char_length(F.substring_index(t, "\n", 1)) + 2)).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    data = formatted.cast("binary")
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(data, (s["start"] + 1).cast("int"), s["length"]).cast("string"))), "")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and describe each one by what is read back from the result.

    ``conversations`` has ``conv_id, turn, role, text``.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
