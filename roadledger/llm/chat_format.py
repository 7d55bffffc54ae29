"""Format conversations as training examples, one for each reply of the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Control strings of this and other common chat templates, after any backslashes that already escape them.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Add a backslash inside every control string, so that it is ordinary text to a tokenizer."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL, "$1$2")


def training_examples(conversations: DataFrame) -> DataFrame:
    """Every assistant turn with all turns before it as context; only the reply itself is to be trained on.

    An example's text is ``context``, ``reply``, ``closing`` end to end, and the
    loss mask covers ``reply``. Turns that follow the last reply form one more
    example without a reply, so the examples hold the whole conversation; ``last``
    marks the example that ends it.

    Rows are ordered by ``turn``, then role and text. NULL role and text count as
    empty, and rows whose ``conv_id`` is NULL form one conversation. Repeated rows
    are turns of their own.

    Returns ``conv_id``, ``example`` (from 0), ``context``, ``reply``, ``closing``,
    ``last``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    together = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    heads = together.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped(t["role"]), F.lit(SAYS)).alias("head"), escaped(t["text"]).alias("said"),
        (t["role"] == TRAINED_ROLE).alias("trained"))).alias("turns"))
    formatted = heads.withColumn("formatted", F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(END))))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(0), n), lambda i: F.when(i < n, F.get("turns", i)["trained"])
                    .otherwise(~F.element_at("turns", -1)["trained"]))
    exploded = formatted.select("conv_id", "turns", "formatted", F.posexplode(ends).alias("example", "at"))
    target = F.get("turns", F.col("at"))
    before = F.array_join(F.slice("formatted", 1, F.col("at")), "")
    return exploded.select("conv_id", "example", F.concat(before, F.coalesce(target["head"], F.lit(""))).alias("context"),
                           target["said"].alias("reply"), F.when(target.isNotNull(), F.lit(END)).otherwise("").alias("closing"),
                           (F.col("at") >= n - 1).alias("last"))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read every conversation back from its training examples and digest it.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed per turn), ``loss_chars`` and ``loss_sha256`` (all replies end to end), and
    ``formatted_chars`` (of all examples).
    """
    text = F.concat("context", F.coalesce("reply", F.lit("")), "closing")
    read = (examples.withColumn("formatted", text).groupBy("conv_id")
            .agg(F.max(F.when(F.col("last"), F.col("formatted"))).alias("whole"), F.sum(F.char_length("formatted")).alias("formatted_chars"),
                 F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"))
            .withColumn("turns", F.split("whole", END.replace("|", r"\|")))
            .withColumn("loss", F.array_join(F.transform("replies", lambda r: unescaped(r["reply"])), "")))
    n_turns = F.size("turns") - 1

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(len(START) + 1), F.char_length(piece)), SAYS.replace("|", r"\|"))
        return F.concat(unescaped(F.get(parts, F.lit(0))), F.lit("\n"), unescaped(F.get(parts, F.lit(1))), F.lit("\n"))

    turns = F.array_join(F.transform(F.slice("turns", 1, n_turns), turn), "")
    return read.select("conv_id", n_turns.cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
