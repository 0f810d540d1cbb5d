"""Chat conversations as training examples, one per assistant turn.

An example is an assistant turn with all turns before it as context, and only the reply is trained
on. There is one row per turn, so that turns after the last reply are kept too; the row of a reply
holds its whole context and with it a complete example. ``whole_examples`` returns only these.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Texts can't hold a control string: a backslash parts each ``<`` and ``|``, one more if some do already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Format conversations: one row per turn, in order, and in that of each reply all turns before it.

    Returns ``conv_id``, ``position`` (from 0), ``example`` (how many replies come before this turn, so
    the example that it is the first to belong to), ``formatted`` (the turn between its marks),
    ``loss_start`` and ``loss_length`` (the part of ``formatted`` to train on, in code points) and
    ``context`` (all turns before this one, formatted). The last three are null but for the replies of
    ``trained_role``. Turns after the last reply belong to no example but are kept.

    A null text or role is empty. Turns are ordered by their number; those without one come last, and
    equal ones are ordered by role and text. Repeated rows stay repeated. Rows without a conv_id are one
    conversation. The contexts of a conversation grow with the square of its length; a task holds one at a time.
    """
    rows = turns.select(turns[id_col].alias("conv_id"), turns[turn_col].alias("turn"),
                        F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    reply = F.col("role") == trained_role
    so_far = F.count_if(reply).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.select("conv_id", (F.row_number().over(order).cast("long") - 1).alias("position"),
                       (so_far - reply.cast("long")).alias("example"), "role", escape(F.col("text")).alias("text"))
    # Roles are percent-encoded, which leaves ordinary ones as they are.
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    rows = rows.select("conv_id", "position", "example", F.concat(head, "text", F.lit(END + "\n")).alias("formatted"),
                       F.when(reply, F.length(head)).cast("long").alias("loss_start"),
                       F.when(reply, F.length("text")).cast("long").alias("loss_length"))
    before = F.collect_list("formatted").over(
        Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("context", F.when(F.col("loss_length").isNotNull(), F.array_join(before, "")))


def whole_examples(examples: DataFrame) -> DataFrame:
    """Each reply with its context as one text: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_length``."""
    return examples.where("loss_length is not null").select(
        "conv_id", "example", F.concat("context", "formatted").alias("text"),
        (F.length("context") + F.col("loss_start")).alias("loss_start"), "loss_length")


def read_turns(examples: DataFrame) -> DataFrame:
    """The turns as they were before formatting: ``role``, ``text`` and ``trained``, the text under the loss mask."""
    turn = F.split_part(F.split_part("formatted", F.lit(START), F.lit(2)), F.lit(END), F.lit(1))
    role = F.substring_index(turn, "\n", 1)
    return examples.select("*", F.url_decode(role).alias("role"), unescape(F.substr(turn, F.length(role) + 2)).alias("text"),
                           unescape(F.substr("formatted", F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int"))).alias("trained"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted conversations hold, to be compared with their source.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and
    line break of every turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask) and
    ``formatted_chars``. ``examples`` are rows as ``chat_examples`` returns them, in that order; turns
    out of order are an error, and so is a reply whose context is not exactly the turns before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, turns, loss, loss_chars, chars, before = None, 0, None, None, 0, 0, 0
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text", "trained", "formatted", "context_crc32")]
            for conv, position, role, text, trained, formatted, context in zip(*columns):
                if position == 0:
                    if turns:
                        done.append((own, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    own, n, turns, loss, loss_chars, chars, before = conv, 0, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                if position != n or conv != own:
                    raise ValueError(f"the turns of conversation {conv} are out of order")
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if trained is not None:
                    if context != before:
                        raise ValueError(f"the context of turn {n} of conversation {conv} is not the turns before it")
                    loss.update(trained.encode("utf-8", "surrogatepass"))
                    loss_chars += len(trained)
                n, chars, before = n + 1, chars + len(formatted), zlib.crc32(formatted.encode("utf-8", "surrogatepass"), before)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema=schema(batch))
        if turns:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, (own, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))], schema=schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.schema(list(zip(names, kinds)))

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = read_turns(examples).select("conv_id", "position", "role", "text", "trained", "formatted",
                                       F.crc32(F.col("context").cast("binary")).alias("context_crc32"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
