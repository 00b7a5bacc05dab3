"""Formatting conversations for training, with loss flags per text segment.

A finite-state machine over the speakers' roles checks the order of turns:
its state is the last speaker, and the template says who may follow.  Each
turn becomes three segments (opening mark, text, closing mark), each with a
flag that says whether the model is trained on it.  The concatenated segments
of a conversation are its training text.

Texts may hold the template's own marks.  They are escaped so that no mark
appears inside a text, and ``unescape`` gives back the original.

A NULL text or role counts as empty.  Turns are put in order by turn number
(NULL last), then role and text.  A turn that the machine does not allow is
still emitted, with ``in_order`` false, so that a caller can leave out the
whole conversation.  Rows with a NULL conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, roles whose texts are trained on, and who may speak after whom.

    All marks begin with ``mark``, which escaping keeps out of the texts;
    it is at least two characters long and holds no backslash.  The key
    ``""`` of ``followers`` stands for the start.
    """

    mark: str = "<|"
    open_turn: str = "<|turn "
    after_role: str = "|>\n"
    close_turn: str = "<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    followers: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Double every backslash and put one inside every mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(template.mark), F.lit(f"{template.mark[:-1]}\\{template.mark[-1]}"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Segments (conv_id, number, text, loss, in_order) of ``turns`` (conv_id, turn, role, text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    allowed = F.lit(False)
    for last, nexts in template.followers.items():
        allowed = allowed | ((F.col("last_role") == last) & F.col("role").isin(*nexts))
    segments = F.array(
        F.struct(F.lit(0).alias("part"), F.concat(F.lit(template.open_turn), escape(F.col("role"), template), F.lit(template.after_role)).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.lit(1).alias("part"), escape(F.col("text"), template).alias("text"), F.col("role").isin(*template.trained_roles).alias("loss")),
        F.struct(F.lit(2).alias("part"), F.lit(template.close_turn).alias("text"), F.lit(False).alias("loss")))
    return (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("last_role", F.lag("role", 1, "").over(in_turn)).withColumn("place", F.row_number().over(in_turn))
            .withColumn("in_order", allowed)
            .select("conv_id", "place", "in_order", F.explode(segments).alias("segment"))
            .select("conv_id", (3 * (F.col("place") - 1) + F.col("segment.part")).alias("number"), "segment.text", "segment.loss", "in_order"))


def conversation_digests(segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Read formatted conversations back: turns, trained text and length, one row per conversation.

    Roles and texts come from the segments' text alone.  ``turns_sha256`` is
    over role, line break, text, line break of every turn, ``loss_sha256``
    over the trained texts.  Segments stream through in order, so a
    conversation of any length takes no more memory than a batch.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order"))):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                current[5] += len(text)
                current[6] &= in_order
                if text.startswith(template.open_turn):
                    current[1] += 1
                    role = text[len(template.open_turn):-len(template.after_role)]
                    current[2].update(f"{unescape(role)}\n".encode())
                elif text != template.close_turn:
                    plain = unescape(text)
                    current[2].update(f"{plain}\n".encode())
                    if loss:
                        current[3] += len(plain)
                        current[4].update(plain.encode())
            yield rows(done, names, batch.schema.field("conv_id").type)
        if current:
            yield rows([current], names, batch.schema.field("conv_id").type)

    def rows(done: list[list], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in done]
        return pa.record_batch([pa.array([v[i] for v in values], t) for i, t in enumerate(types)], names)

    schema = T.StructType([T.StructField("conv_id", segments.schema["conv_id"].dataType), *(
        T.StructField(n, t) for n, t in (("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()),
                                         ("loss_sha256", T.StringType()), ("formatted_chars", T.LongType()), ("in_order", T.BooleanType())))])
    return (segments.select("conv_id", "number", "text", "loss", "in_order").repartition("conv_id")
            .sortWithinPartitions("conv_id", "number").mapInArrow(digest, schema))


def store_and_digest(turns: DataFrame, path: str, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Write the formatted segments to ``path`` as Parquet and return the digests of what it then holds."""
    format_conversations(turns, template).write.parquet(path)
    return conversation_digests(turns.sparkSession.read.parquet(path), template)
