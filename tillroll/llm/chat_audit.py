"""Parse rendered chats to verify that their turns and loss mask match the source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.chat import ChatTemplate

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(
    sections: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only the output of `render_conversations`.

    turns_sha256 covers each turn's role and text, each followed by a line feed. loss_chars and loss_sha256 cover the
    unescaped text under the loss mask. Hashing is sequential, so a conversation's sections are streamed in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    ordered = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section")
    )
    return ordered.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(
    conv_id: int | None, sections: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for section in sections:
        formatted = section["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in section["loss_spans"]:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))
