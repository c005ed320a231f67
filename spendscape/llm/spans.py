"""Utilities for replacing character spans in text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import size, when

from spendscape.llm.frames import block_udf, quoted_col, sanitize_text


def replace_spans(text_col: str, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text_col`` with ``replacement``, merging overlapping spans.

    ``spans`` is an array of structs with ``start`` and ``end`` in code points, sorted by start.
    Text with no spans, including null text, is returned unchanged and is not sent to Python.
    """

    def replace_block(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and replace_spans_in_text(text, row_spans, replacement)
                for text, row_spans in rows
            ],
            texts.type,
        )

    has_spans = size(spans) > 0
    replaced = block_udf(replace_block, "string")(
        when(has_spans, sanitize_text(text_col)), spans
    )
    return when(has_spans, replaced).otherwise(quoted_col(text_col))


def replace_spans_in_text(text: str, spans: list[dict], replacement: str) -> str:
    """Apply the ``replace_spans`` logic to a single string, for use inside a task."""
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts.append(text[position : span["start"]])
        position = max(position, span["end"])
    return replacement.join([*parts, text[position:]])
