"""Helpers for span arrays: `kind`, `start` and `end`, in code points with `end` exclusive."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` strings."""
    labels = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(labels, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[kind]`. Null text stays null.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's kind.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _redact(text, spans) for text, spans in pairs], pa.string()
        )

    has_spans = F.size(spans) > 0
    return F.coalesce(
        F.arrow_udf(redact_batch, "string")(F.when(has_spans, text), spans), text
    )


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
