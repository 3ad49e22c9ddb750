"""Spans of text found by patterns, shared by the scans for personal data and secrets.

A span is ``(start, end, kind)`` in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]


def in_order(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans by start, then by the order of ``kinds``."""
    rank = {k: i for i, k in enumerate(kinds)}
    return sorted(set(spans), key=lambda s: (s[0], rank[s[2]], s[1]))


class Cover:
    """Tells whether any of some spans holds another one, in logarithmic time."""

    def __init__(self, spans: Sequence[Span]) -> None:
        ordered = sorted(spans)
        self.starts = [s[0] for s in ordered]
        self.reach = list(accumulate((s[1] for s in ordered), max))

    def holds(self, start: int, end: int) -> bool:
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before - 1] >= end


def written(spans: Sequence[Span]) -> str:
    """``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def span_table(docs: DataFrame, base: Callable[[str], list[Span]], added: Callable[[str, list[Span]], list[Span]],
               kinds: Sequence[str], base_kinds: Sequence[str]) -> DataFrame:
    """One row per document: counts and a digest of the base spans, and all spans.

    ``base`` finds the spans of fixed patterns; ``added`` gets a text and its
    base spans and returns further ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                first = in_order(base(text), base_kinds)
                every = in_order([*first, *added(text, first)], kinds)
                rows.append([*(sum(s[2] == k for s in first) for k in base_kinds),
                             hashlib.sha256(written(first).encode()).hexdigest(), written(every)])
            types = [pa.int64()] * len(base_kinds) + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", *(f"n_{k}" for k in base_kinds), "base_sha256", "spans"]
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in base_kinds), "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def redact(docs: DataFrame, find: Callable[[str], list[Span]], mask: str) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mask``; overlapping spans become one."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for start, end, _ in sorted(find(text)):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index("text")
            kind = batch.schema.field(i).type
            yield batch.set_column(i, "text", pa.array([clean(t.as_py()) for t in batch.column(i)], kind))

    return docs.mapInArrow(run, docs.schema)
