"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit of the XXH64 hashes of its word
shingles: 1 where more than half of the hashes have a 1.  Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Candidates come from the pigeonring principle (Qin and Xiao, 2018).  Put the
differing bits of two fingerprints on a ring of eight one-byte segments.  If
there are at most t of them, some segment starts a chain in which the first l
segments hold at most l * t / 8 differing bits, for every l.  With t = 3 the
first two segments are then equal, and of the next three at most one differs.
A fingerprint therefore gets one 4-byte key for each start and each segment
that may differ; only fingerprints sharing a key undergo the full comparison.
Keys see distinct fingerprints only, so exact copies cost nothing here, and a
key shared by very many fingerprints is compared in blocks by many tasks.

Defined results for odd input: null texts and texts without words have the
fingerprint zero and are linked like any other; documents without an id never
name a group unless the whole group has none; repeated rows are copies of each
other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cilex.operators.graph import connected_components
from cilex.session import checkpoint_dir

SEGMENTS = 8
BLOCK = 4096
"""Fingerprints with one key that a single task compares with each other."""

_HASHES_AT_ONCE = 200_000


def _bit_counts(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How often each bit is set in the shingle hashes, and the number of shingles."""
    if len(words) < size:
        size = len(words)
    counts, n = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for at in range(0, n, _HASHES_AT_ONCE):
        part = words[at:at + _HASHES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return counts, n


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    counts, n = _bit_counts(words, shingle_words)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, text_hash long, fingerprint long"))


def _chain_keys(fingerprint_column: str, max_bits: int):
    """An array column of (start, omitted segment, bytes) keys, each packed into one string."""
    equal = -(-SEGMENTS // max_bits) - 1
    loose = min(-(-2 * SEGMENTS // max_bits) - 1, SEGMENTS)
    keys = []
    for start in range(SEGMENTS):
        for omitted in range(equal, loose):
            chain = [(start + i) % SEGMENTS for i in range(loose) if i != omitted]
            mask = sum(0xFF << (8 * s) for s in chain)
            mask -= (mask >> 63) << 64
            keys.append(F.struct(F.lit(start * SEGMENTS + omitted).alias("chain"),
                                 F.col(fingerprint_column).bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; on signed numbers NumPy would count those of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the values connected by differences of at most ``max_bits``."""
    label = np.arange(len(values))
    a, b = [], []
    for i in range(1, len(values)):
        near = np.flatnonzero(_distance(values[:i], values[i]) <= max_bits)
        if len(near):
            groups, first = np.unique(label[near], return_index=True)
            a += [i] * len(groups)
            b += near[first].tolist()
            if len(groups) > 1:
                label[:i][np.isin(label[:i], groups)] = groups[0]
            label[i] = groups[0]
    return values[np.array(a, dtype=int)], values[np.array(b, dtype=int)]


def _link_runs(max_bits: int):
    """Links within each run of equal keys; runs of over BLOCK values are passed on as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(chain, bits, values) -> pa.RecordBatch | None:
            start = np.flatnonzero(np.r_[True, (chain[1:] != chain[:-1]) | (bits[1:] != bits[:-1])])
            size = np.diff(np.r_[start, len(values)])
            pair = start[size == 2]
            pair = pair[_distance(values[pair], values[pair + 1]) <= max_bits]
            a, b, blocks = [values[pair]], [values[pair + 1]], []
            for s, n in zip(start[size > 2], size[size > 2]):
                if n > BLOCK:
                    blocks.append((s, n))
                else:
                    x, y = _forest(values[s:s + n], max_bits)
                    a.append(x)
                    b.append(y)
            a, b = np.concatenate(a), np.concatenate(b)
            none = np.full(len(a), 0)
            parts = [pa.array(a), pa.array(b), pa.array(none, pa.int32()), pa.array(none, pa.int64()),
                     pa.array(none, pa.int32())]
            for s, n in blocks:
                own = [pa.array(values[s:s + n]), pa.nulls(n, pa.int64()), pa.array(np.full(n, chain[s]), pa.int32()),
                       pa.array(np.full(n, bits[s]), pa.int64()), pa.array(np.full(n, -(-n // BLOCK)), pa.int32())]
                parts = [pa.concat_arrays([p, q]) for p, q in zip(parts, own)]
            return pa.RecordBatch.from_arrays(parts, ["a", "b", "chain", "bits", "blocks"])

        held = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            chain, bits, values = rows
            if not len(values):
                continue
            last = np.flatnonzero((chain != chain[-1]) | (bits != bits[-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield links(*(r[:cut] for r in rows))
        if len(held[2]):
            yield links(*held)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b`` links between distinct ``fingerprint`` values that differ in at most ``max_bits``.

    Enough links are returned to connect every group, not every pair of it.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    keyed = (distinct.select("fingerprint", F.explode(_chain_keys("fingerprint", max_bits)).alias("key"))
             .select("key.chain", "key.bits", "fingerprint"))
    found = (keyed.repartition("chain", "bits").sortWithinPartitions("chain", "bits")
             .mapInArrow(_link_runs(max_bits), "a long, b long, chain int, bits long, blocks int")
             .checkpoint())
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    crowded = (found.where("b is null").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _forest(rows["a"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return found.where("b is not null").select("a", "b").union(
        crowded.groupBy("chain", "bits", "low", "high").applyInPandas(block, "a long, b long")).distinct()


def group_documents(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, text_hash, fingerprint`` (long), ``component_id``, the
    smallest document id in the group, and ``kept``: true for the one document
    that stands for the group (all its rows, if it is repeated).
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("first")).checkpoint()
    links = fingerprint_links(distinct.select("fingerprint"), max_bits).checkpoint()
    linked = links.select(F.explode(F.array("a", "b")).alias("node"))
    labels = connected_components(linked, links).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    heads = grouped.groupBy("group").agg(F.min("first").alias("head"))
    heads = grouped.join(heads, "group").select("fingerprint", "head")
    return prints.join(heads, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("head.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
         & (F.col("text_hash") == F.col("head.text_hash"))).alias("kept"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged."""
    kept = (group_documents(docs, shingle_words, max_bits).where("kept")
            .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    kept = kept.select(F.coalesce("id", F.lit(-1)).alias("id"), F.col("id").isNull().alias("no_id"), "hash")
    rows = rows.select(F.coalesce("id", F.lit(-1)).alias("id"), F.col("id").isNull().alias("no_id"), "hash", "row")
    once = Window.partitionBy("id", "no_id", "hash").orderBy("id")
    return (rows.join(kept, ["id", "no_id", "hash"], "left_semi")
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*"))


def group_table(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` as 16 hexadecimal digits and ``component_id`` of every document."""
    return group_documents(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")
