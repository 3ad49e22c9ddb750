"""Removing passages that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document.  A word is removed if
some window over it also starts in a document with a smaller id.  Windows are
judged on the input, so the order of removals does not matter.

Windows that hold the same words must meet.  Each window has a minimiser, the
run of ``GRAM`` words in it with the smallest hash.  Neighbouring windows mostly
share it, and such a stretch (a super-k-mer) travels as one packed string to the
bucket of its minimiser.  There the windows are sorted, and those with equal
words are compared by document.  Words are compared exactly, not by hash.

A passage that very many documents share does not pile up in one bucket: of
equal strings that meet in one slice of the input only that of the smallest
document travels, and the others are settled on the spot.  Nor does a very common
run of ``GRAM`` words in ever new surroundings: the buckets are weighed first, and
windows from a crowded one are dealt out by all their words instead.

Defined results for odd input: null texts have no words; documents shorter than
a window keep all words; documents without an id count as the last ones and
remove nothing from each other; repeated rows give equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
GRAM = 4
SLICE_BYTES = 8_000_000
BUCKETS_PER_PARTITION = 16
CROWDED = 8
"""A bucket is crowded if it holds this many times the text of a mean one ..."""
CROWDED_BYTES = 1_000_000
"""... and more than this."""

_LAST_ID = (1 << 63) - 1
_MARKS = "doc_id long, version long, first int, last int"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values."""
    total = np.zeros(max(len(values) - size + 1, 0), dtype=np.uint64)
    for i in range(size if len(total) else 0):
        total = total * _MIX + values[i:i + len(total)]
    return total


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _MIX


def _stretches(words: list[bytes], crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of each super-k-mer of a document.

    The key is the minimiser or, if that leads to a ``crowded`` bucket, the hash of the whole window.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    key = _lowest(_mixed(_rolling(hashes, GRAM)), WINDOW - GRAM + 1)
    if crowded.any():
        key = np.where(crowded[key % np.uint64(len(crowded))], _mixed(_rolling(hashes, WINDOW)), key)
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return start, np.diff(np.r_[start, len(key)]), key[start]


def _packed(doc: np.ndarray, version: np.ndarray, first: np.ndarray, count: np.ndarray, texts: list[bytes]) -> bytes:
    # Differences, as neighbours are often of one document; those of hashes may wrap around, and so do their sums.
    numbers = [np.diff(doc, prepend=0), np.diff(version, prepend=0), first.astype(np.int64), count.astype(np.int64)]
    # By byte place, so that the many zero bytes come together.
    planes = np.stack(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    # Apart from the words, as the random bytes of hashes would spoil the code for letters.
    head = zstandard.compress(planes, 1)
    return len(doc).to_bytes(8, "little") + len(head).to_bytes(8, "little") + head + zstandard.compress(b"\n".join(texts), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, bytes]:
    n, size = int.from_bytes(packed[:8], "little"), int.from_bytes(packed[8:16], "little")
    planes = np.frombuffer(zstandard.decompress(packed[16:16 + size]), np.uint8).reshape(8, -1).T
    numbers = np.ascontiguousarray(planes).view(np.int64).reshape(4, n).copy()
    numbers[:2] = np.cumsum(numbers[:2], axis=1)
    return numbers, zstandard.decompress(packed[16 + size:])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Documents in slices of about ``SLICE_BYTES``."""
    rows, size = [], 0
    for part in batches:
        for doc_id, version, text in zip(*part.columns):
            rows.append((doc_id.as_py(), version.as_py(), text.as_py()))
            size += len(rows[-1][2])
            if size >= SLICE_BYTES:
                yield rows
                rows, size = [], 0
    yield rows


def _strings(rows: list[tuple[int, int, bytes]], crowded: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, list[bytes]]:
    """The super-k-mers of a slice: document, version, first window and number of windows; bucket; text.

    Those whose text an earlier document of the slice has are settled and get a bucket below 0.
    """
    rows.sort(key=lambda r: r[:2])
    numbers, keys, texts = [], [], []
    for doc_id, hashed, text in rows:
        words = text.split()
        if len(words) < WINDOW:
            continue
        start, n, key = _stretches(words, crowded)
        text = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        begin = np.r_[0, ends][start]
        texts += [text[a:b] for a, b in zip(begin.tolist(), (ends[start + n + WINDOW - 2] - 1).tolist())]
        numbers.append((np.full(len(start), doc_id), np.full(len(start), hashed), start, n))
        keys.append(key)
    if not texts:
        return [], np.empty(0, np.int64), []
    numbers, key = [np.concatenate(c) for c in zip(*numbers)], np.concatenate(keys)
    seen: dict[bytes, int] = {}
    earliest = np.fromiter((seen.setdefault(t, i) for i, t in enumerate(texts)), np.int64, len(texts))
    bucket = (key % np.uint64(len(crowded))).astype(np.int64)
    bucket[numbers[0][earliest] < numbers[0]] = -1 - bucket[0]
    return numbers, bucket, texts


def _weigh(buckets: int):
    """The bytes of text that each bucket would get from a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets)
        for rows in _slices(batches):
            _, bucket, texts = _strings(rows, np.zeros(buckets, bool))
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            total += np.bincount(bucket[bucket >= 0], size[bucket >= 0], buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))],
                                         ["bucket", "size"])

    return run


def _send(crowded: np.ndarray):
    """Pack the super-k-mers of each slice of documents by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            numbers, bucket, texts = _strings(rows, crowded)
            if not texts:
                continue
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order]))
            parts = np.split(order, cuts + 1)
            here = [int(bucket[part[0]]) for part in parts]
            packed = [_packed(*(n[part] for n in numbers), [texts[i] for i in part.tolist()] if b >= 0 else [])
                      for b, part in zip(here, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(here, pa.int32()), pa.array(packed, pa.binary())],
                                             ["bucket", "packed"])

    return run


def _repeated(numbers: np.ndarray, text: bytes) -> np.ndarray:
    """A row (document, version, first word, last word) for each run of windows an earlier document has."""
    doc, version, first, count = numbers
    words = pc.ascii_split_whitespace(pa.array([text], pa.large_string())).values.dictionary_encode()
    words = words.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    length = count + WINDOW - 1
    owner = np.repeat(np.arange(len(doc)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(length) - length, count) + within
    # Mixed first: sums of small numbers would coincide.
    hashed = _rolling((words + np.uint64(1)) * _MIX ^ words << np.uint64(31), WINDOW)[at]
    order = np.argsort(hashed, kind="stable")
    same = hashed[order][1:] == hashed[order][:-1]
    a, b = at[order][1:][same], at[order][:-1][same]
    if any((words[a + i] != words[b + i]).any() for i in range(WINDOW)):
        columns = np.stack([words[at + i] for i in range(WINDOW)])
        order = np.lexsort(columns)
        same = (columns[:, order][:, 1:] == columns[:, order][:, :-1]).all(axis=0)
    start = np.flatnonzero(np.r_[True, ~same])
    earliest = np.minimum.reduceat(doc[owner[order]], start)
    late = np.zeros(len(owner), dtype=bool)
    late[order] = doc[owner[order]] > np.repeat(earliest, np.diff(np.r_[start, len(order)]))
    late = np.flatnonzero(late)
    if not len(late):
        return np.empty((4, 0), np.int64)
    cut = np.r_[True, (np.diff(late) > 1) | (owner[late][1:] != owner[late][:-1])]
    begin, end = late[cut], late[np.r_[cut[1:], True]]
    who = owner[begin]
    return np.stack([doc[who], version[who], first[who] + within[begin], first[who] + within[end] + WINDOW - 1])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of words to remove, from rows sorted by bucket."""

    def marks(bucket: int, packed: list[bytes]) -> pa.RecordBatch:
        parts = [_unpacked(p) for p in packed]
        numbers = np.concatenate([n for n, _ in parts], axis=1)
        if bucket >= 0:
            numbers = _repeated(numbers, b"\n".join(t for _, t in parts))
        else:
            numbers[3] += numbers[2] + WINDOW - 2
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, numbers[:2]), *(pa.array(n.astype(np.int32)) for n in numbers[2:])],
            ["doc_id", "version", "first", "last"])

    current, held = None, []
    for batch in batches:
        for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != current and held:
                yield marks(current, held)
                held = []
            current = bucket
            held.append(packed.as_py())
    if held:
        yield marks(current, held)


def _keyed(docs: DataFrame) -> DataFrame:
    """Id, a number that tells rows of one id apart by their text, and the text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
                       F.xxhash64("text").alias("version"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def crowded_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    """Which buckets minimisers would fill far beyond the mean.  Only one sum per bucket is gathered."""
    sums = _keyed(docs).mapInArrow(_weigh(buckets), "bucket int, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    size = np.zeros(buckets)
    for row in sums.collect():
        size[row.bucket] = row["size"]
    return size > max(CROWDED * size.mean(), CROWDED_BYTES)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, version, first, last``: runs of words of ``docs`` to remove; runs may overlap."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = crowded_buckets(docs, partitions * BUCKETS_PER_PARTITION)
    return (_keyed(docs).mapInArrow(_send(crowded), "bucket int, packed binary")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_judge, _MARKS))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The words each document of ``docs`` (``doc_id, text``) keeps.

    Returns ``doc_id, n_words, n_removed`` and ``text``, the kept words joined by
    one space.
    """
    key = ["doc_id", "version"]
    runs = repeated_passages(docs).groupBy(key).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zstandard.compress(t.as_py(), 1) for t in batch.column(2)]
            yield batch.set_column(2, "text", pa.array(packed, pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*batch.columns):
                words, doc_id = zstandard.decompress(text.as_py()).split(), doc_id.as_py()
                kept = words
                if runs.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, runs.values.field(0).to_numpy(), 1)
                    np.add.at(change, runs.values.field(1).to_numpy() + 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                out.append((None if doc_id == _LAST_ID else doc_id, len(words), len(words) - len(kept),
                            b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4,
                                                [pa.int64(), pa.int64(), pa.int64(), pa.string()])],
                ["doc_id", "n_words", "n_removed", "text"])

    return (_keyed(docs).mapInArrow(pack, "doc_id long, version long, text binary").join(runs, key, "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))


def removal_table(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
