"""Which tokens of two tokenizers cover the same text, and which ids correspond over a corpus.

A is a byte-level BPE (``tokenizers`` JSON) whose ids follow the order of its
merges, B a sentence-piece BPE with byte fallback.  Both encode a space and the text, so their tokens tile the same
bytes.  Tokens and bytes form sparse incidence matrices in compressed rows
(:class:`Csr`).  A row-by-row product A·Bᵀ then links tokens of both sides:

* ``bytes``: each token with its bytes; linked tokens overlap, the weight is the number of shared bytes;
* ``ends``: each token with its last byte; linked tokens end together;
* ``groups``: each token with its group; linked tokens share a group.  Groups are cut where an A and a B token
  end together.

Tasks align whole texts on their own.  Only counts of id pairs are shuffled,
one row per text and pair, and joined back by pair.

Odd input: null, empty and undecodable texts (the bytes of either side differ
from the text's) have no tokens and no links.  Repeated and null ids are kept,
one result row per input row; other columns are ignored.  Long texts are cut
before a space that follows another character, where neither tokenizer has a
token that reaches across; a run without such a place is encoded in one go.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cilex.session import stored

# Texts are encoded in pieces of about this many characters, as many at a time.
PIECE_CHARS = 1 << 16
KINDS = ("bytes", "ends", "groups")
# Separators in the text of a grouping: after a token, after the last A and the last B token of a group.
_MARKS = ",|;"
# How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Csr(NamedTuple):
    """A 0/1 matrix in compressed rows: row i has its ones at ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray


class Links(NamedTuple):
    """Non-zero cells of a product: linked tokens by their places on both sides, and the weight."""
    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray


def transposed(m: Csr, n_columns: int) -> Csr:
    """The transpose; entries keep their order, so columns still ascend in every row."""
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    counts = np.bincount(m.columns, minlength=n_columns)
    return Csr(np.r_[0, np.cumsum(counts)], rows[order])


def product(a: Csr, bt: Csr) -> Links:
    """A·Bᵀ row by row: a row of the result adds up the rows of ``bt`` that the row of ``a`` names."""
    sizes = np.diff(bt.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    columns = bt.columns[np.arange(sizes.sum()) + np.repeat(bt.starts[a.columns] - before, sizes)]
    if not len(rows):
        return Links(rows, columns, rows)
    order = np.lexsort((columns, rows))
    rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (np.diff(columns) != 0)])
    return Links(rows[first], columns[first], np.diff(np.r_[first, len(rows)]))


def _incidence(ends: np.ndarray, kind: str, cuts: np.ndarray) -> Csr:
    """Tokens that end at ``ends`` against their bytes, last bytes or groups."""
    if kind == "bytes":
        return Csr(np.r_[0, ends], np.arange(ends[-1] if len(ends) else 0))
    column = ends - 1 if kind == "ends" else np.searchsorted(cuts, ends)
    return Csr(np.arange(len(ends) + 1), column)


def link_tokens(a_ends: np.ndarray, b_ends: np.ndarray, kind: str = "bytes") -> Links:
    """Link two tilings of the same bytes, given where their tokens end."""
    if kind not in KINDS:
        raise ValueError(f"unknown kind of link {kind!r}: expected one of {', '.join(KINDS)}")
    size = int(a_ends[-1]) if len(a_ends) else 0
    cuts = np.empty(0, dtype=np.int64)
    if kind == "groups":
        cuts = a_ends[link_tokens(a_ends, b_ends, "ends").a]
    return product(_incidence(a_ends, kind, cuts), transposed(_incidence(b_ends, kind, cuts), size))


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_level_json: str, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        byte_of = byte_of_character()
        spec = json.loads(byte_level_json)
        # The strings of special tokens are ordinary text here.
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ids = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            a_bytes[i] = token
        b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
                           else piece.replace("▁", " ").encode("utf-8"))
        self.bytes = [pa.array(v, pa.binary()) for v in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(x) for x in v], dtype=np.int64) for v in (a_bytes, b_bytes)]
        self.labels = pa.array([f"{i}{mark}" for i in range(max(len(a_bytes), len(b_bytes))) for mark in _MARKS])

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and tokens per text, on both sides."""
        sides = [self.a.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], self.b.encode(texts, num_threads=1)
        return [(np.concatenate([np.asarray(ids, np.int64) for ids in side]), np.array([len(ids) for ids in side]))
                for side in sides]

    def align(self, texts: list[str], kind: str) -> list[Aligned | None]:
        """Align every text; None where the tokens of a side don't give its bytes back."""
        wanted = [b" " + t.encode("utf-8") for t in texts]
        sides = self._encode(texts)
        good = np.ones(len(texts), dtype=bool)
        for (ids, counts), token_bytes in zip(sides, self.bytes):
            joined, at = _joined(token_bytes, ids, counts)
            good &= [joined[x:y] == w for x, y, w in zip(at, at[1:], wanted)]
        (a, n_a), (b, n_b) = ((ids[np.repeat(good, n)], n[good]) for ids, n in sides)
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b))]
        together = link_tokens(*ends, "ends")
        links = together if kind == "ends" else link_tokens(*ends, kind)
        # Every A token comes after the B tokens of earlier groups, every B token after the A tokens of its own.
        mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        mark_a[together.a], mark_b[together.b] = 1, 2
        group_a, group_b = np.cumsum(mark_a == 1) - (mark_a == 1), np.cumsum(mark_b == 2) - (mark_b == 2)
        label = np.empty(len(a) + len(b), dtype=np.int64)
        label[np.arange(len(a)) + np.r_[0, together.b + 1][group_a]] = 3 * a + mark_a
        label[np.arange(len(b)) + (together.a + 1)[group_b]] = 3 * b + mark_b
        groups, at = _joined(self.labels, label, n_a + n_b)
        a_at, b_at = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
        link_at, cut_at = np.searchsorted(links.a, a_at), np.searchsorted(together.a, a_at)
        out: list[Aligned | None] = [None] * len(texts)
        for k, i in enumerate(np.flatnonzero(good)):
            own = slice(link_at[k], link_at[k + 1])
            out[i] = Aligned(a[a_at[k]:a_at[k + 1]], b[b_at[k]:b_at[k + 1]], int(cut_at[k + 1] - cut_at[k]),
                             groups[at[k]:at[k + 1]],
                             Links(links.a[own] - a_at[k], links.b[own] - b_at[k], links.weight[own]))
        return out


class Aligned(NamedTuple):
    """The tokens of one text on both sides, their grouping as text, and the links between them."""
    a: np.ndarray
    b: np.ndarray
    n_groups: int
    groups: bytes
    links: Links


def _joined(values: pa.Array, index: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen values as one byte string, and where every ``counts`` of them start in it."""
    taken = pc.take(values, pa.array(index))
    offsets = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1) if len(taken) else np.zeros(1, np.int32)
    data = taken.buffers()[2]
    return data.to_pybytes() if data else b"", offsets[np.r_[0, np.cumsum(counts, dtype=np.int64)]]


def _pieces(text: str) -> list[str]:
    """Cut a text before spaces; each piece is without the space it starts with, which both tokenizers add."""
    pieces, start = [], 0
    cut = re.compile(r"\S (?=.)", re.DOTALL)
    while len(text) - start > PIECE_CHARS and (found := cut.search(text, start + PIECE_CHARS)):
        pieces.append(text[start:found.start() + 1])
        start = found.end()
    return [*pieces, text[start:]]


def _aligned_texts(aligner: Aligner, texts: list[str | None], kind: str) -> Iterator[tuple[int, list[Aligned | None]]]:
    """Each text's number with its pieces aligned; short texts are encoded together."""
    waiting: list[tuple[int, str]] = []
    size = 0

    def flush():
        done = aligner.align([p for _, p in waiting], kind)
        return [(i, [d]) for (i, _), d in zip(waiting, done)]

    for i, text in enumerate(texts):
        if not text:
            yield i, []
        elif len(text) > PIECE_CHARS:
            yield i, [x for p in _pieces(text) for x in aligner.align([p], kind)]
        else:
            waiting.append((i, text))
            size += len(text)
            if size > PIECE_CHARS:
                yield from flush()
                waiting, size = [], 0
    if waiting:
        yield from flush()


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(byte_level_json: str, pieces: bytes) -> Aligner:
    """One aligner per Python worker: building it reads both vocabularies."""
    key = hash((byte_level_json, pieces))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(byte_level_json, pieces)
    return _ALIGNERS[key]


def _models(df: DataFrame, byte_level_file: str | None, piece_file: str | None):
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        a = f.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return df.sparkSession.sparkContext.broadcast((a, f.read()))


def align_tokens(docs: DataFrame, kind: str = "bytes", byte_level_file: str | None = None,
                 piece_file: str | None = None) -> DataFrame:
    """The tokens of every text on both sides and the links between them.

    Returns ``doc_id, a_ids, b_ids`` and the parallel arrays ``link_a, link_b,
    weight``: places of linked tokens in the two lists, from 0.
    """
    models = _models(docs, byte_level_file, piece_file)

    def run(batches):
        aligner = _aligner(*models.value)
        for batch in batches:
            ids = batch.column(0)
            for i, parts in _aligned_texts(aligner, batch.column(1).to_pylist(), kind):
                parts = [] if None in [p if p is None else 0 for p in parts] else parts
                a_at, b_at = np.cumsum([0, *(len(p.a) for p in parts)]), np.cumsum([0, *(len(p.b) for p in parts)])
                columns = [[p.a for p in parts], [p.b for p in parts],
                           [p.links.a + x for p, x in zip(parts, a_at)], [p.links.b + x for p, x in zip(parts, b_at)],
                           [p.links.weight for p in parts]]
                lists = [pa.array([np.concatenate(c) if c else np.empty(0, np.int64)], pa.list_(pa.int32()))
                         for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(i, 1), *lists], ["doc_id", "a_ids", "b_ids", "link_a", "link_b", "weight"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>, weight array<int>")


_SUMMARY = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>")


def _summary(parts: list[Aligned | None]) -> tuple:
    """One text's counts, the digest of its grouping, and how often each id pair is linked."""
    if not parts or any(p is None for p in parts):
        return 0, 0, 0, 0, "", [], []
    digest = hashlib.sha256()
    for i, p in enumerate(parts):
        digest.update(p.groups if i < len(parts) - 1 else memoryview(p.groups)[:-1])
    keys = np.concatenate([p.a[p.links.a] << 32 | p.b[p.links.b] for p in parts])
    pairs, times = np.unique(keys, return_counts=True)
    return (sum(len(p.a) for p in parts), sum(len(p.b) for p in parts), sum(p.n_groups for p in parts), len(keys),
            digest.hexdigest(), pairs, times)


def alignment_table(docs: DataFrame, kind: str = "ends", byte_level_file: str | None = None,
                    piece_file: str | None = None) -> DataFrame:
    """Per text, how its tokens align and how well its links agree with the whole corpus.

    ``n_a, n_b, n_groups, n_links``; ``n_best``: links whose id pair is the most
    frequent one of its B id in the corpus; ``count_sum``: corpus counts of the
    linked pairs, added up; ``groups_sha256``: digest of the grouping, ids by
    ',', sides by '|', groups by ';' ('' without tokens).
    """
    models = _models(docs, byte_level_file, piece_file)

    def run(batches):
        aligner = _aligner(*models.value)
        names = [f.split()[0] for f in _SUMMARY.split(", ")]
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows, held = [], 0
            for i, parts in _aligned_texts(aligner, batch.column(1).to_pylist(), kind):
                rows.append((ids[i], *_summary(parts)))
                held += len(rows[-1][6])
                if held > PIECE_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    aligned = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, _SUMMARY)
    # Rows are numbered once, as ids may repeat; the numbers are fixed by the written table.
    texts = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")
    links = (texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l"))
             .select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times")))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    counts = (links.groupBy("pair").agg(F.sum("times").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(of_b)))
    agreement = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return (texts.drop("pairs", "times").join(agreement, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))
