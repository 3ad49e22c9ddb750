"""Byte-pair encoding and decoding of whole documents.

The tokenizer file's own normaliser and splitting rule cut a text into pieces,
and each distinct piece is encoded once per worker: its merges come from a
segment tree over the ranks of its adjacent symbol pairs.  The root of the tree names the leftmost pair of
the lowest rank; merging it changes at most three leaves, each updated in
logarithmic time, until no pair can be merged.  A piece of n symbols thus takes
O(n log n) steps, also when a text has no white space at all.

Defined results for odd input: a null text is encoded as an empty one; empty
texts and texts of white space have no tokens; special tokens written out in a
text are recognised as such, as the tokenizer file asks; equal rows give equal
rows; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_PIECES = 400_000
"""Distinct pieces a worker remembers beside those of the texts at hand; bounds its memory."""

SLICE_BYTES = 2_000_000
"""Text encoded before a batch of results is handed on; bounds a worker's memory."""

_POSITION_BITS = 32
_NO_PAIR = 1 << 62
_SHORT_BITS = 6
"""Pieces of up to 2 ** _SHORT_BITS bytes are merged many at a time."""


def default_tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply byte-pair merges to one piece.

    ``merges`` maps a pair of symbol ids to its rank and the id of the merged
    symbol.  The lowest rank goes first and, among equal ranks, the leftmost.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * size)
    out = list(symbols)
    found = False
    for i in range(n - 1):
        pair = merges.get((out[i], out[i + 1]))
        if pair:
            tree[size + i] = pair[0] << _POSITION_BITS | i
            found = True
    if not found:
        return out
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            value = value if value < other else other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    before = list(range(-1, n - 1))
    after = list(range(1, n + 1))
    while tree[1] != _NO_PAIR:
        i = tree[1] & ((1 << _POSITION_BITS) - 1)
        j = after[i]
        out[i] = merges[out[i], out[j]][1]
        out[j] = -1
        k = after[i] = after[j]
        if tree[size + j] != _NO_PAIR:
            update(j, _NO_PAIR)
        if k < n:
            before[k] = i
            pair = merges.get((out[i], out[k]))
            update(i, pair[0] << _POSITION_BITS | i if pair else _NO_PAIR)
        else:
            update(i, _NO_PAIR)
        h = before[i]
        if h >= 0:
            pair = merges.get((out[h], out[i]))
            update(h, pair[0] << _POSITION_BITS | h if pair else _NO_PAIR)
    return [s for s in out if s >= 0]


class _MergeTable:
    """Merge rules as sorted arrays, for looking up many symbol pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        pairs = np.array([a << 32 | b for a, b in merges], dtype=np.int64)
        rules = np.array(list(merges.values()), dtype=np.int64).reshape(-1, 2)
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(rules[order, 0], 0)
        self.merged = np.zeros(int(rules[:, 0].max(initial=0)) + 1, dtype=np.int64)
        self.merged[rules[:, 0]] = rules[:, 1]

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Tree leaves of symbol pairs; a negative symbol forms no pair."""
        pair = left << 32 | np.maximum(right, 0)
        at = np.searchsorted(self._pairs, pair)
        known = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[at] << _POSITION_BITS | position, _NO_PAIR)


def merge_pieces(symbols: np.ndarray, table: _MergeTable) -> np.ndarray:
    """``merge_symbols`` for many short pieces at once, one segment tree each.

    ``symbols`` has a column per piece, filled up with -1; the result has -1
    wherever a symbol was merged into an earlier one.
    """
    n, pieces = symbols.shape
    size = 1 << max(0, (n - 2).bit_length())
    out = np.vstack([symbols, np.full((1, pieces), -1)]).astype(np.int64)
    tree = np.full((2 * size, pieces), _NO_PAIR)
    tree[size:size + n - 1] = table.leaves(out[:n - 1], out[1:n], np.arange(n - 1)[:, None])
    for node in range(size - 1, 0, -1):
        tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
    before = np.repeat(np.arange(-1, n)[:, None], pieces, axis=1)
    after = np.repeat(np.arange(1, n + 2)[:, None], pieces, axis=1)
    row = np.flatnonzero(tree[1 if size > 1 else size] != _NO_PAIR)
    while len(row):
        root = tree[1, row]
        i = root & ((1 << _POSITION_BITS) - 1)
        j = after[i, row]
        k = after[j, row]
        out[i, row] = table.merged[root >> _POSITION_BITS]
        out[j, row] = -1
        after[i, row] = k
        before[k, row] = i
        h = before[i, row]
        changed = [(i, table.leaves(out[i, row], out[k, row], i)), (np.minimum(j, size - 1), _NO_PAIR)]
        has_left = np.flatnonzero(h >= 0)
        for position, leaf in changed:
            tree[size + position, row] = leaf
        left, left_row = h[has_left], row[has_left]
        tree[size + left, left_row] = table.leaves(out[left, left_row], out[i[has_left], left_row], left)
        for position, at in ((i, row), (np.minimum(j, size - 1), row), (left, left_row)):
            node = (size + position) >> 1
            while node.size and node[0]:
                tree[node, at] = np.minimum(tree[2 * node, at], tree[2 * node + 1, at])
                node = node >> 1
        row = row[tree[1, row] != _NO_PAIR]
    return out[:n]


class _Encoder:
    """Encodes texts with one tokenizer file and remembers the pieces it has met."""

    # A chunk between white space with a character beyond those on whose classes
    # all Unicode versions agree and that are in composed form already.
    _OTHER_CHUNK = re.compile(r"(?<![^ \t-\r])[!-~\xa1-\u024f]*+[^ \t-\r!-~\xa1-\u024f][^ \t-\r]*")

    _OTHER = re.compile(r"[^ \t-\r!-~\xa1-\u024f]")
    # Letters and numbers up to U+024F.
    _CLASSES = {r"\p{L}": "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"\p{N}": "0-9²³¹¼-¾"}

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(tokenizer_json)
        file = json.loads(tokenizer_json)
        model = file["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self._normalize = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, latin in self._CLASSES.items():
            pattern = pattern.replace(name, latin)
        self._latin_pieces = re.compile(pattern).findall
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._table = _MergeTable(self._merges)
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._added = {text: array("i", [i]).tobytes() for text, i in added.items()}
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")")
        # The tokenizer writes each byte as one character; samples of one to
        # four bytes show all that occur in UTF-8.
        letters = {}
        samples = [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 4096)]
        for c in map(chr, samples):
            for letter, byte in zip("".join(p for p, _ in self._split(c)), c.encode()):
                letters[letter] = byte
        self._bytes = letters
        self._symbols = np.full((2, 256), -1, dtype=np.int64)
        for letter, byte in letters.items():
            self._symbols[:, byte] = vocab[letter], vocab[letter + suffix]
        names = {i: t for t, i in (vocab | added).items()}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.decimals = pa.array([str(i) for i in range(max(names) + 1)], pa.string())
        self._ids = dict(self._added)

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text and the special tokens written out in it, in order."""
        if any(token in text for token in self._added):
            parts = self._added_pattern.split(text)
            return [p for part in parts for p in ([part] if part in self._added else self._cut(part))]
        if not self._OTHER.search(text):
            return self._latin_pieces(text.lower())
        pieces, at = [], 0
        for m in self._OTHER_CHUNK.finditer(text):
            pieces += self._latin_pieces(text[at:m.start()].lower())
            pieces += [bytes(map(self._bytes.__getitem__, p)).decode() for p, _ in self._split(self._normalize(m[0]))]
            at = m.end()
        return pieces + self._latin_pieces(text[at:].lower())

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        by_size: dict[int, list[bytes]] = {}
        for p in map(str.encode, pieces):
            by_size.setdefault((len(p) - 1).bit_length(), []).append(p)
        for bits, group in by_size.items():
            if bits > _SHORT_BITS:
                for p in group:
                    symbols = self._symbols[0][np.frombuffer(p, np.uint8)]
                    symbols[-1] = self._symbols[1][p[-1]]
                    self._ids[p.decode()] = array("i", merge_symbols(symbols.tolist(), self._merges)).tobytes()
                continue
            width = max(2, 1 << bits)
            lengths = np.fromiter(map(len, group), np.int64, len(group))
            letters = np.array(group, dtype=f"S{width}").view(np.uint8).reshape(-1, width)
            symbols = np.where(np.arange(width) < lengths[:, None], self._symbols[0][letters], -1)
            last = np.arange(len(group)), lengths - 1
            symbols[last] = self._symbols[1][letters[last]]
            ids = merge_pieces(symbols.T, self._table).T
            kept = ids >= 0
            packed = ids[kept].astype(np.int32).tobytes()
            ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
            self._ids.update(zip(map(bytes.decode, group), map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        cut = [self._cut(text or "") for text in texts]
        if len(self._ids) > CACHED_PIECES:
            self._ids = dict(self._added)
        self._learn(set().union(*cut) - self._ids.keys())
        of = self._ids.__getitem__
        encoded = [b"".join(map(of, pieces)) for pieces in cut]
        ends = (np.cumsum([0, *map(len, encoded)]) // 4).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))

    def joined(self, names: pa.Array, ids: pa.ListArray) -> pa.Array:
        """For each row, the entries of ``names`` at its ids, joined by one space."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each row's ids; this vocabulary has no decoder, so tokens are joined by a space."""
        return self.joined(self.tokens, ids)


_ENCODERS: dict[int, _Encoder] = {}


def _encoder(tokenizer_json: str) -> _Encoder:
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = _Encoder(tokenizer_json)
    return _ENCODERS[key]


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass SLICE_BYTES."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _model_text(df: DataFrame, tokenizer_file: str | None):
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (``doc_id, text``)."""
    model = _model_text(docs, tokenizer_file)

    def run(batches):
        encoder = _encoder(model.value)
        for batch in batches:
            for part in _slices(batch, 1):
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids], ["doc_id", "token_ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, text`` for every row of ``encoded`` (``doc_id, token_ids``); null ids decode to an empty text."""
    model = _model_text(encoded, tokenizer_file)

    def run(batches):
        encoder = _encoder(model.value)
        for batch in batches:
            ids = pc.coalesce(batch.column(1), pa.scalar([], batch.column(1).type)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), encoder.decode(ids).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of both directions.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the
    decimal ids joined by one space and ``decoded_sha256`` of the decoded text,
    both in lowercase hex.  Two corpora can so be compared without their texts.
    """
    model = _model_text(docs, tokenizer_file)

    def digest(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in values])

    def run(batches):
        encoder = _encoder(model.value)
        for batch in batches:
            for part in _slices(batch, 1):
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids.value_lengths().cast(pa.int64()),
                     digest(encoder.joined(encoder.decimals, ids)), digest(encoder.decode(ids))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
