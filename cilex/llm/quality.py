"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, yet what makes a document bad may fill only
part of it.  Every text is cut into passages, each passage is encoded from its
hashed byte trigrams, and a gated attention layer (Ilse, Tomczak and Welling,
2018) learns from the documents' labels how much each passage counts.  The
score comes from the passages' weighted mean.

The model is fitted on the driver from a sample of at most ``SAMPLE`` labelled
documents.  Of texts over ``SAMPLE_BYTES`` it learns from that much, in passages
from all over the text; scoring reads every text in full.

Defined results for odd input: null texts are scored like empty ones; equal
texts get equal scores; labels other than 0 and 1 are ignored; without any
label every text scores 1, so nothing is rejected unseen; other columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 4000
SAMPLE_BYTES = 20_000
THRESHOLD = 0.7
PASSAGE_BYTES = 1024

_HASH_BITS = 10
_WIDTH = (1 << _HASH_BITS) + 3
_HIDDEN = 24
_GATE = 16
_BLOCK = 2048


def passage_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A row per passage ``data[start:end]``; passages follow each other in ``data``."""
    n, length, bins = len(start), end - start, (1 << _HASH_BITS) + 1
    grams = np.maximum(length - 2, 0)
    part = np.zeros(length.sum() + 2, dtype=np.uint32)
    part[:-2] = data[start[0]:end[-1]]
    code = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(32 - _HASH_BITS)
    # The two last bytes of a passage start no trigram; they go to a bin of their own.
    last = end[length > 0] - start[0] - 1
    code[last] = code[np.maximum(last - 1, 0)] = bins - 1
    code = np.repeat(np.arange(n) * bins, length) + code
    counts = np.bincount(code, minlength=n * bins).reshape(n, bins)[:, :-1].astype(np.float32)
    share = counts / np.maximum(grams, 1)[:, None].astype(np.float32)
    concentration = np.log((share ** 2).sum(axis=1) + 1e-3)
    used = (counts > 0).sum(axis=1) / np.maximum(np.minimum(grams, 512), 1)
    return np.column_stack([4 * np.sqrt(share), concentration, used, np.log1p(length) / 7]).astype(np.float32)


def _passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every passage and the number of passages of each text (at least one)."""
    size = np.diff(offsets)
    n = np.maximum(-(-size // PASSAGE_BYTES), 1)
    owner = np.repeat(np.arange(len(size)), n)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    start = offsets[owner] + within * PASSAGE_BYTES
    return start, np.minimum(start + PASSAGE_BYTES, offsets[owner + 1]), n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """A gated attention network over passage features."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)

        def layer(a: int, b: int) -> np.ndarray:
            return (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

        self.p = {"encode": layer(_WIDTH, _HIDDEN), "encode_0": np.zeros(_HIDDEN, np.float32),
                  "value": layer(_HIDDEN, _GATE), "gate": layer(_HIDDEN, _GATE), "weight": layer(_GATE, 1)[:, 0],
                  "score": layer(_HIDDEN, 1)[:, 0], "score_0": np.zeros(1, np.float32)}

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.p["encode"] + self.p["encode_0"])

    def attend(self, hidden: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        """Attention weights and the score of documents with ``n`` passages each."""
        value, gate = np.tanh(hidden @ self.p["value"]), _sigmoid(hidden @ self.p["gate"])
        energy = np.exp(np.clip((value * gate) @ self.p["weight"], -20, 20))
        first = np.cumsum(n) - n
        weight = energy / np.repeat(np.add.reduceat(energy, first), n)
        mean = np.add.reduceat(weight[:, None] * hidden, first, axis=0)
        return {"value": value, "gate": gate, "weight": weight, "mean": mean,
                "score": _sigmoid(mean @ self.p["score"] + self.p["score_0"])}

    def gradients(self, features: np.ndarray, n: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        p, hidden = self.p, self.encode(features)
        out = self.attend(hidden, n)
        error = (out["score"] - labels) / len(labels)
        d_mean = np.repeat(error[:, None] * p["score"], n, axis=0)
        d_weight = (d_mean * hidden).sum(axis=1)
        average = np.repeat(np.add.reduceat(d_weight * out["weight"], np.cumsum(n) - n), n)
        d_energy = out["weight"] * (d_weight - average)
        d_gated = d_energy[:, None] * p["weight"]
        d_value = d_gated * out["gate"] * (1 - out["value"] ** 2)
        d_gate = d_gated * out["value"] * out["gate"] * (1 - out["gate"])
        d_hidden = out["weight"][:, None] * d_mean + d_value @ p["value"].T + d_gate @ p["gate"].T
        d_encode = d_hidden * (1 - hidden ** 2)
        return {"encode": features.T @ d_encode, "encode_0": d_encode.sum(axis=0), "value": hidden.T @ d_value,
                "gate": hidden.T @ d_gate, "weight": (out["value"] * out["gate"]).T @ d_energy,
                "score": out["mean"].T @ error, "score_0": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, n: np.ndarray, labels: np.ndarray, epochs: int = 15, batch: int = 64,
            rate: float = 0.003, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
        """Adam over shuffled batches of documents."""
        rng, first, step = np.random.default_rng(seed), np.cumsum(n) - n, 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(n))
            for docs in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                rows = np.concatenate([np.arange(first[d], first[d] + n[d]) for d in docs])
                for k, g in self.gradients(features[rows], n[docs], labels[docs]).items():
                    m, v = moments[k]
                    g = g + decay * self.p[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.p[k] -= (rate * (m / (1 - 0.9 ** step))
                                  / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text of a binary array, read in blocks of passages."""
        texts = texts.fill_null(b"") if texts.null_count else texts
        if not len(texts):
            return np.empty(0)
        _, offsets, data = texts.buffers()
        wide = pa.types.is_large_binary(texts.type)
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        start, end, n = _passages(offsets.astype(np.int64))
        hidden = [self.encode(passage_features(data, start[i:i + _BLOCK], end[i:i + _BLOCK]))
                  for i in range(0, len(start), _BLOCK)]
        return self.attend(np.concatenate(hidden), n)["score"]


def _excerpt(text: Column) -> Column:
    """A text, or passages at even distances over all of it where it exceeds ``SAMPLE_BYTES``."""
    n = SAMPLE_BYTES // PASSAGE_BYTES
    gap = (F.length(text) - PASSAGE_BYTES) / (n - 1)
    passages = [F.substring(text, F.floor(gap * i).cast("int") + 1, F.lit(PASSAGE_BYTES)) for i in range(n)]
    return F.when(F.length(text) > SAMPLE_BYTES, F.concat(*passages)).otherwise(text)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> AttentionModel | None:
    """Fit the model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``)."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
            .select("doc_id", "quality", _excerpt(F.col("text")).alias("text"))
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas())
    if rows.empty:
        return None
    texts = [bytes(t) if t is not None else b"" for t in rows["text"]]
    start, end, n = _passages(np.cumsum([0, *map(len, texts)]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    features = np.concatenate([passage_features(data, start[i:i + _BLOCK], end[i:i + _BLOCK])
                               for i in range(0, len(start), _BLOCK)])
    return AttentionModel(seed).fit(features, n, rows["quality"].to_numpy(np.float32))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels training never sees: a fixed quarter, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, model: AttentionModel | None, column: str = "score") -> DataFrame:
    """``docs`` with the quality of ``text`` from 0 (bad) to 1 (good) in ``column``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts).astype(float) if model else np.ones(len(texts)))

    return docs.withColumn(column, score(F.col("text").cast("binary")))


def quality_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; held-out labels are not learnt from."""
    model = train(docs, labels.where(~held_out()))
    return (score_documents(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    model = train(docs, labels.where(~held_out()))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_documents(rows, model).where(F.col("score") >= threshold).select("row.*")
