"""Sums of word vectors over many texts.

A text's words and a model's vectors meet in groups: each group gets the vector
of a word once, however many of its texts hold the word, and one sum for each
text leaves it.  So what is shuffled are words and their counts, not a vector for
every word of every text.  Where texts are long and many, groups hold a part of
the texts and a part of the words.  Then neither the whole model goes to every
group nor a sum of every text leaves it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 1_000_000
"""Words, counted once a text, that one task holds on average at most."""

_LEAST_ROWS = 200_000
_ROWS_AT_ONCE = 16_384


def _add_up(words: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """``id, vector, known`` for the texts of one group."""
    kinds = pd.Index(vectors["word"].unique())
    at = kinds.get_indexer(words["word"])
    words, at = words[at >= 0], at[at >= 0]
    if not len(words):
        return pd.DataFrame({"id": [], "vector": [], "known": []}, dtype=object)
    # A word that the model lists twice counts twice, as in a join.
    listed = kinds.get_indexer(vectors["word"])
    matrix = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
    if len(listed) > len(kinds):
        total = np.zeros((len(kinds), matrix.shape[1]))
        np.add.at(total, listed, matrix)
        matrix = total
    else:
        matrix = matrix[np.argsort(listed)]
    code, ids = pd.factorize(words["id"])
    order = np.lexsort((at, code))
    code, at, times = code[order], at[order], words["count"].to_numpy()[order]
    sums = np.zeros((len(ids), matrix.shape[1]))
    for start in range(0, len(code), _ROWS_AT_ONCE):
        part = slice(start, start + _ROWS_AT_ONCE)
        texts, first = np.unique(code[part], return_index=True)
        sums[texts] += np.add.reduceat(matrix[at[part]] * times[part, None], first)
    known = np.bincount(code, times * np.bincount(listed)[at], len(ids)).astype(np.int64)
    return pd.DataFrame({"id": ids, "vector": list(sums), "known": known})


def word_parts(rows: int, texts: int, words: int, groups: int) -> int:
    """The number of parts to divide a model's ``words`` into, so that ``groups`` groups exchange least.

    With more parts a word goes to fewer groups, but a text's sum comes in more
    pieces, each as large as two vectors of a model in single precision.
    """
    def sent(parts: int) -> int:
        sums = 2 * min(texts * parts, rows) if parts > 1 else 0
        return min(words * -(-groups // parts), rows) + sums

    return min(range(1, groups + 1), key=sent)


def summed_vectors(counts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``id, vector, known``: the count-weighted sum of the word vectors of every text, in double precision.

    ``counts`` has one row ``id, word, count`` for each word of a text and is
    read three times, so it should be stored.  ``vectors`` has ``word, vector``.  ``known``
    counts the words that have a vector; texts without one give no row.
    """
    counts = counts.where(F.col("word").isNotNull()).select("id", "word", F.col("count").cast("long").alias("count"))
    size = counts.agg(F.count("*").alias("rows"), F.approx_count_distinct("id").alias("texts")).first()
    groups = max(1, -(-size.rows // GROUP_ROWS),
                 min(3 * counts.sparkSession.sparkContext.defaultParallelism, -(-size.rows // _LEAST_ROWS)))
    parts = word_parts(size.rows, size.texts, vectors.count(), groups) if groups > 1 else 1
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    grouped = counts.withColumn("group", (F.pmod(F.xxhash64("id"), F.lit(-(-groups // parts))) * parts + part).cast("int"))
    wanted = grouped.select("group", "word").distinct().join(vectors.select("word", "vector"), "word")
    kind = counts.schema["id"].dataType.simpleString()
    sums = (grouped.groupBy("group").cogroup(wanted.toDF(*wanted.columns).groupBy("group"))
            .applyInPandas(_add_up, f"id {kind}, vector array<double>, known long"))
    if parts == 1:
        return sums
    pieces = F.collect_list("vector")
    return sums.groupBy("id").agg(pieces.alias("pieces"), F.sum("known").alias("known")).select(
        "id", F.aggregate(F.slice("pieces", 2, parts), F.col("pieces")[0],
                          lambda total, piece: F.zip_with(total, piece, lambda x, y: x + y)).alias("vector"), "known")
