"""Small tables for the tests of the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """Documents with ids from 0, also with columns whose names operators use themselves."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), 1, "x", 2.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT + ", component_id int, row string, score double")


#: Made-up words; the last texts are odd on purpose.
WORDS = [f"w{i * 7919 % 1000}" for i in range(400)]
TEXTS = [" ".join(WORDS[:60]), " ".join(WORDS[:60]), " ".join(WORDS[100:160]), " ".join(WORDS[90:150]),
         "", None, "  \n", "one", "a " * 500, " ".join(WORDS[:30] + WORDS[300:330])]
