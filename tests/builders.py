"""Small hand-built inputs shaped like the log topic and the model store."""

from __future__ import annotations

import datetime as dt
import json

from cilex import schema as S

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def record(url: str | None, message, result: str | None = "FAILURE", name: str | None = None,
           build: int | None = 1) -> str:
    """A well-formed log record value (made up for the tests)."""
    artifacts = {"original_url": url}
    if name is not None:
        artifacts["name"] = name
    return json.dumps({"message": message,
                       "ci_job": {"name": "job", "build": build, "result": result,
                                  "artifacts": artifacts},
                       "host": "runner.invalid"})


def topic_rows(values, partition: int = 0, start: int = 0, key: bytes | None = None):
    """Topic rows for ``values`` (str or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        rows.append((key, None if v is None else v.encode("utf-8"), "ci-logs", partition,
                     start + i, T0 + dt.timedelta(seconds=start + i), 0))
    return rows


def topic_df(spark, values, partition: int = 0, start: int = 0):
    return spark.createDataFrame(topic_rows(values, partition, start), S.TOPIC)


def vectors_df(spark, pairs, model_date: dt.date | None = None):
    """``word, vector`` (or with ``model_date``) from (word, list of floats) pairs."""
    if model_date is None:
        return spark.createDataFrame([(w, [float(x) for x in v]) for w, v in pairs],
                                     "word string, vector array<float>")
    return spark.createDataFrame([(model_date, w, [float(x) for x in v]) for w, v in pairs],
                                 S.MODEL_VECTORS)
