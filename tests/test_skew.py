"""A topic where one artifact holds a third of all messages."""

from __future__ import annotations

import datetime as dt
import random
import shutil

from cilex import schema as S
from cilex.plans import queries as Q
from cilex.plans import reference_sql
from tests.builders import record, topic_rows
from tests.compare import duck_rows, same_rows
from tests.conftest import data_dir

WORDS = ["timeout", "connect", "refused", "socket", "gateway", "deploy", "failure", "retrying",
         "checkout", "compile", "linker", "artifact", "upload", "network", "disk", "quota"]


def skewed_folder(spark, scratch):
    """Tables copied from sf0.001 with a made-up, skewed log topic."""
    rng = random.Random(7)
    values = []
    for i in range(3000):
        url = "https://ci.invalid/j/hot/1/artifact/console.log" if i % 3 == 0 else \
            f"https://ci.invalid/j/{rng.randrange(60)}/1/artifact/console.log"
        msg = " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 9)))
        values.append(record(url, f"2026-03-01 00:00:{i % 60:02d}  {msg}."))
    rows = []
    for p in range(4):
        part = values[p::4]
        rows.extend(topic_rows(part, partition=p))
    spark.createDataFrame(rows, S.TOPIC).coalesce(3).write.parquet(f"{scratch}/log_messages.parquet")
    for t in ("indexed_logs", "stop_words", "run_requests"):
        shutil.copy(f"{data_dir('sf0.001')}/{t}.parquet", f"{scratch}/{t}.parquet")
    # The stored versions plus a made-up newer one whose words occur in this
    # topic, so the report is not empty.
    vecs = [(dt.date(2030, 1, 1), w, [rng.gauss(0.0, 1.0) for _ in range(100)]) for w in WORDS]
    base = spark.read.parquet(f"{data_dir('sf0.001')}/model_vectors.parquet")
    base.unionByName(spark.createDataFrame(vecs, S.MODEL_VECTORS)).coalesce(1) \
        .write.parquet(f"{scratch}/model_vectors.parquet")
    return scratch


def test_skewed_topic_matches_reference_sql(spark, scratch):
    folder = skewed_folder(spark, scratch)
    for name in ("prepare_corpus", "vocabulary", "artifact_keywords", "generate_report", "corpus_funnel"):
        got = getattr(Q, name)(spark, folder).collect()
        a, b = same_rows(got, duck_rows(folder, reference_sql.ORACLE_SQL[name]))
        assert a == b, name
    report = Q.generate_report(spark, folder).collect()
    assert sorted(r.id for r in report) == list(range(1, len(report) + 1))
    assert any(r.artifact_url.endswith("/hot/1/artifact/console.log") for r in report)
