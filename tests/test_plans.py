"""Physical plan shape of the main jobs."""

from __future__ import annotations

from cilex.plans import queries as Q
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_plan_stays_in_the_jvm_and_prunes_columns(spark):
    plan = plan_of(Q.prepare_corpus(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The topic is decoded once into stored records; both reads take only the columns they need.
    assert "struct<partition:int,offset:bigint,message:string,original_url:string>" in plan
    topic = plan_of(Q.clean_log_lines(spark, data_dir("sf0.001")))
    assert "struct<value:binary,partition:int,offset:bigint>" in topic
    # Ranges of an artifact's lines are sorted apart, then put in order.
    assert plan.count("hashpartitioning(artifact_url") == 2


def test_keyword_queries_tokenize_once(spark):
    folder = data_dir("sf0.001")
    for query in (Q.artifact_keywords, Q.unknown_keywords, Q.keyword_coverage, Q.result_term_counts, Q.artifact_vectors):
        # The topic was read while the word counts were stored; the result reads only those.
        assert "log_messages" not in plan_of(query(spark, folder))
    for query in (Q.approx_distinct_tokens, Q.artifact_statistics):
        assert plan_of(query(spark, folder)).count("log_messages") == 1


def test_vocabulary_has_one_shuffle_with_map_side_combine(spark):
    plan = plan_of(Q.vocabulary(spark, data_dir("sf0.001")))
    assert plan.count("partial_count") == 1
    assert "ArrowEvalPython" not in plan


def test_report_numbering_is_not_a_global_window(spark):
    report = Q.generate_report(spark, data_dir("sf0.001"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    windows = [line.strip() for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        # windowspecdefinition(partition columns..., order items..., frame):
        # a first argument that is an order item means no partition columns.
        first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        if " ASC " in f"{first} " or " DESC " in f"{first} ":
            # Only the per-partition row-count table may be ordered globally.
            assert first.startswith("_pid"), line
    assert report.count() > 0
