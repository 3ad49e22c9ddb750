"""Decoding topic values, flattening records and the line filters."""

from __future__ import annotations

from cilex.operators import records as R
from cilex.sources import topic as TS
from tests.builders import record, topic_df

# Values below are made up for the tests; several are deliberately broken JSON.
CASES = [
    ('{bad', "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[]", "malformed"),
    ('"keepalive"', "malformed"),
    ('[{"message": "x"}]', "malformed"),
    ("{}", "no_ci_job"),
    ('{"ci_job": null}', "no_ci_job"),
    ('{"ci_job": "x"}', "no_ci_job"),
    ('{"ci_job": [1]}', "no_ci_job"),
    ('{"ci_job": {}}', "no_artifacts"),
    ('{"ci_job": {"artifacts": 5}}', "no_artifacts"),
    ('{"ci_job": {"artifacts": {}}}', "ok"),
    ('{"ci_job": {"build": "7", "artifacts": {"name": "a.xml"}}}', "ok"),
    ('{"Ci_Job": {"artifacts": {}}}', "no_ci_job"),
    ('{"ci_job": {"artifacts": {}}} x', "malformed"),
    (' {"ci_job": {"artifacts": {}}}\r\n', "ok"),
    ('{"ci_job": {"artifacts": {}}} junk}', "malformed"),
    ('{"ci_job": {"artifacts": {}}}{"ci_job": {"artifacts": {}}}', "malformed"),
    ('{"ci_job": {"artifacts": {}}}, {}', "malformed"),
    ('{"ci_job": {"artifacts": {}}}]', "malformed"),
    ('{"ci_job": {"artifacts": {}}}] junk', "malformed"),
    ('{"ci_job": {"artifacts": {}}},0]', "malformed"),
    ('{"a": 1, "a": 2, "ci_job": {"build": "7", "artifacts": {}}}', "ok"),
    ("{'ci_job': {'artifacts': {}}}", "malformed"),
    ('{"message": NaN, "ci_job": {"artifacts": {}}}', "malformed"),
    ('{"message": "a\tb", "ci_job": {"artifacts": {}}}', "malformed"),
]


def test_status_of_each_value(spark):
    df = topic_df(spark, [v for v, _ in CASES] + [None])
    got = {r.offset: r.status for r in TS.decode_records(df).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]
    assert got[len(CASES)] == "malformed"


def test_fields_null_and_text_kept(spark):
    values = ['{"message": 56564, "ci_job": {"build": 3, "artifacts": {"name": "x"}}}',
              '{"message": {"a": 1}, "ci_job": {"artifacts": {"original_url": "u"}}}',
              record("https://ci.invalid/j/1/artifact/console.log", "ünïcode ﬁ 構築  x"),
              '{"message": null, "ci_job": {"result": null, "artifacts": {}}}']
    rows = {r.offset: r for r in TS.decode_records(topic_df(spark, values)).collect()}
    assert rows[0].message == "56564" and rows[0].build == 3
    assert rows[1].message == '{"a":1}'
    assert rows[2].message == "ünïcode ﬁ 構築  x"
    assert rows[3].message is None and rows[3].result is None


def test_numbers_keep_their_text(spark):
    values = ['{"message": 12.50, "ci_job": {}}', '{"message": 1e2, "ci_job": {}}',
              '{"message": "12.5", "x": {"message": 12.50}, "ci_job": {}}']
    rows = {r.offset: r.message for r in TS.decode_records(topic_df(spark, values)).collect()}
    assert rows == {0: "12.50", 1: "1e2", 2: "12.5"}


def test_validity_is_computed_once(spark):
    plan = TS.decode_records(topic_df(spark, ["{}"]))._jdf.queryExecution().executedPlan().toString()
    # Two length tests of the one flag; each field refers to the flag.
    assert plan.count("lengthOfJsonArray") == 2


def test_flatten_replaces_nulls_and_classifies_files(spark):
    values = ['{"ci_job": {"artifacts": {}}}',
              record("u1", "m", name="a.xml"),
              record("u2", "m", name="results.XML"),
              record("u3", "m", name=None, result=None),
              '{bad']
    flat = {r.offset: r for r in R.flatten_logs(TS.decode_records(topic_df(spark, values))).collect()}
    assert (flat[0].original_url, flat[0].result, flat[0].message, flat[0].file_name) == ("", "", "", "")
    assert flat[1].file_name == "XML"
    assert flat[2].file_name == "results.XML"
    assert flat[3].file_name == "" and flat[3].result == ""
    assert 4 not in flat


def test_exclude_judges_the_url_suffix(spark):
    urls = ["x/myxunit.xml", "x/xunit.xml?x=1", "", "x/xunit.XML", "x/xunit.xml"]
    df = topic_df(spark, [record(u, "m") for u in urls])
    kept = {r.original_url for r in R.exclude_artifacts(R.flatten_logs(TS.decode_records(df))).collect()}
    assert kept == {"x/xunit.xml?x=1", "", "x/xunit.XML"}


def test_failed_only_keeps_everything_but_exact_success(spark):
    results = ["SUCCESS", "success", "FAILURE", None, "UNSTABLE", "ABORTED"]
    df = topic_df(spark, [record("u", "m", result=r) for r in results])
    kept = [r.result for r in R.failed_only(R.flatten_logs(TS.decode_records(df))).collect()]
    assert sorted(kept) == sorted(["success", "FAILURE", "", "UNSTABLE", "ABORTED"])


def test_split_and_count(spark):
    values = ["{bad", "{}", record("u", "m"), '{"ci_job": {}}']
    df = topic_df(spark, values)
    rej = {r.offset: (r.reason, r.raw) for r in TS.split_invalid_records(df).collect()}
    assert rej == {0: ("malformed", "{bad"), 1: ("no_ci_job", "{}"), 3: ("no_artifacts", '{"ci_job": {}}')}
    c = TS.count_records(df).first()
    assert (c.records, c.accepted, c.rejected) == (4, 1, 3)


def test_first_last_and_duplicates(spark):
    df = topic_df(spark, ["a", "b", "a", "c", "a"])
    assert [r.offset for r in TS.first_records(df, 2).collect()] == [0, 1]
    assert sorted(r.offset for r in TS.last_records(df, 2).collect()) == [3, 4]
    parts = topic_df(spark, ["p0"] * 3, partition=0).union(topic_df(spark, ["p1"] * 4, partition=1)).union(
        topic_df(spark, ["p2"] * 2, partition=2))
    assert [(r.partition, r.offset) for r in TS.first_records(parts, 5).collect()] == \
        [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert [(r.partition, r.offset) for r in TS.last_records(parts, 3).collect()] == [(2, 1), (2, 0), (1, 3)]
    assert TS.first_records(parts, 100).count() == 9
    d = TS.duplicate_messages(df).collect()
    assert len(d) == 1 and d[0].copies == 3 and d[0].first_offset == 0 and d[0].last_offset == 4
