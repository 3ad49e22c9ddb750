"""Every query of the application over a folder of input tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns a DataFrame (lazy unless stated).
Parameters default to the application's fixed values; model-dependent
queries use the latest stored model version unless given another date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cilex.functions import text as X
from cilex.operators import artifacts as AR
from cilex.operators import builds as B
from cilex.operators import corpus as C
from cilex.operators import graph as G
from cilex.operators import model as M
from cilex.operators import monitoring as MO
from cilex.operators import neighbours as NB
from cilex.operators import records as R
from cilex.operators import report as RP
from cilex.operators import requests as RQ
from cilex.operators import search as SE
from cilex.operators import timeline as TL
from cilex.operators import trends as TR
from cilex.operators import vocab as V
from cilex.plans import jobs as J
from cilex.plans.tables import read_table, table_path
from cilex.session import scratch_path
from cilex.sources import index as IX
from cilex.sources import sinks as SK
from cilex.sources import snapshot as SN
from cilex.sources import topic as TS

K = 10
CAP = 30000
LATE_SECONDS = 3600
PAIR_THRESHOLD = 0.9


# ---------------------------------------------------------------- inputs

def topic(spark: SparkSession, folder: str) -> DataFrame:
    """The log topic table (Kafka columns)."""
    return read_table(spark, folder, "log_messages")


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    """The words of both stop lists."""
    return C.stop_word_list(read_table(spark, folder, "stop_words"))


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """All stored model versions."""
    return read_table(spark, folder, "model_vectors").select("model_date", "word", "vector")


def latest_dates(spark: SparkSession, folder: str, n: int = 1) -> list[dt.date]:
    """The ``n`` most recent stored model dates, oldest first; an empty store is an error."""
    rows = (versions(spark, folder).select("model_date").distinct()
            .orderBy(F.desc("model_date")).limit(n).collect())
    if not rows:
        raise M.ModelVersionNotFound("no model version stored")
    return sorted(r.model_date for r in rows)


def model(spark: SparkSession, folder: str, model_date=None) -> DataFrame:
    """One model version (the latest by default); a missing date is an error."""
    if model_date is None:
        # The latest date was read from the store, so it exists.
        d = latest_dates(spark, folder)[0]
        return versions(spark, folder).where(F.col("model_date") == F.lit(d)).select("word", "vector")
    return M.load_model_version(versions(spark, folder), model_date)


def lines(spark: SparkSession, folder: str, failed: bool = False) -> DataFrame:
    """The corpus at line grain."""
    return C.corpus_lines(topic(spark, folder), stop_words(spark, folder), failed=failed)


def flat(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records as flat lines."""
    return R.flatten_logs(TS.decode_records(topic(spark, folder)))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, non-blank, non-xunit lines."""
    return C.clean_log_lines(R.exclude_artifacts(flat(spark, folder)))


# ---------------------------------------------------------------- records

def decode_topic_records(spark, folder):
    """Every topic message decoded with the fixed record schema, with its status."""
    return TS.decode_records(topic(spark, folder))


def split_invalid_records(spark, folder):
    """Messages that cannot become log lines, with the reason and raw text, written to quarantine."""
    return _written(spark, TS.split_invalid_records(topic(spark, folder)), "quarantine")


def count_records(spark, folder):
    """Messages read, how many decode to a log record, and how many are rejected."""
    return TS.count_records(topic(spark, folder))


def topic_offset_ranges(spark, folder):
    """Per topic partition: offset bounds, message count and broker time span."""
    return TS.topic_offset_ranges(topic(spark, folder))


def first_records(spark, folder, n: int = CAP):
    """The first ``n`` raw messages in (partition, offset) order: the training cap."""
    return TS.first_records(topic(spark, folder), n)


def last_records(spark, folder, n: int = CAP):
    """The last ``n`` raw messages in (partition, offset) order: the optional report cap."""
    return TS.last_records(topic(spark, folder), n)


def duplicate_messages(spark, folder):
    """Messages delivered more than once (same key and value at several offsets)."""
    return TS.duplicate_messages(topic(spark, folder))


def infer_log_schema(spark, folder):
    """Record field names and types inferred from a 30% sample of the message texts."""
    return TS.infer_log_schema(topic(spark, folder))


def flatten_logs(spark, folder):
    """Accepted records as flat lines: URL, build result, message and file class."""
    return flat(spark, folder)


def exclude_xunit_artifacts(spark, folder):
    """Flat lines without test-result artifacts (URL ending 'xunit.xml')."""
    return R.exclude_artifacts(flat(spark, folder))


def failed_only(spark, folder):
    """Non-xunit lines of builds whose result is not exactly 'SUCCESS'."""
    return R.failed_only(R.exclude_artifacts(flat(spark, folder)))


def file_type_counts(spark, folder):
    """Lines, xunit-excluded lines and artifacts per file class."""
    return MO.file_type_counts(flat(spark, folder))


def late_messages(spark, folder, threshold_seconds: int = LATE_SECONDS):
    """Accepted messages that reached the broker more than an hour after their log time."""
    return MO.late_messages(topic(spark, folder), threshold_seconds)


# ---------------------------------------------------------------- text

def clean_log_lines(spark, folder):
    """Non-xunit lines with date-time stamps removed and white space collapsed; blank ones dropped."""
    return clean_lines(spark, folder)


def strip_color_codes(spark, folder):
    """Non-xunit lines with terminal colour escapes removed from the message."""
    return C.strip_color_codes(R.exclude_artifacts(flat(spark, folder))).select(
        "partition", "offset", "original_url", "message")


def strip_punctuation(spark, folder):
    """Cleaned lines with ASCII punctuation deleted (blank results kept)."""
    return C.strip_punctuation(clean_lines(spark, folder))


def assemble_documents(spark, folder):
    """One document per artifact: its cleaned lines joined by spaces in log order."""
    return C.assemble_documents(clean_lines(spark, folder))


def tokenize_documents(spark, folder):
    """Each artifact document split into word and punctuation tokens."""
    # Tokens are computed per line and concatenated, which equals tokenizing
    # the assembled document because no rule matches across the joining space.
    per_line = clean_lines(spark, folder).withColumn("tokens", X.tokenize("cleaned_message"))
    per = C.assemble(per_line, "tokens")
    return per.select("artifact_url", F.flatten("tokens").alias("tokens"))


def normalize_tokens(spark, folder):
    """Each artifact's tokens lower-cased, keeping those of four or more characters."""
    per_line = clean_lines(spark, folder).withColumn(
        "features", X.normalize(X.tokenize("cleaned_message")))
    return C.features_of(per_line)


def remove_stop_words(spark, folder):
    """Each artifact's normalized tokens without the stop words of both lists."""
    return C.prepare_corpus(topic(spark, folder), stop_words(spark, folder))


def prepare_corpus(spark, folder, rejected: str | None = None):
    """The training corpus: one cleaned, tokenized, filtered token sequence per artifact.

    Messages are decoded once; rejected ones are set aside with their reason in
    ``rejected``, by default a fresh folder under the session's checkpoint folder.
    """
    decoded = TS.store_decoded(topic(spark, folder), scratch_path(spark, "decoded"))
    TS.rejected_records(decoded).write.parquet(rejected or scratch_path(spark, "quarantine"))
    return C.features_of(C.decoded_corpus_lines(decoded, stop_words(spark, folder)))


def drop_short_documents(spark, folder, min_tokens: int = 3):
    """Corpus artifacts with at least three tokens, the ones a report covers."""
    return C.drop_short_documents(remove_stop_words(spark, folder), min_tokens)


def prepare_index_corpus(spark, folder):
    """The corpus built from search-index hits; hits that cannot be used are set aside with their reason."""
    _written(spark, rejected_index_hits(spark, folder), "rejected-hits")
    return C.prepare_index_corpus(read_table(spark, folder, "indexed_logs"), stop_words(spark, folder))


# ---------------------------------------------------------------- vocabulary

def vocabulary(spark, folder, min_count: int = 3):
    """Words with at least three occurrences over the whole corpus: the model's vocabulary."""
    return V.vocabulary(lines(spark, folder), min_count)


def keyword_document_frequency(spark, folder):
    """Per word: total occurrences and number of artifacts containing it."""
    return V.keyword_document_frequency(lines(spark, folder))


def approx_distinct_tokens(spark, folder):
    """Sketch estimates of distinct words and of words frequent enough to train."""
    return V.approx_distinct_tokens(lines(spark, folder))


def result_term_counts(spark, folder):
    """Per build result and word: occurrences and artifacts, to compare failures with successes."""
    return V.result_term_counts(lines(spark, folder))


def artifact_keywords(spark, folder):
    """The distinct keywords of each reportable artifact, with their counts."""
    return V.artifact_keywords(lines(spark, folder))


def known_keywords(spark, folder, model_date=None):
    """Artifact keywords the model version has a vector for."""
    return RP.known_keywords(artifact_keywords(spark, folder), model(spark, folder, model_date))


def unknown_keywords(spark, folder, model_date=None):
    """Artifact keywords the model version lacks (the report skips them)."""
    return RP.unknown_keywords(artifact_keywords(spark, folder), model(spark, folder, model_date))


def unknown_keyword_frequency(spark, folder, model_date=None):
    """Per keyword the model version lacks: artifacts and occurrences of reportable artifacts."""
    return RP.unknown_keyword_frequency(artifact_keywords(spark, folder), model(spark, folder, model_date))


def keyword_coverage(spark, folder, model_date=None):
    """Per reportable artifact: keywords, known keywords and the known share."""
    return AR.keyword_coverage(lines(spark, folder), model(spark, folder, model_date))


def artifact_statistics(spark, folder):
    """Per artifact: result, line and blank-line counts, token counts and offset span."""
    return AR.artifact_statistics(R.exclude_artifacts(flat(spark, folder)), stop_words(spark, folder))


def corpus_funnel(spark, folder, model_date=None):
    """Rows surviving each stage from raw messages to known keyword pairs."""
    return MO.corpus_funnel(topic(spark, folder), stop_words(spark, folder),
                            model(spark, folder, model_date))


# ---------------------------------------------------------------- model store

def load_model_version(spark, folder, model_date=None):
    """The word vectors of one stored version; a missing date is an error."""
    return model(spark, folder, model_date)


def list_model_versions(spark, folder):
    """Per stored version: words, vector length range and all-zero vectors."""
    return M.list_model_versions(versions(spark, folder))


def validate_model_vectors(spark, folder):
    """Stored vectors similarity cannot use: wrong length, non-finite or all zero."""
    return M.validate_model_vectors(versions(spark, folder))


def model_vocabulary_diff(spark, folder, older=None, newer=None):
    """Words one version adds or removes relative to the previous one."""
    if older is None or newer is None:
        older, newer = latest_dates(spark, folder, 2)[0], latest_dates(spark, folder, 2)[-1]
    return M.model_vocabulary_diff(versions(spark, folder), older, newer)


def train_embeddings(spark, folder):
    """Skip-gram word vectors trained on the whole corpus with the application's fixed parameters."""
    return M.train_embeddings(C.training_sentences(lines(spark, folder)))


# ---------------------------------------------------------------- neighbours

def nearest_words(spark, folder, model_date=None, k: int = K):
    """Exact ten nearest words of every word of the model version, by cosine."""
    return NB.nearest_words(model(spark, folder, model_date), k)


def approx_nearest_words(spark, folder, model_date=None, k: int = K):
    """Approximate ten nearest words of every word, for large vocabularies."""
    return NB.approx_nearest_words(model(spark, folder, model_date), k)


def word_synonyms(spark, folder, word: str | None = None, model_date=None, k: int = K):
    """The ten words most similar to one word (by default the model's first word in sort order)."""
    vecs = model(spark, folder, model_date)
    if word is None:
        word = vecs.agg(F.min("word")).first()[0]
    return NB.word_synonyms(vecs, word, k)


def similar_word_pairs(spark, folder, model_date=None, threshold: float = PAIR_THRESHOLD):
    """Every pair of words with cosine similarity of at least 0.9."""
    return NB.similar_word_pairs(model(spark, folder, model_date), threshold)


def synonym_clusters(spark, folder, model_date=None, threshold: float = PAIR_THRESHOLD):
    """Words grouped into components connected by similarity of at least 0.9."""
    vecs = model(spark, folder, model_date)
    edges = NB.similar_word_edges(vecs, threshold)
    comp = G.connected_components(vecs.select(F.col("word").alias("node")), edges)
    return comp.select(F.col("node").alias("word"), F.col("component").alias("cluster"),
                       F.col("size").cast("long").alias("size"))


def neighbour_overlap_between_models(spark, folder, date_a=None, date_b=None, k: int = K):
    """Per word in two versions: agreement of their top-ten neighbour lists."""
    if date_a is None or date_b is None:
        two = latest_dates(spark, folder, 2)
        date_a, date_b = two[0], two[-1]
    return M.neighbour_overlap(versions(spark, folder), date_a, date_b, k)


def artifact_vectors(spark, folder, model_date=None):
    """Each artifact's mean word vector under the model version."""
    return AR.artifact_vectors(lines(spark, folder), model(spark, folder, model_date))


def similar_artifacts(spark, folder, model_date=None, k: int = K):
    """Per artifact, the ten artifacts with the most similar mean vectors."""
    return AR.similar_artifacts(artifact_vectors(spark, folder, model_date), k)


def artifact_clusters(spark, folder, model_date=None, threshold: float = 0.98):
    """Artifacts grouped by mean-vector similarity, to collect look-alike failures."""
    return AR.artifact_clusters(artifact_vectors(spark, folder, model_date), threshold)


# ---------------------------------------------------------------- report

def _report(spark, folder, model_date=None, k: int = K, failed: bool = False) -> RP.Report:
    """Run the report job over the folder's topic and model store."""
    d = model_date or latest_dates(spark, folder)[0]
    run = J.report_job(topic(spark, folder), stop_words(spark, folder), versions(spark, folder),
                       d, k, failed=failed)
    return RP.Report(run.report, _written(spark, run.unknown, "unknown-keywords"))


def generate_report(spark, folder, model_date=None, k: int = K):
    """The numbered synonym report: ten nearest words per known keyword per artifact.

    The keywords that the model does not know are listed beside it.
    """
    return _report(spark, folder, model_date, k).report


def failed_build_report(spark, folder, model_date=None, k: int = K):
    """The synonym report built only from lines of builds that did not succeed."""
    return _report(spark, folder, model_date, k, failed=True).report


def attach_synonyms(spark, folder, model_date=None, k: int = K):
    """Every known (artifact, keyword) with each of its ranked neighbours."""
    vecs = model(spark, folder, model_date)
    known = RP.known_keywords(artifact_keywords(spark, folder), vecs)
    nb = NB.nearest_words(vecs, k, queries=known.select(F.col("keyword").alias("word")))
    return RP.attach_synonyms(known, nb)


def report_documents(spark, folder, model_date=None, k: int = K):
    """Per known keyword, its neighbours folded into the report's position-to-word map."""
    vecs = model(spark, folder, model_date)
    known = RP.known_keywords(artifact_keywords(spark, folder), vecs)
    nb = NB.nearest_words(vecs, k, queries=known.select(F.col("keyword").alias("word")))
    return RP.report_documents(nb)


def number_reports(spark, folder, model_date=None):
    """Gapless report ids over known (artifact, keyword) pairs in sorted order."""
    return RP.number_reports(_written(spark, known_keywords(spark, folder, model_date), "known-keywords"))


def _written(spark, rows, name: str):
    """``rows`` written once and read back, so that delivering and returning them costs one run."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def export_report_table(spark, folder, model_date=None, k: int = K):
    """The report as a wide table, one column per neighbour rank, also written as delimited text."""
    table = _written(spark, SK.wide_report(generate_report(spark, folder, model_date, k), k), "report-table")
    SK.write_delimited(table, scratch_path(spark, "report-csv"))
    return table


def publish_report_index(spark, folder, prefix: str = "ci-synonyms",
                         run_time: dt.datetime = dt.datetime(2026, 3, 15, 4, 0, 0),
                         model_date=None, k: int = K, transport=None):
    """Deliver the report to an index of its own run; return the requests (index name, type, id, JSON body).

    ``transport`` sends bulk lines to the index.  Without one the requests are
    written as bulk files, ready for upload.
    """
    requests = _written(spark, SK.index_requests(generate_report(spark, folder, model_date, k), prefix, run_time),
                        "index-requests")
    if transport:
        SK.deliver(requests, transport)
    else:
        SK.write_bulk_files(requests, scratch_path(spark, "bulk-files"))
    return requests


def publish_report_topic(spark, folder, model_date=None, k: int = K, write=None):
    """Publish the report as topic messages keyed by report id; return the messages.

    ``write`` publishes ``key, value`` rows (for Kafka, ``sinks.write_topic``).
    Without it the messages stay in a Parquet copy of the topic.
    """
    messages = _written(spark, SK.topic_messages(generate_report(spark, folder, model_date, k)), "report-topic")
    if write:
        write(messages)
    return messages


# ---------------------------------------------------------------- index, snapshot, requests

def nightly_log_extract(spark, folder, start: str | None = None, end: str | None = None, write=None):
    """Send the hits of one day (by default the last day holding a hit) to the log topic; return the messages.

    ``write`` publishes them (for Kafka, ``sinks.write_topic``); without it they
    stay in a Parquet copy of the topic.  The number of hits skipped for a
    missing source is stored beside them.
    """
    hits = read_table(spark, folder, "indexed_logs")
    if start is None or end is None:
        # The UTC calendar day of the latest hit, whatever the session time zone.
        tz = spark.conf.get("spark.sql.session.timeZone")
        day = F.to_date(F.to_utc_timestamp(F.max("source.logged_at"), tz))
        row = hits.agg(F.date_format(day, "yyyy-MM-dd").alias("d"),
                       F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("e")).first()
        start = f"{row.d or '1970-01-01'} 00:00:00"
        end = f"{row.e or '1970-01-02'} 00:00:00"
    extract = IX.extract_logs(hits, start, end)
    messages = _written(spark, extract.messages, "log-topic")
    _written(spark, extract.skipped, "skipped-hits")
    if write:
        write(messages)
    return messages


def rejected_index_hits(spark, folder):
    """Unique search-index hits that cannot become log lines, with the reason."""
    return IX.rejected_hits(read_table(spark, folder, "indexed_logs"))


def report_diff_between_runs(spark, folder, date_a=None, date_b=None, k: int = K):
    """Neighbours that entered or left each artifact keyword's top ten (between the two latest versions)."""
    if date_a is None or date_b is None:
        two = latest_dates(spark, folder, 2)
        date_a, date_b = two[0], two[-1]
    keywords = artifact_keywords(spark, folder).select("artifact_url", "keyword")
    return RP.report_diff(keywords, model(spark, folder, date_a), model(spark, folder, date_b), k)


def vector_drift_between_models(spark, folder, date_a=None, date_b=None):
    """Cosine between each shared word's vectors in two versions (two latest by default)."""
    if date_a is None or date_b is None:
        two = latest_dates(spark, folder, 2)
        date_a, date_b = two[0], two[-1]
    return M.vector_drift(versions(spark, folder), date_a, date_b)


def snapshot_preview(spark, folder):
    """The first 20 rows of the index-hit snapshot in (seq_no, doc_id, index_name) order; prints its schema."""
    snap = SN.read_snapshot(spark, table_path(folder, "indexed_logs"))
    return SN.snapshot_preview(snap, ["seq_no", "doc_id", "index_name"], 20)


def validate_run_requests(spark, folder):
    """What the entry point does with each submission: build, report, or exit 1."""
    return RQ.validate_run_requests(read_table(spark, folder, "run_requests"), versions(spark, folder))


# ---------------------------------------------------------------- builds and failures

def job_stability(spark, folder):
    """Per CI job: failure rate, flips between consecutive builds, and since when it fails."""
    return B.job_stability(B.build_results(
        B.build_hosts(topic(spark, folder), read_table(spark, folder, "indexed_logs"))))


def suspect_hosts(spark, folder):
    """Per runner host: failed builds against the number its jobs lead one to expect."""
    return B.suspect_hosts(B.build_hosts(topic(spark, folder), read_table(spark, folder, "indexed_logs")))


def peak_running_builds(spark, folder):
    """Per hour: how many builds ran, and the highest number running at one moment."""
    return B.peak_running_builds(read_table(spark, folder, "indexed_logs"))


def new_failure_lines(spark, folder):
    """Per failed build: the log lines that no successful build of its job ever wrote."""
    return B.new_failure_lines(C.topic_lines(topic(spark, folder), keep=("result", "job_name", "build")))


def slowest_build_steps(spark, folder, k: int = K):
    """Each artifact's ten longest pauses between consecutive log lines."""
    return TL.slowest_build_steps(read_table(spark, folder, "indexed_logs"), k)


def recurring_stack_traces(spark, folder):
    """Stack traces by the code they ran through, with the builds and jobs they hit."""
    return TL.recurring_stack_traces(read_table(spark, folder, "indexed_logs"))


def surging_failure_terms(spark, folder, k: int = K):
    """Per day: the ten words that spread most in the logs of failed builds."""
    return TR.surging_failure_terms(
        C.index_lines(read_table(spark, folder, "indexed_logs"), stop_words(spark, folder)), k)


def search_similar_failures(spark, folder, text: str | None = None, model_date=None, k: int = K):
    """The artifacts with a line closest in meaning to an error text (by default the model's first word that is a token)."""
    vectors = M.usable_vectors(model(spark, folder, model_date))
    if text is None:
        itself = X.features("word", stop_words(spark, folder)) == F.array("word")
        text = vectors.where(itself).agg(F.min("word")).first()[0]
    return SE.search_similar_failures(clean_lines(spark, folder), vectors, text or "", stop_words(spark, folder), k)


def align_model_versions(spark, folder, older=None, newer=None):
    """A newer model version's vectors turned to fit an older one's (the two latest by default)."""
    if older is None or newer is None:
        two = latest_dates(spark, folder, 2)
        older, newer = two[0], two[-1]
    return M.align_versions(model(spark, folder, newer), model(spark, folder, older))


def nightly_report_run(spark, folder, channel: str = "ELK", model_date=None, start=None, end=None,
                       output: str | None = None, k: int = K):
    """Pull index hits into the log topic, report on them and deliver the report.

    Everything the run writes lies in ``output``, by default a fresh folder
    under the session's checkpoint folder.
    """
    return J.nightly_report(read_table(spark, folder, "indexed_logs"), stop_words(spark, folder),
                            versions(spark, folder), model_date or latest_dates(spark, folder)[0], channel,
                            output or scratch_path(spark, "nightly-report"), start, end, k=k)
