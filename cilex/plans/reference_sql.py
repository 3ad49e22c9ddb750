"""Reference SQL (DuckDB) stating what each query returns, used as a test oracle.

The tables are registered as views under their own names.  The SQL works at
artifact-document grain: it joins the cleaned lines of each artifact first
and tokenizes whole documents, so it also checks that the library's
line-by-line tokenization gives the same tokens.  Model-dependent queries
use the latest stored model version, as the query functions do.
"""

from __future__ import annotations

from cilex.functions import text as X


def _lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def _tokenize(expr: str) -> str:
    out = expr
    for pattern, replacement in X.TOKEN_RULES:
        repl = replacement.replace("$1", r"\1").replace("$2", r"\2").replace("$3", r"\3")
        out = f"regexp_replace({out}, {_lit(pattern)}, {_lit(repl)}, 'g')"
    return f"list_filter(regexp_split_to_array({out}, ' +'), lambda t: t <> '')"


_CLEAN = (f"regexp_replace(regexp_replace(message, {_lit(X.TIMESTAMP)}, '', 'g'), "
          f"{_lit(X.WHITESPACE)}, ' ', 'g')")

# Decoded topic records, flattened lines, cleaned lines and the corpus.
_PIPELINE = f"""
msg AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", decode(value) AS v
  FROM log_messages
),
dec AS (
  SELECT *,
    CASE WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN json_type(v, '$.ci_job') IS DISTINCT FROM 'OBJECT' THEN 'no_ci_job'
         WHEN json_type(v, '$.ci_job.artifacts') IS DISTINCT FROM 'OBJECT' THEN 'no_artifacts'
         ELSE 'ok' END AS status
  FROM msg
),
fields AS (
  SELECT "partition", "offset", "timestamp", value, v, status,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.message') END AS message,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.ci_job.name') END AS job_name,
    CASE WHEN status <> 'malformed' AND json_type(v, '$.ci_job.build') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(v, '$.ci_job.build') AS BIGINT) END AS build,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.ci_job.result') END AS result,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.ci_job.artifacts.name') END AS artifact_name,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.ci_job.artifacts.original_url') END AS original_url
  FROM dec
),
flat AS (
  SELECT "partition", "offset", "timestamp",
    coalesce(original_url, '') AS original_url, coalesce(result, '') AS result,
    coalesce(message, '') AS message,
    CASE WHEN ends_with(coalesce(artifact_name, ''), '.xml') THEN 'XML'
         ELSE coalesce(artifact_name, '') END AS file_name
  FROM fields WHERE status = 'ok'
),
nx AS (SELECT * FROM flat WHERE NOT ends_with(original_url, 'xunit.xml')),
cl AS (
  SELECT "partition", "offset", original_url AS artifact_url, result,
    {_CLEAN} AS cleaned_message
  FROM nx
),
kept AS (SELECT * FROM cl WHERE regexp_matches(cleaned_message, {_lit(X.NOT_BLANK)})),
docs AS (
  SELECT artifact_url, string_agg(cleaned_message, ' ' ORDER BY "partition", "offset") AS concat_msg,
    count(*) AS lines
  FROM kept GROUP BY artifact_url
),
toks AS (SELECT artifact_url, {_tokenize("concat_msg")} AS tokens FROM docs),
norm AS (
  SELECT artifact_url,
    list_filter(list_transform(tokens, lambda t: lower(t)), lambda t: length(t) >= 4) AS features
  FROM toks
),
sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name IN ('default', 'ci')),
corpus AS (
  SELECT artifact_url, list_filter(features, lambda t: NOT list_contains(sw.words, t)) AS features
  FROM norm, sw
),
occ AS (SELECT artifact_url, unnest(features) AS word FROM corpus),
awc AS (SELECT artifact_url, word, count(*) AS n FROM occ GROUP BY ALL),
kw AS (
  SELECT artifact_url, word AS keyword, n AS count FROM awc
  WHERE artifact_url IN (SELECT artifact_url FROM corpus WHERE len(features) >= 3)
),
vec AS (
  SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM model_vectors
  WHERE model_date = (SELECT max(model_date) FROM model_vectors)
),
vn AS (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm FROM vec),
known AS (SELECT artifact_url, keyword FROM kw WHERE keyword IN (SELECT word FROM vec))
"""


def _neighbours(queries: str, k: int = 10, name: str = "nb", vectors: str = "vn") -> str:
    """CTE ``name``: exact top-k (keyword, rank, synonym, similarity) for query words."""
    return f"""
{name} AS (
  SELECT keyword, rank, synonym, similarity FROM (
    SELECT keyword, synonym, similarity,
      row_number() OVER (PARTITION BY keyword ORDER BY similarity DESC, synonym) AS rank
    FROM (
      SELECT q.word AS keyword, c.word AS synonym,
        CASE WHEN q.nrm = 0 OR c.nrm = 0 THEN 0.0
             ELSE list_dot_product(q.vector, c.vector) / (q.nrm * c.nrm) END AS similarity
      FROM {vectors} q JOIN {vectors} c ON q.word <> c.word
      WHERE q.word IN ({queries})
    )
  ) WHERE rank <= {k}
)"""


_DOCS = """
rdocs AS (
  SELECT keyword AS Keywords,
    map_from_entries(list(struct_pack(k := 'synonym_' || CAST(rank AS VARCHAR), v := synonym)
                          ORDER BY rank)) AS Result
  FROM nb GROUP BY keyword
),
numbered AS (
  SELECT row_number() OVER (ORDER BY artifact_url, keyword) AS id, artifact_url, keyword FROM known
)"""

_REPORT = f"""WITH {_PIPELINE}, {_neighbours("SELECT keyword FROM known")}, {_DOCS}
SELECT n.id, n.artifact_url, n.keyword AS Keywords, d.Result
FROM numbered n JOIN rdocs d ON n.keyword = d.Keywords"""

DECODE_TOPIC_RECORDS = f"""WITH {_PIPELINE}
SELECT "partition", "offset", status, message, job_name, build, result, artifact_name, original_url
FROM fields"""

SPLIT_INVALID_RECORDS = f"""WITH {_PIPELINE}
SELECT "partition", "offset", status AS reason, v AS raw FROM fields WHERE status <> 'ok'"""

COUNT_RECORDS = f"""WITH {_PIPELINE}
SELECT count(*) AS records, count(*) FILTER (WHERE status = 'ok') AS accepted,
  count(*) FILTER (WHERE status <> 'ok') AS rejected
FROM fields"""

FLATTEN_LOGS = f"""WITH {_PIPELINE}
SELECT "partition", "offset", original_url, result, message, file_name FROM flat"""

EXCLUDE_XUNIT_ARTIFACTS = f"""WITH {_PIPELINE}
SELECT "partition", "offset", original_url, result, message, file_name FROM nx"""

FAILED_ONLY = f"""WITH {_PIPELINE}
SELECT "partition", "offset", original_url, result, message, file_name FROM nx
WHERE result <> 'SUCCESS'"""

CLEAN_LOG_LINES = f"""WITH {_PIPELINE}
SELECT "partition", "offset", artifact_url, cleaned_message FROM kept"""

STRIP_COLOR_CODES = f"""WITH {_PIPELINE}
SELECT "partition", "offset", original_url,
  regexp_replace(message, {_lit(X.COLOR)}, '', 'g') AS message
FROM nx"""

STRIP_PUNCTUATION = f"""WITH {_PIPELINE}
SELECT "partition", "offset", artifact_url,
  regexp_replace(cleaned_message, {_lit(X.PUNCT)}, '', 'g') AS cleaned_message
FROM kept"""

ASSEMBLE_DOCUMENTS = f"""WITH {_PIPELINE}
SELECT artifact_url, concat_msg, lines FROM docs"""

TOKENIZE_DOCUMENTS = f"""WITH {_PIPELINE}
SELECT artifact_url, tokens FROM toks"""

NORMALIZE_TOKENS = f"""WITH {_PIPELINE}
SELECT artifact_url, features FROM norm"""

REMOVE_STOP_WORDS = f"""WITH {_PIPELINE}
SELECT artifact_url, features FROM corpus"""

PREPARE_CORPUS = REMOVE_STOP_WORDS

DROP_SHORT_DOCUMENTS = f"""WITH {_PIPELINE}
SELECT artifact_url, features FROM corpus WHERE len(features) >= 3"""

VOCABULARY = f"""WITH {_PIPELINE}
SELECT word, count(*) AS occurrences FROM occ GROUP BY word HAVING count(*) >= 3"""

KEYWORD_DOCUMENT_FREQUENCY = f"""WITH {_PIPELINE}
SELECT word, sum(n)::BIGINT AS occurrences, count(*) AS artifacts FROM awc GROUP BY word"""

ARTIFACT_KEYWORDS = f"""WITH {_PIPELINE}
SELECT artifact_url, keyword, count FROM kw"""

KNOWN_KEYWORDS = f"""WITH {_PIPELINE}
SELECT artifact_url, keyword FROM known"""

UNKNOWN_KEYWORDS = f"""WITH {_PIPELINE}
SELECT artifact_url, keyword FROM kw WHERE keyword NOT IN (SELECT word FROM vec)"""

NUMBER_REPORTS = f"""WITH {_PIPELINE}
SELECT row_number() OVER (ORDER BY artifact_url, keyword) AS id, artifact_url, keyword FROM known"""

NEAREST_WORDS = f"""WITH {_PIPELINE}, {_neighbours("SELECT word FROM vn")}
SELECT keyword, CAST(rank AS INTEGER) AS rank, synonym, similarity FROM nb"""

ATTACH_SYNONYMS = f"""WITH {_PIPELINE}, {_neighbours("SELECT keyword FROM known")}
SELECT k.artifact_url, k.keyword, CAST(nb.rank AS INTEGER) AS rank, nb.synonym, nb.similarity
FROM known k JOIN nb ON k.keyword = nb.keyword"""

REPORT_DOCUMENTS = f"""WITH {_PIPELINE}, {_neighbours("SELECT keyword FROM known")}, {_DOCS}
SELECT Keywords, Result FROM rdocs"""

GENERATE_REPORT = _REPORT

EXPORT_REPORT_TABLE = f"""WITH r AS ({_REPORT})
SELECT id, artifact_url, Keywords AS keyword,
  {", ".join(f"Result['synonym_{i}'] AS synonym_{i}" for i in range(1, 11))}
FROM r"""

FAILED_BUILD_REPORT = GENERATE_REPORT.replace(
    "nx AS (SELECT * FROM flat WHERE NOT ends_with(original_url, 'xunit.xml')),",
    "nx AS (SELECT * FROM flat WHERE NOT ends_with(original_url, 'xunit.xml') AND result <> 'SUCCESS'),")

FIRST_RECORDS = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM log_messages ORDER BY "partition", "offset" LIMIT 30000"""

LAST_RECORDS = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM log_messages ORDER BY "partition" DESC, "offset" DESC LIMIT 30000"""

TOPIC_OFFSET_RANGES = """SELECT topic, "partition", min("offset") AS first_offset,
  max("offset") AS last_offset, count(*) AS messages, min("timestamp") AS first_time,
  max("timestamp") AS last_time
FROM log_messages GROUP BY topic, "partition\""""

DUPLICATE_MESSAGES = """SELECT key, value, count(*) AS copies,
  arg_min("partition", ("partition", "offset")) AS first_partition,
  arg_min("offset", ("partition", "offset")) AS first_offset,
  arg_max("offset", ("partition", "offset")) AS last_offset
FROM log_messages GROUP BY key, value HAVING count(*) > 1"""

LATE_MESSAGES = f"""WITH {_PIPELINE},
t AS (
  SELECT "partition", "offset", original_url, "timestamp",
    try_strptime(replace(regexp_extract(message, {_lit(X.LOG_TIME)}, 0), 'T', ' '),
                 '%Y-%m-%d %H:%M:%S') AS log_time
  FROM flat
)
SELECT "partition", "offset", original_url, log_time,
  CAST(floor((epoch_us("timestamp") - epoch_us(log_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM t WHERE log_time IS NOT NULL AND epoch_us("timestamp") - epoch_us(log_time) > 3600000000"""

FILE_TYPE_COUNTS = f"""WITH {_PIPELINE}
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE ends_with(original_url, 'xunit.xml')) AS excluded,
  count(DISTINCT original_url) AS artifacts
FROM flat GROUP BY file_name"""

ARTIFACT_STATISTICS = f"""WITH {_PIPELINE},
base AS (
  SELECT artifact_url,
    coalesce(min(result) FILTER (WHERE result <> ''), '') AS result,
    count(*) AS lines,
    count(*) FILTER (WHERE NOT regexp_matches(cleaned_message, {_lit(X.NOT_BLANK)})) AS blank_lines,
    arg_min("offset", ("partition", "offset")) AS first_offset,
    arg_max("offset", ("partition", "offset")) AS last_offset
  FROM cl GROUP BY artifact_url
)
SELECT b.artifact_url, b.result, b.lines, b.blank_lines,
  coalesce(len(c.features), 0)::BIGINT AS tokens,
  coalesce(len(list_distinct(c.features)), 0)::BIGINT AS distinct_tokens,
  b.first_offset, b.last_offset
FROM base b LEFT JOIN corpus c ON b.artifact_url = c.artifact_url"""

KEYWORD_COVERAGE = f"""WITH {_PIPELINE}
SELECT artifact_url, count(*) AS keywords,
  count(*) FILTER (WHERE keyword IN (SELECT word FROM vec)) AS known,
  count(*) FILTER (WHERE keyword NOT IN (SELECT word FROM vec)) AS unknown,
  (count(*) FILTER (WHERE keyword IN (SELECT word FROM vec)))::DOUBLE / count(*) AS known_share
FROM kw GROUP BY artifact_url"""

RESULT_TERM_COUNTS = f"""WITH {_PIPELINE},
ares AS (
  SELECT artifact_url, coalesce(min(result) FILTER (WHERE result <> ''), '') AS result
  FROM kept GROUP BY artifact_url
)
SELECT r.result, a.word, sum(a.n)::BIGINT AS occurrences, count(*) AS artifacts
FROM awc a JOIN ares r ON a.artifact_url = r.artifact_url GROUP BY r.result, a.word"""

CORPUS_FUNNEL = f"""WITH {_PIPELINE}
SELECT 'messages' AS stage, (SELECT count(*) FROM msg) AS rows
UNION ALL SELECT 'accepted', (SELECT count(*) FROM flat)
UNION ALL SELECT 'non_xunit', (SELECT count(*) FROM nx)
UNION ALL SELECT 'non_blank', (SELECT count(*) FROM kept)
UNION ALL SELECT 'artifacts', (SELECT count(*) FROM corpus)
UNION ALL SELECT 'tokens', (SELECT coalesce(sum(len(features)), 0)::BIGINT FROM corpus)
UNION ALL SELECT 'reportable_artifacts', (SELECT count(*) FROM corpus WHERE len(features) >= 3)
UNION ALL SELECT 'keyword_pairs', (SELECT count(*) FROM kw)
UNION ALL SELECT 'known_pairs', (SELECT count(*) FROM known)
UNION ALL SELECT 'vocabulary', (SELECT count(*) FROM (SELECT word FROM occ GROUP BY word HAVING count(*) >= 3))"""

LIST_MODEL_VERSIONS = """SELECT model_date, count(*) AS words,
  CAST(min(len(vector)) AS INTEGER) AS min_dimension, CAST(max(len(vector)) AS INTEGER) AS max_dimension,
  count(*) FILTER (WHERE list_bool_and(list_transform(vector, lambda x: x = 0))) AS zero_vectors
FROM model_vectors GROUP BY model_date"""

VALIDATE_MODEL_VECTORS = """SELECT model_date, word, problem FROM (
  SELECT model_date, word,
    CASE WHEN len(vector) <> 100 THEN 'wrong_dimension'
         WHEN list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
         WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero_vector' END AS problem
  FROM model_vectors
) WHERE problem IS NOT NULL"""

LOAD_MODEL_VERSION = """SELECT word, vector FROM model_vectors
WHERE model_date = (SELECT max(model_date) FROM model_vectors)"""

_TWO_LATEST = """d AS (SELECT DISTINCT model_date FROM model_vectors ORDER BY model_date DESC LIMIT 2),
da AS (SELECT min(model_date) AS a, max(model_date) AS b FROM d)"""

MODEL_VOCABULARY_DIFF = f"""WITH {_TWO_LATEST},
wa AS (SELECT DISTINCT word FROM model_vectors, da WHERE model_date = da.a),
wb AS (SELECT DISTINCT word FROM model_vectors, da WHERE model_date = da.b)
SELECT word, 'added' AS change FROM wb WHERE word NOT IN (SELECT word FROM wa)
UNION ALL SELECT word, 'removed' FROM wa WHERE word NOT IN (SELECT word FROM wb)"""

NEIGHBOUR_OVERLAP_BETWEEN_MODELS = f"""WITH {_TWO_LATEST},
va AS (SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM model_vectors, da WHERE model_date = da.a),
vb AS (SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM model_vectors, da WHERE model_date = da.b),
vna AS (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm FROM va),
vnb AS (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm FROM vb),
shared AS (SELECT word FROM va WHERE word IN (SELECT word FROM vb)),
{_neighbours("SELECT word FROM shared", name="na", vectors="vna")},
{_neighbours("SELECT word FROM shared", name="nbb", vectors="vnb")}
SELECT s.word,
  CAST((SELECT count(*) FROM na JOIN nbb ON na.keyword = nbb.keyword AND na.synonym = nbb.synonym
        WHERE na.keyword = s.word) AS INTEGER) AS overlap,
  coalesce((SELECT na.synonym FROM na WHERE na.keyword = s.word AND na.rank = 1)
           = (SELECT nbb.synonym FROM nbb WHERE nbb.keyword = s.word AND nbb.rank = 1), false) AS same_first
FROM shared s"""

SIMILAR_WORD_PAIRS = f"""WITH {_PIPELINE}
SELECT a.word AS word_a, b.word AS word_b,
  CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
       ELSE list_dot_product(a.vector, b.vector) / (a.nrm * b.nrm) END AS similarity
FROM vn a JOIN vn b ON a.word < b.word
WHERE a.nrm > 0 AND b.nrm > 0 AND list_dot_product(a.vector, b.vector) / (a.nrm * b.nrm) >= 0.9"""

VALIDATE_RUN_REQUESTS = """SELECT request_id, action,
  CAST(CASE WHEN action = 'reject' THEN 1 ELSE 0 END AS INTEGER) AS exit_code,
  CASE WHEN action <> 'reject' THEN NULL
       WHEN input_channel IS NULL OR input_channel <> 'Kafka' THEN 'unsupported_input_channel'
       ELSE 'missing_or_unknown_operation' END AS reason,
  CASE WHEN action = 'generate_report' THEN
    coalesce(regexp_full_match(model_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(model_date, '%Y-%m-%d') IS NOT NULL
             AND CAST(try_strptime(model_date, '%Y-%m-%d') AS DATE) IN (SELECT model_date FROM model_vectors),
             false)
  END AS model_available
FROM (
  SELECT *, CASE WHEN input_channel = 'Kafka' AND operation_type = 'model_builder' THEN 'build_model'
                 WHEN input_channel = 'Kafka' AND operation_type = 'report_generator' THEN 'generate_report'
                 ELSE 'reject' END AS action
  FROM run_requests
)"""

SNAPSHOT_PREVIEW = """SELECT doc_id, seq_no, index_name, indexed_at, source FROM indexed_logs
ORDER BY seq_no, doc_id, index_name LIMIT 20"""

_INDEX_PIPELINE = f"""
hits AS (SELECT DISTINCT ON (index_name, doc_id) * FROM indexed_logs),
ok AS (
  SELECT source.logged_at AS logged_at, seq_no, doc_id,
    coalesce(source.ci_job.artifacts.original_url, '') AS artifact_url,
    coalesce(source.message, '') AS message
  FROM hits
  WHERE source IS NOT NULL AND source.ci_job IS NOT NULL AND source.ci_job.artifacts IS NOT NULL
),
kept AS (
  SELECT * FROM (SELECT logged_at, seq_no, doc_id, artifact_url, {_CLEAN} AS cleaned_message FROM ok)
  WHERE NOT ends_with(artifact_url, 'xunit.xml')
    AND regexp_matches(cleaned_message, {_lit(X.NOT_BLANK)})
),
docs AS (
  SELECT artifact_url,
    string_agg(cleaned_message, ' ' ORDER BY logged_at NULLS FIRST, seq_no, doc_id) AS concat_msg
  FROM kept GROUP BY artifact_url
),
toks AS (SELECT artifact_url, {_tokenize("concat_msg")} AS tokens FROM docs),
norm AS (
  SELECT artifact_url,
    list_filter(list_transform(tokens, lambda t: lower(t)), lambda t: length(t) >= 4) AS features
  FROM toks
),
sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name IN ('default', 'ci'))
"""

PREPARE_INDEX_CORPUS = f"""WITH {_INDEX_PIPELINE}
SELECT artifact_url, list_filter(features, lambda t: NOT list_contains(sw.words, t)) AS features
FROM norm, sw"""

REJECTED_INDEX_HITS = """SELECT index_name, doc_id,
  CASE WHEN source IS NULL THEN 'no_source'
       WHEN source.ci_job IS NULL THEN 'no_ci_job'
       ELSE 'no_artifacts' END AS reason
FROM (SELECT DISTINCT ON (index_name, doc_id) * FROM indexed_logs)
WHERE source IS NULL OR source.ci_job IS NULL OR source.ci_job.artifacts IS NULL"""

VECTOR_DRIFT_BETWEEN_MODELS = f"""WITH {_TWO_LATEST},
va AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM model_vectors, da WHERE model_date = da.a),
vb AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM model_vectors, da WHERE model_date = da.b)
SELECT va.word,
  CASE WHEN len(va.v) = len(vb.v) AND list_sum(list_transform(va.v, lambda x: x * x)) > 0
            AND list_sum(list_transform(vb.v, lambda x: x * x)) > 0
       THEN list_dot_product(va.v, vb.v) / sqrt(list_sum(list_transform(va.v, lambda x: x * x)))
            / sqrt(list_sum(list_transform(vb.v, lambda x: x * x)))
       ELSE 0.0 END AS similarity
FROM va JOIN vb ON va.word = vb.word"""

STREAM_CORPUS = f"""WITH {_PIPELINE}
SELECT "partition", "offset", artifact_url, result, cleaned_message FROM kept"""

STREAM_VOCABULARY = KEYWORD_DOCUMENT_FREQUENCY

STREAM_REPORT = f"""WITH r AS ({_REPORT})
SELECT CAST(0 AS BIGINT) AS batch_id, id, artifact_url, Keywords, Result FROM r"""

WORD_SYNONYMS = f"""WITH {_PIPELINE},
chosen AS (
  SELECT min(word) AS word FROM vec
),
{_neighbours("SELECT word FROM chosen")}
SELECT keyword, CAST(rank AS INTEGER) AS rank, synonym, similarity FROM nb"""

_ARTIFACT_VECTORS = f"""
tot AS (SELECT artifact_url, len(features) AS tokens FROM corpus),
kc AS (SELECT a.artifact_url, a.n, v.vector FROM awc a JOIN vec v ON a.word = v.word),
known_n AS (SELECT artifact_url, sum(n) AS known_tokens FROM kc GROUP BY artifact_url),
comp AS (
  SELECT artifact_url, i, sum(n * x) AS s
  FROM (SELECT artifact_url, n, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM kc)
  GROUP BY artifact_url, i
),
sums AS (SELECT artifact_url, list(s ORDER BY i) AS sv FROM comp GROUP BY artifact_url),
dims AS (SELECT max(len(vector)) AS d FROM vec),
av AS (
  SELECT t.artifact_url, CAST(t.tokens AS BIGINT) AS tokens,
    CAST(coalesce(k.known_tokens, 0) AS BIGINT) AS known_tokens,
    CASE WHEN t.tokens = 0 OR s.sv IS NULL THEN list_transform(range(dims.d), lambda x: 0.0)
         ELSE list_transform(s.sv, lambda x: x / t.tokens) END AS vector
  FROM tot t LEFT JOIN sums s ON t.artifact_url = s.artifact_url
    LEFT JOIN known_n k ON t.artifact_url = k.artifact_url, dims
),
avn AS (
  SELECT artifact_url AS word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm
  FROM av
)"""

ARTIFACT_VECTORS = f"""WITH {_PIPELINE}, {_ARTIFACT_VECTORS}
SELECT artifact_url, tokens, known_tokens, vector FROM av"""

SIMILAR_ARTIFACTS = f"""WITH {_PIPELINE}, {_ARTIFACT_VECTORS},
{_neighbours("SELECT word FROM avn", vectors="avn")}
SELECT keyword AS artifact_url, CAST(rank AS INTEGER) AS rank, synonym AS other_url, similarity FROM nb"""

PUBLISH_REPORT_TOPIC = f"""WITH r AS ({_REPORT})
SELECT encode(CAST(id AS VARCHAR)) AS key,
  encode(to_json(struct_pack(id := id, artifact_url := artifact_url, Keywords := Keywords,
                             Result := Result))) AS value
FROM r"""

# Index requests of a run with prefix 'ci-synonyms' at 2026-03-15 04:00:00 UTC.
PUBLISH_REPORT_INDEX = f"""WITH r AS ({_REPORT})
SELECT 'ci-synonyms-2026-03-15-04-00-00' AS index_name, 'log' AS doc_type, id AS doc_id,
  to_json(struct_pack(Keywords := Keywords, Result := Result)) AS body
FROM r"""

UNKNOWN_KEYWORD_FREQUENCY = f"""WITH {_PIPELINE}
SELECT keyword, count(*) AS artifacts, sum(count)::BIGINT AS occurrences
FROM kw WHERE keyword NOT IN (SELECT word FROM vec) GROUP BY keyword"""

_BUILD_LINES = r"""
bl AS (
  SELECT f.job_name, f.build, k.result, k."partition", k."offset",
    trim(regexp_replace(k.cleaned_message, '[0-9]+', '#', 'g'), ' ') AS line
  FROM kept k JOIN fields f ON k."partition" = f."partition" AND k."offset" = f."offset"
  WHERE f.job_name IS NOT NULL AND f.build IS NOT NULL
),
bl_build AS (
  SELECT job_name, build, coalesce(min(nullif(result, '')), '') = 'SUCCESS' AS good FROM bl GROUP BY ALL
)"""

NEW_FAILURE_LINES = f"""WITH {_PIPELINE}, {_BUILD_LINES}
SELECT l.job_name, l.build, l.line, count(*) AS occurrences,
  min(("partition", "offset"))[1] AS first_partition, min(("partition", "offset"))[2] AS first_offset,
  (SELECT count(*) FROM bl_build g WHERE g.job_name = l.job_name AND g.good) AS successful_builds
FROM bl l JOIN bl_build b ON l.job_name = b.job_name AND l.build = b.build AND NOT b.good
WHERE NOT EXISTS (
  SELECT 1 FROM bl o JOIN bl_build g ON o.job_name = g.job_name AND o.build = g.build AND g.good
  WHERE o.job_name = l.job_name AND o.line = l.line)
GROUP BY l.job_name, l.build, l.line"""

# Every record of either table that names a build, and the builds with a result.
_BUILDS = f"""WITH {_PIPELINE},
rec AS (
  SELECT job_name, build, result,
    CASE WHEN status <> 'malformed' THEN json_extract_string(v, '$.host') END AS host FROM fields
  UNION ALL
  SELECT source.ci_job.name, source.ci_job.build, source.ci_job.result, source.host FROM indexed_logs
),
res AS (
  SELECT job_name, build, min(nullif(result, '')) AS result FROM rec
  WHERE job_name IS NOT NULL AND build IS NOT NULL GROUP BY ALL HAVING min(nullif(result, '')) IS NOT NULL
),
bo AS (
  SELECT *, result <> 'SUCCESS' AS failed,
    lag(result <> 'SUCCESS') OVER (PARTITION BY job_name ORDER BY build) AS before,
    max(CASE WHEN result = 'SUCCESS' THEN build END) OVER (PARTITION BY job_name) AS last_good
  FROM res
),
js AS (
  SELECT job_name, count(*) AS builds, count(*) FILTER (failed) AS failed,
    count(*) FILTER (failed) / count(*) AS failure_rate,
    count(*) FILTER (before IS NOT NULL AND before <> failed) AS flips, max(build) AS last_build,
    arg_max(result, build) AS last_result,
    min(build) FILTER (last_good IS NULL OR build > last_good) AS failing_since
  FROM bo GROUP BY job_name
)"""

JOB_STABILITY = f"{_BUILDS} SELECT * FROM js"

SUSPECT_HOSTS = f"""{_BUILDS},
ran AS (SELECT DISTINCT job_name, build, host FROM rec WHERE host <> '')
SELECT host, count(*) AS builds, count(*) FILTER (r.result <> 'SUCCESS') AS failed, sum(failure_rate) AS expected,
  count(*) FILTER (r.result <> 'SUCCESS') / nullif(sum(failure_rate), 0) AS ratio
FROM ran JOIN res r USING (job_name, build) JOIN js USING (job_name) GROUP BY host"""

# The number running can only rise when a build starts, so starts and full hours are all moments to look at.
PEAK_RUNNING_BUILDS = """WITH runs AS (
  SELECT min(source.logged_at) AS a, max(source.logged_at) AS z FROM indexed_logs
  WHERE source.ci_job.name IS NOT NULL AND source.ci_job.build IS NOT NULL AND source.logged_at IS NOT NULL
  GROUP BY source.ci_job.name, source.ci_job.build
),
busy AS (
  SELECT hour, count(*) AS builds
  FROM (SELECT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', z), INTERVAL 1 HOUR)) AS hour FROM runs)
  GROUP BY hour
),
moments AS (SELECT hour AS t FROM busy UNION SELECT a FROM runs),
running AS (
  SELECT date_trunc('hour', t) AS hour, t, count(*) AS n FROM moments JOIN runs ON t BETWEEN a AND z GROUP BY ALL
)
SELECT b.hour, b.builds, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM busy b JOIN running r ON b.hour = r.hour GROUP BY ALL"""

_ARTIFACT_LINES = """WITH al AS (
  SELECT source.ci_job.artifacts.original_url AS artifact_url, source.logged_at AS t, source.message AS message,
    source.ci_job.name AS name, source.ci_job.build AS build, seq_no, index_name, doc_id
  FROM (SELECT DISTINCT ON (index_name, doc_id) * FROM indexed_logs)
  WHERE source.logged_at IS NOT NULL AND source.ci_job.artifacts.original_url <> ''
)"""

SLOWEST_BUILD_STEPS = f"""{_ARTIFACT_LINES},
pauses AS (
  SELECT artifact_url, t, seq_no, index_name, doc_id, message, lead(message) OVER w AS next_message,
    epoch_us(lead(t) OVER w) - epoch_us(t) AS pause_us
  FROM al WINDOW w AS (PARTITION BY artifact_url ORDER BY t, seq_no, index_name, doc_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artifact_url
                               ORDER BY pause_us DESC, t, seq_no, index_name, doc_id) AS rank
  FROM pauses WHERE pause_us IS NOT NULL
)
SELECT artifact_url, CAST(rank AS INTEGER) AS rank, t AS paused_at, pause_us, message, next_message
FROM ranked WHERE rank <= 10"""

RECURRING_STACK_TRACES = rf"""{_ARTIFACT_LINES},
cleaned AS (SELECT *, trim({_CLEAN}, ' ') AS line FROM al),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY artifact_url ORDER BY t, seq_no, index_name, doc_id) AS i
  FROM cleaned WHERE regexp_matches(line, {_lit(X.NOT_BLANK)})
),
frames AS (
  SELECT *, i - row_number() OVER (PARTITION BY artifact_url ORDER BY i) AS run
  FROM numbered WHERE starts_with(line, 'at ') AND ends_with(line, ')')
),
traces AS (
  SELECT string_agg(regexp_replace(line, ':[0-9]+\)$', ')'), chr(10) ORDER BY i) AS trace,
    arg_min(struct_pack(t := t, name := name, build := build), i) AS f
  FROM frames GROUP BY artifact_url, run
)
SELECT trace, count(*) AS occurrences,
  count(DISTINCT (f.name, f.build)) FILTER (f.name IS NOT NULL AND f.build IS NOT NULL) AS builds,
  count(DISTINCT f.name) AS jobs, min(f.t) AS first_seen, max(f.t) AS last_seen
FROM traces GROUP BY trace"""

# Corpus lines of the index hits by artifact and UTC day.
SURGING_FAILURE_TERMS = f"""WITH hits AS (SELECT DISTINCT ON (index_name, doc_id) * FROM indexed_logs),
ok AS (
  SELECT source.logged_at AS t, coalesce(source.ci_job.artifacts.original_url, '') AS artifact_url,
    source.ci_job.result AS result, coalesce(source.message, '') AS message
  FROM hits WHERE source.ci_job.artifacts IS NOT NULL
),
kept AS (
  SELECT * FROM (SELECT t, artifact_url, result, {_CLEAN} AS line FROM ok)
  WHERE NOT ends_with(artifact_url, 'xunit.xml') AND regexp_matches(line, {_lit(X.NOT_BLANK)})
),
failed AS (
  SELECT artifact_url FROM kept GROUP BY artifact_url HAVING coalesce(min(nullif(result, '')), '') <> 'SUCCESS'
),
sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE list_name IN ('default', 'ci')),
logs AS (
  SELECT CAST(t AS DATE) AS day, artifact_url, {_tokenize("string_agg(line, ' ')")} AS tokens
  FROM kept WHERE t IS NOT NULL AND artifact_url IN (SELECT artifact_url FROM failed) GROUP BY ALL
),
words AS (
  SELECT DISTINCT day, artifact_url, word FROM (
    SELECT day, artifact_url, lower(unnest(tokens)) AS word FROM logs), sw
  WHERE length(word) >= 4 AND NOT list_contains(sw.words, word)
),
days AS (
  SELECT day, count(*) AS c, (SELECT count(*) FROM logs o WHERE o.day < l.day) AS e FROM logs l GROUP BY day
),
counts AS (
  SELECT w.day, word, count(*) AS a, any_value(c) AS c, any_value(e) AS e,
    coalesce((SELECT count(*) FROM words o WHERE o.word = w.word AND o.day < w.day), 0) AS b
  FROM words w JOIN days USING (day) WHERE e > 0 GROUP BY w.day, word
),
cells AS (
  SELECT *, unnest([(a, c * (a + b)), (c - a, c * (c + e - a - b)), (b, e * (a + b)), (e - b, e * (c + e - a - b))]) AS x
  FROM counts WHERE a * e > b * c
),
scored AS (
  SELECT day, word, a, b, round(2 * sum(CASE WHEN x[1] = 0 THEN 0.0 ELSE x[1] * ln(x[1] * (c + e) / x[2]) END), 6) AS score
  FROM cells GROUP BY day, word, a, b
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, a AS logs, b AS earlier_logs, score
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 10"""

LOG_MESSAGE_TYPES = f"""WITH {_PIPELINE},
placed AS (
  SELECT "partition", "offset", artifact_url, unnest(words) AS word, generate_subscripts(words, 1) AS i
  FROM (SELECT *, list_filter(string_split(cleaned_message, ' '), lambda w: w <> '') AS words FROM kept)
),
typed AS (
  SELECT "partition", "offset", artifact_url,
    string_agg(CASE WHEN n >= 10 THEN word ELSE '*' END, ' ' ORDER BY i) AS message_type
  FROM (SELECT *, count(*) OVER (PARTITION BY i, word) AS n FROM placed) GROUP BY ALL
)
SELECT message_type, count(*) AS lines, count(DISTINCT artifact_url) AS artifacts,
  min(("partition", "offset"))[1] AS first_partition, min(("partition", "offset"))[2] AS first_offset
FROM typed GROUP BY message_type HAVING count(*) >= 10"""

# The query text is the model's first word that is its own single token.
SEARCH_SIMILAR_FAILURES = f"""WITH {_PIPELINE},
good AS (SELECT word, vector FROM vn WHERE len(vector) = 100 AND nrm > 0 AND isfinite(nrm)),
texts AS (
  SELECT "partition", "offset", artifact_url, cleaned_message, cleaned_message AS line, false AS asked FROM kept
  UNION ALL SELECT NULL, NULL, NULL, NULL, word, true FROM good
),
words AS (
  SELECT *, list_filter(list_transform({_tokenize("line")}, lambda t: lower(t)),
                        lambda t: length(t) >= 4 AND NOT list_contains(sw.words, t)) AS ws FROM texts, sw
),
q AS (
  SELECT line AS query, ws FROM words WHERE asked AND ws = [line] ORDER BY line LIMIT 1
),
sums AS (
  SELECT "partition", "offset", i, sum(x) AS x FROM (
    SELECT "partition", "offset", unnest(vector) AS x, generate_subscripts(vector, 1) AS i
    FROM (SELECT "partition", "offset", unnest(ws) AS word FROM words WHERE NOT asked) JOIN good USING (word))
  GROUP BY ALL
),
qs AS (
  SELECT i, sum(x) AS x FROM (
    SELECT unnest(vector) AS x, generate_subscripts(vector, 1) AS i
    FROM (SELECT unnest(ws) AS word FROM q) JOIN good USING (word)) GROUP BY i
),
sim AS (
  SELECT "partition", "offset",
    round(sum(s.x * q.x) / sqrt(sum(s.x * s.x)) / sqrt((SELECT sum(x * x) FROM qs)), 6) AS similarity
  FROM sums s JOIN qs q USING (i) GROUP BY ALL HAVING sum(s.x * s.x) > 0
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY artifact_url ORDER BY similarity DESC, "partition", "offset") AS r
  FROM sim JOIN kept USING ("partition", "offset")
)
SELECT (SELECT query FROM q) AS query,
  CAST(row_number() OVER (ORDER BY similarity DESC, artifact_url) AS INTEGER) AS rank, artifact_url, similarity,
  "partition", "offset", cleaned_message
FROM best WHERE r = 1 ORDER BY similarity DESC, artifact_url LIMIT 10"""

# The index hits with a log time as topic messages, then the report on them.
NIGHTLY_REPORT_RUN = "WITH pulled AS (" + """
  SELECT NULL AS key, encode(CAST(to_json(struct_pack(message := source.message, ci_job := source.ci_job)) AS VARCHAR)) AS value,
    'ci-logs' AS topic, 0 AS "partition", row_number() OVER (ORDER BY source.logged_at, seq_no) AS "offset",
    source.logged_at AS "timestamp"
  FROM (SELECT DISTINCT ON (index_name, doc_id) * FROM indexed_logs) WHERE source.logged_at IS NOT NULL
), """ + _REPORT.removeprefix("WITH ").replace("FROM log_messages", "FROM pulled")

ORACLE_SQL = {
    "decode_topic_records": DECODE_TOPIC_RECORDS,
    "split_invalid_records": SPLIT_INVALID_RECORDS,
    "count_records": COUNT_RECORDS,
    "flatten_logs": FLATTEN_LOGS,
    "exclude_xunit_artifacts": EXCLUDE_XUNIT_ARTIFACTS,
    "failed_only": FAILED_ONLY,
    "clean_log_lines": CLEAN_LOG_LINES,
    "strip_color_codes": STRIP_COLOR_CODES,
    "strip_punctuation": STRIP_PUNCTUATION,
    "assemble_documents": ASSEMBLE_DOCUMENTS,
    "tokenize_documents": TOKENIZE_DOCUMENTS,
    "normalize_tokens": NORMALIZE_TOKENS,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "prepare_corpus": PREPARE_CORPUS,
    "drop_short_documents": DROP_SHORT_DOCUMENTS,
    "vocabulary": VOCABULARY,
    "keyword_document_frequency": KEYWORD_DOCUMENT_FREQUENCY,
    "artifact_keywords": ARTIFACT_KEYWORDS,
    "known_keywords": KNOWN_KEYWORDS,
    "unknown_keywords": UNKNOWN_KEYWORDS,
    "number_reports": NUMBER_REPORTS,
    "nearest_words": NEAREST_WORDS,
    "attach_synonyms": ATTACH_SYNONYMS,
    "report_documents": REPORT_DOCUMENTS,
    "generate_report": GENERATE_REPORT,
    "export_report_table": EXPORT_REPORT_TABLE,
    "failed_build_report": FAILED_BUILD_REPORT,
    "first_records": FIRST_RECORDS,
    "last_records": LAST_RECORDS,
    "topic_offset_ranges": TOPIC_OFFSET_RANGES,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "late_messages": LATE_MESSAGES,
    "file_type_counts": FILE_TYPE_COUNTS,
    "artifact_statistics": ARTIFACT_STATISTICS,
    "keyword_coverage": KEYWORD_COVERAGE,
    "result_term_counts": RESULT_TERM_COUNTS,
    "corpus_funnel": CORPUS_FUNNEL,
    "list_model_versions": LIST_MODEL_VERSIONS,
    "validate_model_vectors": VALIDATE_MODEL_VECTORS,
    "load_model_version": LOAD_MODEL_VERSION,
    "model_vocabulary_diff": MODEL_VOCABULARY_DIFF,
    "neighbour_overlap_between_models": NEIGHBOUR_OVERLAP_BETWEEN_MODELS,
    "similar_word_pairs": SIMILAR_WORD_PAIRS,
    "validate_run_requests": VALIDATE_RUN_REQUESTS,
    "snapshot_preview": SNAPSHOT_PREVIEW,
    "prepare_index_corpus": PREPARE_INDEX_CORPUS,
    "rejected_index_hits": REJECTED_INDEX_HITS,
    "unknown_keyword_frequency": UNKNOWN_KEYWORD_FREQUENCY,
    "publish_report_topic": PUBLISH_REPORT_TOPIC,
    "publish_report_index": PUBLISH_REPORT_INDEX,
    "stream_corpus": STREAM_CORPUS,
    "stream_vocabulary": STREAM_VOCABULARY,
    "stream_report": STREAM_REPORT,
    "word_synonyms": WORD_SYNONYMS,
    "artifact_vectors": ARTIFACT_VECTORS,
    "similar_artifacts": SIMILAR_ARTIFACTS,
    "vector_drift_between_models": VECTOR_DRIFT_BETWEEN_MODELS,
    "new_failure_lines": NEW_FAILURE_LINES,
    "job_stability": JOB_STABILITY,
    "suspect_hosts": SUSPECT_HOSTS,
    "peak_running_builds": PEAK_RUNNING_BUILDS,
    "slowest_build_steps": SLOWEST_BUILD_STEPS,
    "recurring_stack_traces": RECURRING_STACK_TRACES,
    "surging_failure_terms": SURGING_FAILURE_TERMS,
    "search_similar_failures": SEARCH_SIMILAR_FAILURES,
    "nightly_report_run": NIGHTLY_REPORT_RUN,
}
