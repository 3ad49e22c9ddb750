"""From flat log lines to one token sequence per build artifact.

The corpus is built at two grains:

* **line grain** - one row per kept log line with its cleaned text and its
  tokens.  Every rule of the pipeline (cleaning, tokenizing, lower-casing,
  length and stop-word filters) is local to a line, so this grain is computed
  with narrow transformations only, spread evenly over all tasks however
  skewed the artifacts are.  Aggregates (vocabulary, keyword counts, reports)
  explode tokens from here and never build a per-artifact row.
* **artifact grain** - one row per artifact with its lines joined in order.
  Only queries that must return the whole document or token array assemble
  it, with a single shuffle on the artifact URL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cilex import schema as S
from cilex.functions import text as X
from cilex.operators import records as R
from cilex.sources import index as IX
from cilex.sources import topic as topic_source

DEFAULT_STOP_LISTS = ("default", "ci")


def stop_word_list(stop_words: DataFrame, lists: Iterable[str] = DEFAULT_STOP_LISTS) -> list[str]:
    """The distinct words of the chosen stop lists, exactly as stored.

    The list is a small parameter table of fixed size, so it is compiled into
    the filter expression.
    """
    lists = list(lists)
    words = (stop_words.where(F.col("list_name").isin(lists))
             .select("word").distinct().collect())
    return sorted(r.word for r in words if r.word is not None)


def strip_color_codes(lines: DataFrame, column: str = "message") -> DataFrame:
    """Remove terminal colour escapes from ``column`` (an opt-in step before cleaning)."""
    return lines.withColumn(column, X.strip_color_codes(column))


def select_messages(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns the corpus needs: order key, ``artifact_url`` and ``message``."""
    return lines.select("partition", "offset", F.col("original_url").alias("artifact_url"),
                        "message", *keep)


def drop_blank(lines: DataFrame, column: str = "cleaned_message") -> DataFrame:
    """Drop lines whose text is only Unicode white space (the empty string included)."""
    return lines.where(X.is_not_blank(column))


def clean_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip date-time stamps, collapse white space, and drop lines left blank.

    Input: flat lines (``partition, offset, original_url, message``).  Output:
    ``partition, offset, artifact_url, cleaned_message`` plus ``keep``.
    """
    selected = select_messages(lines, keep)
    cleaned = selected.select("partition", "offset", "artifact_url",
                              X.clean_message("message").alias("cleaned_message"), *keep)
    return drop_blank(cleaned)


def strip_punctuation(clean_lines: DataFrame, column: str = "cleaned_message") -> DataFrame:
    """Delete ASCII punctuation from cleaned lines; blank results are kept."""
    return clean_lines.withColumn(column, X.strip_punctuation(column))


def line_features(clean_lines: DataFrame, stop_words: list[str],
                  text: str = "cleaned_message") -> DataFrame:
    """Add ``features``: the line's tokens, lower-cased, length-filtered, stop words removed."""
    return clean_lines.withColumn("features", X.features(text, stop_words))


def decoded_lines(decoded: DataFrame, keep: tuple[str, ...] = (), failed: bool = False,
                  colors: bool = False, suffix: str = "xunit.xml") -> DataFrame:
    """Flattened, non-xunit, cleaned and non-blank lines of decoded records.

    ``keep`` names columns to carry along: ``result`` or fields of the record.
    """
    fields = tuple(c for c in keep if c != "result")
    flat = R.exclude_artifacts(R.flatten_logs(decoded, keep=("partition", "offset", *fields)), suffix)
    if failed:
        flat = R.failed_only(flat)
    if colors:
        flat = strip_color_codes(flat)
    return clean_log_lines(flat, keep=keep)


def topic_lines(topic: DataFrame, keep: tuple[str, ...] = (), failed: bool = False,
                colors: bool = False, suffix: str = "xunit.xml") -> DataFrame:
    """Decoded, flattened, non-xunit, cleaned and non-blank lines of a topic."""
    return decoded_lines(topic_source.decode_records(topic), keep, failed, colors, suffix)


def decoded_corpus_lines(decoded: DataFrame, stop_words: list[str], failed: bool = False,
                         colors: bool = False) -> DataFrame:
    """The corpus at line grain: ``partition, offset, artifact_url, result, features``."""
    lines = decoded_lines(decoded, keep=("result",), failed=failed, colors=colors)
    return line_features(lines, stop_words).select(
        "partition", "offset", "artifact_url", "result", "features")


def corpus_lines(topic: DataFrame, stop_words: list[str], failed: bool = False,
                 colors: bool = False) -> DataFrame:
    """:func:`decoded_corpus_lines` of a topic's messages."""
    return decoded_corpus_lines(topic_source.decode_records(topic), stop_words, failed, colors)


def _order_key(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


# Lines of an artifact are sorted in ranges of this many offsets, or of one hour
# when they are ordered by time.
RANGE_OFFSETS = 4096


def _range_key(order: tuple[str, ...]) -> Column:
    """The range a line falls in; ranges sort as their lines do by ``order``."""
    if order[0] == "logged_at":
        return F.struct(F.floor(F.unix_seconds("logged_at") / F.lit(3600)).alias("hour"))
    return F.struct("partition", F.floor(F.col("offset") / F.lit(RANGE_OFFSETS)).alias("chunk"))


def assemble(lines: DataFrame, value: str, order: tuple[str, ...] = ("partition", "offset"),
             key: str = "artifact_url") -> DataFrame:
    """Per ``key``: the ``value`` of its lines as an array in ascending ``order``.

    Lines are first sorted within ranges, which spreads a very large artifact
    over many tasks; then the few finished ranges of each key are put in order.
    ``order`` is ``(partition, offset)`` or starts with the time ``logged_at``.
    Nulls in the order columns sort first.
    """
    entry = F.struct(_order_key(order).alias("o"), F.col(value).alias("v"))
    ranges = (lines.groupBy(key, _range_key(order).alias("_range"))
              .agg(F.sort_array(F.collect_list(entry)).alias("_l"))
              .select(key, F.struct("_range", F.transform("_l", lambda e: e["v"]).alias("v")).alias("_r")))
    grouped = ranges.groupBy(key).agg(F.sort_array(F.collect_list("_r")).alias("_l"))
    return grouped.select(key, F.flatten(F.transform("_l", lambda r: r["v"])).alias(value))


def assemble_documents(clean_lines: DataFrame, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One document per artifact: its cleaned lines joined by one space, in log order."""
    docs = assemble(clean_lines, "cleaned_message", order)
    return docs.select("artifact_url",
                       F.array_join("cleaned_message", " ").alias("concat_msg"),
                       F.size("cleaned_message").cast("long").alias("lines"))


def tokenize_documents(docs: DataFrame, text: str = "concat_msg") -> DataFrame:
    """Split each assembled document into word and punctuation tokens."""
    return docs.select("artifact_url", X.tokenize(text).alias("tokens"))


def normalize_tokens(docs: DataFrame, tokens: str = "tokens", min_length: int = 4) -> DataFrame:
    """Lower-case tokens and keep those of at least ``min_length`` code points."""
    return docs.select("artifact_url", X.normalize(tokens, min_length).alias("features"))


def remove_stop_words(docs: DataFrame, words: list[str], column: str = "features") -> DataFrame:
    """Drop listed words from token arrays, keeping order and repeats; rows stay."""
    return docs.withColumn(column, X.without_words(column, words))


def features_of(lines: DataFrame, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Assemble per-line ``features`` arrays into one array per artifact, in order."""
    per = assemble(lines, "features", order)
    return per.select("artifact_url", F.flatten("features").alias("features"))


def prepare_corpus(topic: DataFrame, stop_words: list[str], failed: bool = False,
                   colors: bool = False) -> DataFrame:
    """Raw topic messages to ``(artifact_url, features)``, one row per artifact.

    Lines are decoded, flattened, filtered, cleaned and tokenized at line
    grain, then each artifact's per-line token arrays are concatenated in
    (partition, offset) order.  The result does not depend on input
    partitioning: order comes from the data, not from arrival.
    """
    return features_of(corpus_lines(topic, stop_words, failed=failed, colors=colors))


# Offsets per training sentence: an artifact's lines are cut into consecutive
# ranges of this many offsets within a topic partition.
SENTENCE_OFFSETS = 4096


def training_sentences(lines: DataFrame, span: int = SENTENCE_OFFSETS) -> DataFrame:
    """Bounded token sequences for training: ``artifact_url, partition, chunk, features``.

    Each artifact's lines are cut into consecutive offset ranges of ``span``
    and each range is joined in order, so no artifact, however large, becomes
    one row.  The cut only loses the word pairs across range edges.
    """
    keyed = lines.withColumn("chunk", F.floor(F.col("offset") / F.lit(span)).cast("long"))
    entry = F.struct("offset", "features")
    grouped = keyed.groupBy("artifact_url", "partition", "chunk").agg(
        F.sort_array(F.collect_list(entry)).alias("_l"))
    return grouped.select("artifact_url", "partition", "chunk",
                          F.flatten(F.transform("_l", lambda e: e["features"])).alias("features"))


def drop_short_documents(corpus: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Keep artifacts with at least ``min_tokens`` tokens, repeats counted."""
    return corpus.where(F.size("features") >= min_tokens)


def token_occurrences(lines: DataFrame, keep: tuple[str, ...] = ("artifact_url",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns plus ``word``.

    ``explode_outer`` plus a null filter instead of ``explode``: Catalyst
    would otherwise infer a ``size(features) > 0`` filter and push it below
    the projection, evaluating the whole tokenizer twice per line.
    """
    return (lines.select(*keep, F.explode_outer("features").alias("word"))
            .where(F.col("word").isNotNull()))


def index_lines(hits: DataFrame, stop_words: list[str], suffix: str = "xunit.xml") -> DataFrame:
    """Search-index hits as corpus lines, ordered by (logged_at, seq_no, doc_id)."""
    ok = IX.decode_hits(hits).where(F.col("status") == S.STATUS_OK)
    flat = ok.select(*IX.INDEX_ORDER,
                     F.coalesce("original_url", F.lit("")).alias("artifact_url"),
                     F.coalesce("result", F.lit("")).alias("result"),
                     X.clean_message(F.coalesce("message", F.lit(""))).alias("cleaned_message"))
    kept = flat.where(~F.col("artifact_url").endswith(suffix) & X.is_not_blank("cleaned_message"))
    return line_features(kept, stop_words)


def prepare_index_corpus(hits: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per-artifact token corpus from nested search-index hits."""
    return features_of(index_lines(hits, stop_words), order=IX.INDEX_ORDER)
