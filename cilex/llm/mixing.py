"""Mixing document sources to target weights.

Every source gets a share of the corpus by its weight, but no document is used
more than ``MAX_REPEATS`` times: a target stops at that multiple of its source,
and what is left over is shared among the others by weight again.

The documents of a source are put into a random order, and its words are then
read as one long stream, as many times over as its target asks.  The stream is
cut into blocks.  A splitting tree deals the blocks out to output shards: at
each node the blocks of all sources are divided between the two halves of the
shards by a multivariate hypergeometric draw, as if all blocks had been mixed
and dealt, so that every shard gets a fair sample and every source's total
stays exact.  Each shard draws consecutive blocks, disjoint from those of the
others, and orders its documents at random.

Only sums per source and per bucket of documents are gathered; a source of any
size is ordered in many buckets by many tasks.

Defined results for odd input: null texts and texts without words have size 0
and none of their words are taken; documents without a source form the last
source; repeated rows are separate documents; equal inputs give equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
"""Weights of the sources in order of their names, repeating."""

MAX_REPEATS = 3
SHARDS = 16
BLOCKS_PER_SHARD = 256
BUCKET_DOCUMENTS = 10_000
"""Documents that a task orders at a time if all come from one source; more make more buckets."""


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bucket_count(docs: DataFrame) -> int:
    """In how many parts the documents of a source are ordered.  Few documents have some, too, for all cores."""
    return max(64, -(-docs.count() // BUCKET_DOCUMENTS))


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Adds
    ``place`` in the order of names, null last, and ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy("full_at", "place")
    placed = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights)))))
              .withColumn("limit", F.col("source_size") * max_repeats)
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    # Sources fill up in the order of full_at.  The level is what a weight of 1
    # gets once the sources before have reached their limits.
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levelled = placed.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)
    return levelled.withColumn("final", final["level"]).select(
        "source", "source_size", "place",
        F.least(F.col("limit").cast("double"),
                F.coalesce(F.col("final") * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series; exact enough for drawing from a distribution."""
    x = F.greatest(n, F.lit(1)).cast("double")
    return F.when(n < 2, 0.0).otherwise(
        x * F.log(x) - x + 0.5 * F.log(x * 6.283185307179586) + 1 / (12 * x) - 1 / (360 * x * x * x))


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many marked ones are among ``drawn`` of ``total``, by inversion of the distribution."""
    low = F.greatest(F.lit(0).cast("long"), drawn - total + marked)
    high = F.least(marked, drawn)
    first = _log_choose(marked, low) + _log_choose(total - marked, drawn - low) - _log_choose(total, drawn)

    def step(state: Column, k: Column) -> Column:
        ratio = ((marked - k) * (drawn - k)).cast("double") / ((k + 1) * (total - marked - drawn + k + 1))
        log_p = state["log_p"] + F.log(ratio)
        return F.struct(log_p.alias("log_p"), (state["sum"] + F.exp(log_p)).alias("sum"),
                        F.when(state["sum"] < uniform, k + 1).otherwise(state["x"]).alias("x"))

    start = F.struct(first.alias("log_p"), F.exp(first).alias("sum"), low.alias("x"))
    return F.when(high > low, F.aggregate(F.sequence(low, F.greatest(high - 1, low)), start, step, lambda s: s["x"])
                  ).otherwise(low)


def split_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal each source's blocks out to shards.

    ``quotas`` is one row with the array ``blocks``, an entry per source.
    Returns ``shard, blocks`` whose arrays add up to the given one.
    """
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    nodes = quotas.select(F.lit(0).alias("shard"), "blocks")
    width = shards

    def draw(state: Column, i: Column) -> Column:
        uniform = F.pmod(F.xxhash64(F.lit(seed), F.lit(width), F.col("shard"), i), F.lit(1 << 53)) / float(1 << 53)
        mine = F.get("blocks", i)
        x = _hypergeometric(state["total"], mine, state["drawn"], uniform)
        return F.struct(F.concat(state["left"], F.array(x)).alias("left"), (state["total"] - mine).alias("total"),
                        (state["drawn"] - x).alias("drawn"))

    while width > 1:
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(F.array().cast("array<bigint>").alias("left"), F.col("total").alias("total"),
                         F.expr("total div 2").alias("drawn"))
        left = F.aggregate(F.sequence(F.lit(0), F.size("blocks") - 1), start, draw, lambda s: s["left"])
        halves = nodes.withColumn("total", total).withColumn("left", left)
        nodes = halves.select(F.explode(F.array(
            F.struct(F.col("shard"), F.col("left").alias("blocks")),
            F.struct((F.col("shard") + width // 2).alias("shard"),
                     F.zip_with("blocks", "left", lambda a, b: a - b).alias("blocks")))).alias("half")).select("half.*")
        width //= 2
    return nodes


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS,
        seed: int = 0, keep: tuple[str, ...] = ("doc_id",), parts: int | None = None) -> DataFrame:
    """What the mixture takes from every row of ``docs`` (``doc_id, text, source``).

    Returns the columns ``keep`` as the struct ``row`` and ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``uses``: an array with the shard and the number of words of each use.
    Within a partition, documents come by the shard of their first use and then
    in random order.  ``parts`` is what :func:`bucket_count` gives, if known.
    """
    parts = parts or bucket_count(docs)
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(
        F.struct(*keep).alias("row"), _source_key().alias("key"), word_count("text").alias("size"),
        # With the text, as documents without an id would all meet in one bucket.
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(parts)).alias("bucket"),
        shuffled.alias("order"), F.xxhash64("text").alias("tie"))
    buckets = sized.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    sizes = buckets.groupBy("key").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes.withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30))),
                             weights, max_repeats)
    block = F.greatest(F.ceil(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / (shards * BLOCKS_PER_SHARD)),
                       F.lit(1)).cast("long")
    targets = (targets.withColumn("key", _source_key()).withColumn("words", F.round("target").cast("long"))
               .withColumn("block", block)
               .withColumn("blocks", F.ceil(F.col("words") / F.col("block")).cast("long")).checkpoint())
    quotas = targets.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "blocks"))),
                                     lambda q: q["blocks"]).alias("blocks"))
    dealt = split_quotas(quotas, shards, seed).select("shard", F.posexplode("blocks").alias("place", "own"))
    ends = dealt.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("shard", "own"))).alias("own"))
    plan = targets.join(ends, "place").select("key", "source_size", "target", "words", "block", "own")
    in_source = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(in_source), F.lit(0)))
              .join(plan, "key").drop("bucket_size").checkpoint())
    in_bucket = (Window.partitionBy("key", "bucket").orderBy("order", "tie", "size")
                 .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
              .join(starts, ["key", "bucket"])
              .withColumn("start", F.col("bucket_start") + F.col("before")))

    def use(turn: int) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.least("size", F.col("words") - start), F.lit(0))
        at = F.expr("0L") + F.floor(start / F.col("block"))
        # The shard whose run of blocks holds the one in which this use starts.
        shard = F.aggregate("own", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")),
                            lambda s, q: F.struct((s["end"] + q["own"]).alias("end"),
                                                  F.when(s["end"] <= at, q["shard"]).otherwise(s["shard"]).alias("shard")),
                            lambda s: s["shard"])
        return F.struct(shard.alias("shard"), words.alias("words"))

    uses = F.filter(F.array(*map(use, range(max_repeats))), lambda u: u["words"] > 0)
    return (placed.withColumn("uses", uses)
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"]))
            .sortWithinPartitions(F.get("uses", F.lit(0))["shard"], "order")
            .select("row", "size", "source_size", "target", "taken", "uses"))


def mixture_table(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, uses`` of every document, with the standard weights."""
    return mix(docs).select("row.doc_id", "size", "source_size", "target", "taken", "uses")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: a row of ``docs`` for each use of a document.

    Documents stay whole: the use at which a source's target ends counts if at
    least half of the document's words fall within it.  The documents that a
    shard has drawn come together, in slices that tasks share out, and in random
    order, so repeated uses of a document don't follow each other.
    """
    parts = bucket_count(docs)
    uses = mix(docs, keep=tuple(docs.columns), parts=parts).select("row", "size", F.posexplode("uses").alias("turn", "use"))
    order = F.xxhash64(F.lit(1), "row.doc_id", "turn")
    return (uses.where(2 * F.col("use.words") >= F.col("size"))
            .withColumn("slice", F.pmod(F.shiftright(order, 32), F.lit(parts))).withColumn("order", order)
            .repartition("use.shard", "slice").sortWithinPartitions("use.shard", "order").select("row.*"))
