"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of `BLOCK_WORDS` words.  Golden-ratio points, mapped
through the sources' cumulative weights, say which source fills each slot, so that
every stretch of the mix has each source close to its weight.  A source's documents
are put in hashed order and cut into blocks of equal size, and its slots take these
blocks in turn, starting again when they are used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.words import WORD_PATTERN
from touchline.sources.sinks import materialise

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the documents, and the most that one document gives.
MIX_SHARE, MOST_COPIES = 1.5, 2
BLOCK_WORDS = 256
#: Points are whole numbers below 2 ** 31; steps of this odd number follow the golden ratio.
_CIRCLE, _GOLDEN_STEP = 1 << 31, 1_327_217_885
#: The circle is cut into cells, and points meet the sources of their cell.
_CELL = 1 << 19
#: Slots and hashed documents are ranked in stretches, so that no source is ranked in one task.
_STRETCH, _DEALS = 50_000, 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """`source`, `source_size` and `target` in words, from `source` and `size`.

    A target follows its source's weight but stops at twice the source's size; what
    is cut off goes to the other sources by weight, until no target is too large.
    """
    sources = materialise(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    limit = F.col("source_size") * F.lit(float(MOST_COPIES))
    ranked = sources.withColumn("weight", weights.cast("double")).withColumn("limit", limit)
    # In order of limit for each unit of weight, the first sources are those cut off.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * MIX_SHARE - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    found = ranked.withColumn("level", level).withColumn("cut", F.col("limit") <= F.col("level") * F.col("weight"))
    kept = F.min(F.when(~F.col("cut"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(Window.partitionBy())
    return (found.withColumn("common", kept["level"])
            .select("source", "source_size", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target")))


def _running(rows: DataFrame, keys: list[str], part: str, order: list, amount: Column) -> DataFrame:
    """`rows` with `before`: the sum of `amount` over earlier rows of the same keys.

    Parts are summed first, so that the rows of one key are spread over many tasks.
    """
    parts = rows.groupBy(*keys, part).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(key).alias("_" + key) for key in keys], F.col(part).alias("_part"),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col("_" + key))
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (own.join(parts, same & (F.col(part) == F.col("_part")))
            .withColumn("before", F.col("_before") + F.col("_within"))
            .drop("_within", "_before", "_part", *["_" + key for key in keys]))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """`slot`, `source`, `place` (the slot's rank within its source, from 0) and `words`.

    Each source gets some slots more than it needs, so that the small unevenness of
    the points leaves none short; slots beyond its target are left out, and its last
    slot is cut to size.
    """
    needs = targets.where("target >= 1").select("source", F.floor("target").alias("words_needed"))
    total = needs.agg(F.sum(F.ceil(F.col("words_needed") / BLOCK_WORDS)), F.count("*")).first()
    # A bound on the unevenness of golden-ratio points.
    spare = math.ceil(3 + 3.6 * math.log(max(total[0] or 0, 1) + 1000))
    slots = (total[0] or 0) + spare * total[1]
    share = F.ceil(F.col("words_needed") / BLOCK_WORDS) + spare
    upto = F.sum(share).over(Window.orderBy(F.col("source").asc_nulls_last()))
    arcs = (needs.withColumn("end", F.floor(upto * F.lit(_CIRCLE / max(slots, 1))))
            .withColumn("begin", F.coalesce(F.lag("end").over(Window.orderBy("end")), F.lit(0)))
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("begin") / _CELL), F.floor(F.col("end") / _CELL)))))
    point = (F.col("slot") % _CIRCLE) * _GOLDEN_STEP % _CIRCLE
    points = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") / _CELL)).withColumn("stretch", F.floor(F.col("slot") / _STRETCH)))
    chosen = points.join(arcs, "cell").where("point >= begin AND point < end")
    ranked = _running(chosen.select("slot", "stretch", "source", "words_needed"), ["source"], "stretch", ["slot"], F.lit(1))
    return (ranked.withColumn("words", F.least(F.lit(BLOCK_WORDS), F.col("words_needed") - F.col("before") * BLOCK_WORDS))
            .where("words > 0").select("slot", "source", F.col("before").alias("place"), "words"))


def document_blocks(sizes: DataFrame) -> DataFrame:
    """`doc_id`, `source`, `block`, and the `begin` and `end` of the document's words in that block."""
    dealt = sizes.where("size > 0").withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(_DEALS)))
    placed = _running(dealt, ["source"], "deal", [F.xxhash64("doc_id", F.lit(1)), "doc_id", "copy"], F.col("size"))
    last = F.floor((F.col("before") + F.col("size") - 1) / BLOCK_WORDS)
    start = F.col("before") - F.col("block") * BLOCK_WORDS
    return (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / BLOCK_WORDS), last)))
            .select("doc_id", "copy", "source", "block", F.greatest(start, F.lit(0)).alias("begin"),
                    F.least(start + F.col("size"), F.lit(BLOCK_WORDS)).alias("end")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, in `doc_id`, `size`, `source_size`, `target`, `taken`
    and `first_slot` (where it first occurs; null if nowhere).

    `docs` has `doc_id`, `text` and `source`; a null source is a source of its own, the last by
    name.  Null and blank texts have size 0 and give nothing.  A repeated row counts as
    often as given.  Reruns over the same rows agree.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    repeats = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies"))
    sizes = materialise(repeats.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
    targets = materialise(source_targets(sizes))
    # The last block of a source may be short: a slot's words then go on at the source's first block.
    ends = targets.select(F.col("source").alias("_source"), "source_size")
    slots = slot_schedule(targets)
    slots = slots.join(ends, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    start = F.col("place") * BLOCK_WORDS % F.col("source_size")
    spans = slots.withColumn("start", start).withColumn("span", F.explode(F.expr(
        "transform(sequence(0L, (start + words - 1) div source_size), lap -> named_struct("
        "'from', greatest(start - lap * source_size, 0L), 'to', least(start + words - lap * source_size, source_size)))")))
    first, last = F.floor(F.col("span.from") / BLOCK_WORDS), F.floor((F.col("span.to") - 1) / BLOCK_WORDS)
    wanted = (spans.withColumn("block", F.explode(F.sequence(first, last)))
              .select("slot", F.col("source").alias("_source"), F.col("block").alias("_block"),
                      (F.col("span.from") - F.col("block") * BLOCK_WORDS).alias("from"),
                      (F.col("span.to") - F.col("block") * BLOCK_WORDS).alias("to")))
    blocks = document_blocks(sizes)
    shared = F.least("end", "to") - F.greatest("begin", "from")
    taken = (blocks.join(wanted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
             .withColumn("shared", shared).where("shared > 0").groupBy("doc_id", "copy", "source")
             .agg(F.sum("shared").alias("taken"), F.min("slot").alias("first_slot"))
             .select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), F.col("source").alias("_from"), "taken", "first_slot"))
    same = (F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("copy") == F.col("_copy"))
            & F.col("source").eqNullSafe(F.col("_from")))
    totals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (sizes.join(taken, same, "left").join(totals, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The mix of the whole `documents` table."""
    return mix_sources(spark.read.parquet(join_path(corpus_dir, "documents.parquet")))
