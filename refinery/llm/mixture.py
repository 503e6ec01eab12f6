"""Mixing sources to target weights by blocks of words.

Each source's words, end to end, are cut into blocks of a fixed length.  A source's target tells how many slots it
fills, and each of them falls into an output shard drawn for it: the counts over the shards are multinomial and add up to
the target.  A source's slots are mapped to its blocks by pseudorandom permutations, one for each pass over the source.  All of it is DataFrame work whose rows are
blocks and documents, never words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.textcols import BLANK, word_count
from refinery.runtime import new_workspace

# Words in a block, and the expected number of slots in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 128, 8192
# Slots drawn in one task, and the most tasks for all of them.
TASK_SLOTS, MOST_TASKS = 8 * SHARD_SLOTS, 10_000
# Rows over which one task sums up positions.
CHUNK_ROWS = 10_000
# The first primes above a million.  Steps by a prime that doesn't divide the block count visit every block once.
STEPS = (1000003, 1000033, 1000037, 1000039, 1000081, 1000099, 1000117, 1000121, 1000133, 1000151, 1000159, 1000171)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """The words wanted of each source: ``sizes`` (source, source_size) with ``target`` and ``number``.

    Sources in code-point order, NULL last, take the weights in turn.  Targets share the sum of all sizes by
    weight, but none is above ``most`` times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # With sources by the level at which they are full, this is the level if all before are full; the true
    # level is the highest of them.
    by = Window.orderBy(F.try_divide(limit, "weight"), "number")
    before = F.coalesce(F.sum(limit).over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", weight)
            .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "number", "target"))


def _uniform(*parts: Column) -> Column:
    """A reproducible number from 0 to below 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix as spans of documents, and the documents with their sizes and targets.

    The first frame has a row for each piece of a document in an output slot: ``row`` (of the second frame), ``shard``, ``slot``,
    ``first_word`` (from 0) and ``words``.  The second has for each row of ``docs``: the id, ``row``, ``size`` in
    words, ``source_size`` and ``target``.  ``source_targets`` says how targets follow from ``weights``.

    A NULL or blank text has size 0 and is in no span; NULL is a source like others.  A source of fewer words
    than a block is taken whole or not at all.  No document is taken more than ``most`` times (rounded up).
    Repeated rows count one by one, reruns agree, other columns are ignored, and empty tables give empty frames.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "mixture")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    chunks = max(1, -(-sized.count() // CHUNK_ROWS))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    sources = saved(sources.withColumn("blocks", blocks)
                    .withColumn("wanted", F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), "source_size"), F.lit(0.0)))
                    .withColumn("slots", F.floor("wanted") + (_uniform(F.lit(seed), F.col("number")) < F.col("wanted") - F.floor("wanted")).cast("long")),
                    "sources")

    # Where each document's words lie among those of its source: sums within chunks, then over chunks.
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks))
    within = Window.partitionBy("source", "chunk").orderBy("id", "size")
    placed = (sized.withColumn("chunk", chunk).withColumn("n", F.row_number().over(within))
              .withColumn("ahead", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    offsets = (sized.groupBy("source", chunk.alias("chunk")).agg(F.sum("size").alias("words"))
               .withColumn("base", F.sum("words").over(Window.partitionBy("source").orderBy("chunk")) - F.col("words")))
    offsets = offsets.alias("o").join(sources.alias("s"), F.expr("o.source <=> s.source")).select(
        F.col("o.source").alias("of"), F.col("chunk").alias("part"), "base", "number", "source_size", "target")
    rows = saved(placed.join(offsets, F.expr("source <=> of and chunk = part"))
                 .select("id", F.struct("number", "chunk", "n").alias("row"), "size", "source_size", "target",
                         (F.col("base") + F.col("ahead")).alias("start")), "rows")

    # Each slot draws its shard; slots of a shard are numbered in an order that is random, too.
    total = sources.agg(F.sum("slots")).first()[0] or 0
    shards, tasks = max(1, round(total / SHARD_SLOTS)), min(MOST_TASKS, total // TASK_SLOTS + 1)
    slots = (sources.filter("slots > 0").withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {SHARD_SLOTS}L)")))
             .repartition(tasks, "number", "first")
             .withColumn("k", F.explode(F.expr(f"sequence(first, least(first + {SHARD_SLOTS}L, slots) - 1)")))
             .withColumn("draw", F.xxhash64(F.lit(seed), "number", "k")).withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int"))
             .withColumn("slot", F.row_number().over(Window.partitionBy("shard").orderBy("draw", "number", "k")) - 1))
    usable = F.filter(F.array(*map(F.lit, STEPS)), lambda p: F.col("blocks") % p != 0)
    turn, key = F.floor(F.col("k") / F.col("blocks")), F.xxhash64(F.lit(seed), "number", "turn")
    step = F.element_at(usable, (F.pmod(key, F.size(usable)) + 1).cast("int"))
    picks = (slots.withColumn("turn", turn)
             .select("number", "shard", "slot",
                     F.pmod((F.col("k") % F.col("blocks")) * step + F.pmod(F.shiftright(key, 8), "blocks"), "blocks").alias("block")))
    pieces = (rows.filter("size > 0").withColumn("end", F.col("start") + F.col("size"))
              .withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")))
              .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
              .select("row", F.col("row.number").alias("number"), "block", (F.col("from") - F.col("start")).alias("first_word"),
                      (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")).alias("words")))
    # Spark can't foresee how many rows the sequences above make, so it is told not to broadcast them.
    return pieces.join(picks.hint("merge"), ["number", "block"]).select("row", "shard", "slot", "first_word", "words"), rows.drop("start").withColumnRenamed("id", id_col)


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``: each text holds the spans drawn from
    it, in order and repeated as often as drawn, and documents that no slot takes are gone.  ``n_chars`` follows
    the text.  ``options`` go to :func:`mix_sources`.

    NULL and blank texts are in no slot, so their rows are gone.  NULL and repeated ids and repeated rows are treated row by
    row, other columns are kept whatever their names, and an empty table stays empty."""
    # Rows with one key are equal in all columns, so it doesn't matter which of them gets which spans.
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    keyed = docs.select(F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")).alias("key"), "text", "source", F.struct(*rest).alias("rest"))
    spans, rows = mix_sources(keyed, id_col="key", **options)
    taken = (spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("spans"))
             .join(rows, "row").groupBy("key").agg(F.sort_array(F.collect_list("spans")).alias("taken")))
    units = F.regexp_extract_all(F.concat(F.regexp_replace("text", f"^[{BLANK}]+", ""), F.lit("\n")), F.lit(f"[^{BLANK}]+[{BLANK}]+"), F.lit(0))
    part = F.transform("spans", lambda s: F.array_join(F.slice("units", s["first_word"].cast("int") + 1, s["words"].cast("int")), ""))
    # With two uses of the units, Spark keeps them in a column instead of finding them anew for each span.
    text = F.when(F.size("units") > 0, F.rtrim(F.array_join(part, "")))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    mixed = (keyed.join(taken, "key").withColumn("copy", copy).filter(F.col("copy") <= F.size("taken"))
             .withColumn("spans", F.element_at("taken", F.col("copy"))).withColumn("units", units).withColumn("text", text))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*(new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    spans, rows = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
