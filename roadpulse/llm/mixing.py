"""Mixing sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length.
The mix is a row of slots, divided into output shards; each slot draws a source
and takes that source's next block in a pseudorandom order, beginning again
when all its blocks are used.  The draws are multinomial with the totals held
to the targets: each shard's source counts vary as they would in free draws,
while the whole mix has the number of blocks that each source is due.

Everything here is DataFrame functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """What each source should give, from one row per source with its ``source_size``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the size of all of them.  No target exceeds ``max_repeats`` times its
    source; what lies above goes to the others by weight.
    """
    # One row per source, so these windows over all of them stay small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn("sid", F.row_number().over(by_name)).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    limit = max_repeats * F.col("source_size")
    # Sources reach their limits in the order of limit to weight. After each one, the rest share what is left; the
    # largest of these shares is the final one.
    filling = Window.orderBy(limit / F.col("weight"), "sid")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shared = ranked.withColumn("share", share)
    return shared.withColumn("share", F.max("share").over(everything)).select("sid", *sizes.columns, F.least(limit.cast("double"), F.col("share") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, key: Column, rounds: int = 16) -> Column:
    """``index`` under a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects.

    Every round pairs the indexes by reflection and swaps about half the pairs.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, r) - x, size)
        return F.when(F.xxhash64(key, F.greatest(x, partner), r) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def draw_blocks(recipe: DataFrame, slots: int, shard_slots: int, seed: int) -> DataFrame:
    """One row for each slot of the mix: ``shard``, ``slot``, ``sid`` and the ``block`` it takes.

    ``recipe`` has, for each source, its number of blocks ``n_blocks`` and the
    slots due to it, from ``first`` to before ``last``.
    """
    width = max(1, -(-slots // _CELLS))
    # A source covers a run of cells, so finding a slot's source is an equality join.
    cells = recipe.where("last > first").withColumn("cell", F.explode(F.expr(f"sequence(first div {width}, (last - 1) div {width})")))
    drawn = recipe.sparkSession.range(slots).select(F.col("id").alias("slot"), permuted(F.col("id"), F.lit(slots), F.lit(seed)).alias("ticket"))
    found = drawn.withColumn("cell", F.expr(f"ticket div {width}")).join(cells, "cell").where("ticket >= first AND ticket < last")
    turn = F.pmod(F.col("ticket") - F.col("first"), F.col("n_blocks"))
    return found.select(F.expr(f"slot div {shard_slots}").alias("shard"), "slot", "sid", permuted(turn, F.col("n_blocks"), F.hash(F.lit(seed), "sid")).alias("block"))


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = 64, shard_slots: int = 65536, seed: int = 29
) -> DataFrame:
    """Every row of ``docs`` with its ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is how many of the row's words the mix holds, repeats counted, at
    most ``max_repeats`` times ``size``.  ``docs`` needs ``source``; columns named like
    the results are replaced.  Rows without words take no part and get 0.
    Repeated rows count one by one.  A NULL source is a source of its own.  An
    empty table gives an empty result.

    The order of a source's words follows from the rows' contents, so the
    result does not depend on how the table is divided into files or tasks.
    """
    spark = docs.sparkSession
    results = ("size", "source_size", "target", "taken")
    carried = [c for c in docs.columns if c not in results]
    # A written table fixes the number of each row, and texts are measured once.  ``place`` orders rows by content alone.
    path = new_work_dir(spark, "mix")
    missing = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in carried])
    place = F.xxhash64(missing, *[f"`{c}`" for c in carried]).alias("place")
    docs.select(F.monotonically_increasing_id().alias("id"), place, size.alias("size"), F.struct(*[f"`{c}`" for c in carried]).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    slim = rows.select("id", "place", "size", F.col("row.source").alias("source"))

    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")), weights, max_repeats)
    n_blocks = F.ceil(F.col("source_size") / block_words)
    due = F.when(F.col("source_size") > 0, F.round(F.col("target") * n_blocks / F.col("source_size"))).otherwise(0).cast("long")
    recipe_path = new_work_dir(spark, "recipe")
    ends = F.sum("due").over(Window.orderBy("sid"))
    sources.withColumn("n_blocks", n_blocks).withColumn("due", due).withColumn("last", ends).withColumn("first", F.col("last") - F.col("due")).write.parquet(recipe_path)
    recipe = spark.read.parquet(recipe_path)
    slots, n_rows = (n or 0 for n in recipe.agg(F.max("last"), F.sum("n_rows")).first())

    # Where each row's words start in the stream of its source: after all earlier chunks of rows, and earlier rows of its own.
    chunk = F.shiftrightunsigned("place", 64 - bits) if (bits := (n_rows >> 16).bit_length()) else F.lit(0)
    known = slim.join(recipe.select("sid", "source"), slim.source.eqNullSafe(recipe.source)).select("id", "place", "size", "sid", chunk.alias("chunk"))
    chunks = known.groupBy("sid", "chunk").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("sid", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("chunk_start"))
    inside = Window.partitionBy("sid", "chunk").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("chunk_start") + F.sum("size").over(inside) - F.col("size")
    laid = known.where("size > 0").join(chunks, ["sid", "chunk"]).select("id", "sid", "size", start.alias("start"))

    pieces = laid.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(F.col("start"), F.col("block") * block_words)
    picks = draw_blocks(recipe, slots, shard_slots, seed).groupBy("sid", "block").agg(F.count("*").alias("times"))
    taken = pieces.withColumn("words", words).join(picks, ["sid", "block"]).groupBy("id").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    facts = recipe.select("source", "source_size", "target")
    return (
        rows.join(taken, "id", "left")
        .join(facts, F.col("row.source").eqNullSafe(facts.source), "left")
        .select("row.*", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 29, **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes it, on average.

    A row of which the mix takes 1.3 times its words appears once or, with a
    chance of 0.3, twice.  Rows without words do not appear.
    """
    mixed = mix_sources(docs, word_count(F.col("text")), seed=seed, **options)
    chance = F.pmod(F.xxhash64(F.lit(seed), *[f"`{c}`" for c in docs.columns]), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return mixed.where("size > 0").withColumn("copies", copies).where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(*[f"`{c}`" for c in docs.columns])
