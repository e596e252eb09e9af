"""Mixture of sources with given weights, as a plan of fixed-length blocks.

The words of each source are packed into blocks of equal length.  A source
fills as many slots of the mix as its target needs; a pseudorandom
permutation of the block numbers says which block each slot takes, and every
slot draws the output shard it goes to, so the shards' shares of the sources
follow a multinomial distribution.  Slots and documents meet in a join on
the block number.  No step depends on the size of one source: offsets of
documents in a source come from sums over hash buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol.llm.tables import saved, unused_name
from sentivol.sources.tables import table_path

#: Words of a block, and blocks whose slots are written out by one row.
BLOCK_WORDS, BLOCKS_PER_ROW = 256, 4096
#: Documents of a source are numbered in so many buckets, each by itself.
BUCKETS = 1024
#: Words of an output shard.
SHARD_WORDS = 50_000_000
#: Rounds of the permutation that orders a source's blocks.
ROUNDS = 40

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order, null last, get ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source; what is over goes to the others by
    weight.  Sources that hit this bound are exactly the first ones when ordered by
    size per weight, so sums over that order find them all at once.
    """
    in_order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    weighted = sizes.withColumns({"source_id": number, "weight": weight})
    by_room = Window.partitionBy().orderBy(F.col("source_size") / F.col("weight"), "source_id")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    left = share * total - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighted.withColumns({"level": left / weight_left, "room": most * F.col("source_size")})
    # the first source with room sets the level; behind it the sums hold more than is full, so levels fall
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.least("room", F.coalesce(final * F.col("weight"), "room"))).select(
        "source", "source_id", "source_size", "target")


def permuted(number: Column, blocks: Column, *key: Column) -> Column:
    """Pseudorandom permutation of the numbers below ``blocks``, another one for each ``key``.

    In each round a number and its partner, mirrored at a random place, change places or both stay, as a hash of
    the larger one tells; so every round is a permutation, whatever the number of blocks.
    """
    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), blocks) - at, blocks)
        return F.when(F.xxhash64(turn, *key, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap_or_not)


def row_hash() -> Column:
    """Equal for equal rows only."""
    return F.xxhash64("doc_id", "source", "text")


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``); words are runs of anything but ASCII white space.

    Returns two tables.  The first has one row per document: ``doc_id``,
    ``size`` (its words, 0 for a null text), ``source_size``, ``target``
    (words the mix takes from its source) and ``row_id``, which tells rows apart even if they are
    equal.  The second lists the mix: stretches of documents with ``shard``, ``slot_order`` in
    the shard, ``row_id``, ``row_hash``, ``first_word`` (from 0) and ``n_words``.  Stretches
    of a source add up to its target, rounded; no word is taken more than ``most``
    times, rounded up.  Reruns over the same rows give the same mix.  An empty table and
    sources without words give no stretches.
    """
    text = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                       row_hash().alias("row_hash"))
    copies = Window.partitionBy("doc_id", "row_hash").orderBy("size")
    sized = saved(text.withColumn("copy", F.row_number().over(copies))
                  .select("doc_id", "source", "size", "row_hash", F.xxhash64("row_hash", "copy").alias("row_id"))
                  .withColumn("bucket", F.pmod("row_id", F.lit(BUCKETS))), "document_sizes")

    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = saved(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most),
                    "source_targets")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start"))
    placed = sized.alias("d").join(starts.alias("b"), F.expr("d.source <=> b.source and d.bucket = b.bucket"))
    within = (Window.partitionBy("d.source", "d.bucket").orderBy("row_id", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    documents = (placed.select("doc_id", "row_id", "row_hash", "d.source", "size",
                               (F.col("bucket_start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"))
                 .alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
                 .select("doc_id", "row_id", "row_hash", "size", "start", "source_id", "source_size", "target"))
    documents = saved(documents, "placed_documents")

    slots = _slots(sources, seed)
    pieces = (documents.filter("size > 0").select(
        "row_id", "row_hash", "source_id", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)))
        .alias("block")))
    first = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("length"))
    # the slots come from a table of few rows but are many, so their size must not be guessed from it
    mix = (pieces.join(slots.hint("merge"), ["source_id", "block"]).filter(end > first)
           .select("shard", "slot_order", "row_id", "row_hash", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words")))
    return documents.select("doc_id", "size", "source_size", "target", "row_id"), mix


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """One row per slot of the mix: the source's ``block`` it takes and the ``length`` it takes of it.

    Each pass over a source takes its whole blocks in a new order and then its short last block.
    """
    wanted = F.round("target").cast("long")
    per_pass = F.ceil(F.col("source_size") / BLOCK_WORDS)
    passes = sources.filter(wanted > 0).select(
        "source_id", "source_size", per_pass.alias("blocks"), F.floor(F.col("source_size") / BLOCK_WORDS).alias("whole"),
        wanted.alias("wanted"), F.sum(wanted).over(Window.partitionBy()).alias("all_words"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((wanted - 1) / F.col("source_size")))).alias("pass"))
    left = F.least("source_size", F.col("wanted") - F.col("pass") * F.col("source_size"))
    runs = (passes.withColumn("left", left)
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("left") - 1) / (BLOCK_WORDS * BLOCKS_PER_ROW)))))
            .repartition("source_id", "pass", "run"))
    last = F.least((F.col("run") + 1) * BLOCKS_PER_ROW, F.ceil(F.col("left") / BLOCK_WORDS)) - 1
    slots = runs.withColumn("at", F.explode(F.sequence(F.col("run") * BLOCKS_PER_ROW, last)))
    block = F.when(F.col("at") < F.col("whole"), permuted(F.col("at"), F.col("whole"), F.col("source_id"), F.col("pass"))).otherwise(F.col("at"))
    draw = F.xxhash64(F.lit(seed), "source_id", "pass", "at")
    shards = F.ceil(F.col("all_words") / SHARD_WORDS)
    return slots.select("source_id", block.alias("block"), F.least(F.lit(BLOCK_WORDS), F.col("left") - F.col("at") * BLOCK_WORDS).alias("length"),
                        F.pmod(draw, shards).alias("shard"), F.xxhash64(draw).alias("slot_order"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all ``documents`` takes of each, with sources weighted 5, 2, 1 in turn."""
    documents, mix = mix_sources(spark.read.parquet(table_path(source_dir, "documents")))
    taken = mix.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (documents.join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: stretches of text, with their white space, in the slots of the output shards.

    Returns ``shard``, ``slot_order``, ``doc_id``, ``source``, ``first_word``, ``n_words`` and ``text``.  Sorted by
    ``slot_order``, a shard is a random sequence of the sources' blocks.
    """
    _, mix = mix_sources(docs, **settings)
    stretches = mix.groupBy("row_hash").agg(F.collect_list(
        F.struct("shard", "slot_order", "first_word", "n_words")).alias("stretches"))
    texts = docs.select("doc_id", "source", "text", row_hash().alias("row_hash")).dropDuplicates(["row_hash"])
    trimmed = F.regexp_replace("text", r"^[\x20\x09-\x0D]+", "")
    words = F.split(trimmed, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return (texts.join(stretches, "row_hash").withColumn("words", words)
            .select("doc_id", "source", "words", F.explode("stretches").alias("s"))
            .select("s.shard", "s.slot_order", "doc_id", "source", "s.first_word", "s.n_words",
                    F.array_join(F.slice("words", (F.col("s.first_word") + 1).cast("int"), F.col("s.n_words").cast("int")), "")
                    .alias("text")))
