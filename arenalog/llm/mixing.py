"""Mix sources to target weights, in blocks of words.

The texts of a source, strung together in a pseudorandom order, are cut into blocks of equal
length. The mix is laid out in shards. For each shard, the number of blocks from each source is
a stratified multinomial draw: one draw in every equal slice of the probabilities, so counts
stay within one or two blocks of their expectation. A source's draws are numbered over all
shards, and its own permutation of block numbers tells which block each draw takes. A source
is run through once before any of its blocks is taken again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, saved

WEIGHTS = (5, 2, 1)
# The mix holds this share of all words, and no word more than so many times.
MIX_SHARE = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
# Texts are strung together in groups of about this many, so that no task orders a whole source.
GROUP_ROWS = 1000
SEED = 7
# Prime multipliers of the permutations; the second serves block counts that the first divides.
PRIMES = (2147483647, 2147483629)

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame) -> DataFrame:
    """Per source of ``rows`` (source, size): its number in code point order (null last), size
    and target, in words.

    Targets follow the weights, which repeat over the sources. Where one would exceed the most
    copies of its source, it stops there, and the other sources share the rest by weight.
    """
    one = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = (sizes.withColumn("number", F.row_number().over(one) - 1)
               .withColumn("weight", F.element_at(weights, (F.col("number") % len(WEIGHTS) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * MOST_COPIES)
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # The sources that fill up first come first. The level is words per unit of weight, once
    # all sources before a row are full; the first row that it does not fill sets it for all.
    filling = Window.orderBy("full_at", "number")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * MIX_SHARE
              - F.sum("most").over(filling) + F.col("most"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "number", "level"))).over(everything)["level"])
            .select("source", "number", "source_size",
                    F.least(F.col("most").cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target")))


def draws_below(share: Column, shard: Column, draws: Column) -> Column:
    """How many of a shard's stratified draws fall below ``share`` of the probabilities."""
    slice_ = F.floor(share * draws)
    within = F.pmod(F.xxhash64(F.lit(SEED), shard, slice_), F.lit(1 << 32)) / float(1 << 32)
    return F.when(slice_ >= draws, draws).otherwise(
        slice_ + F.when(within < share * draws - slice_, 1).otherwise(0))


def drawn_blocks(sources: DataFrame) -> DataFrame:
    """The mix as rows of shard, source number and block, from ``source_targets``."""
    everything, by_number = Window.partitionBy(), Window.orderBy("number")
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    wanted = (sources.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("expected", F.col("target") * F.col("blocks") / F.col("source_size"))
              .withColumn("all", F.sum("expected").over(everything))
              .withColumn("high", F.sum("expected").over(by_number) / F.col("all"))
              .withColumn("low", F.lag("high", 1, 0.0).over(by_number))
              # The last source takes what is left, whatever rounding did to the sum.
              .withColumn("high", F.when(F.lead("number").over(by_number).isNull(), 1.0).otherwise(F.col("high")))
              .withColumn("draws", F.greatest(F.round("all").cast("long"), F.lit(1))))
    shards = F.sequence(F.lit(0), ((F.col("draws") - 1) / SHARD_BLOCKS).cast("long"))
    in_shard = F.least(F.lit(SHARD_BLOCKS), F.col("draws") - F.col("shard") * SHARD_BLOCKS)
    counts = (wanted.withColumn("shard", F.explode(shards)).withColumn("in_shard", in_shard)
              .withColumn("count", draws_below(F.col("high"), F.col("shard"), F.col("in_shard"))
                          - draws_below(F.col("low"), F.col("shard"), F.col("in_shard"))))
    counts = saved(counts.select("shard", "number", "blocks", "count"), "shard_counts")
    # Draws beyond the most copies of a source go to sources with room, in a last shard.
    most = F.col("blocks") * MOST_COPIES
    rooms = (counts.groupBy("number", "blocks").agg(F.sum("count").alias("drawn"), F.max("shard").alias("shard"))
             .withColumn("over", F.sum(F.greatest(F.col("drawn") - most, F.lit(0))).over(everything))
             .withColumn("room", F.greatest(most - F.col("drawn"), F.lit(0)))
             .withColumn("rooms", F.sum("room").over(everything))
             .withColumn("up_to", F.sum("room").over(by_number)))
    share = lambda room: F.floor(F.col("over") * room / F.greatest("rooms", F.lit(1)))
    extra = rooms.select(F.col("shard") + 1, "number", "blocks", F.col("drawn").alias("start"),
                         (F.col("drawn") + share(F.col("up_to")) - share(F.col("up_to") - F.col("room"))).alias("end"))
    earlier = F.sum("count").over(Window.partitionBy("number").orderBy("shard"))
    runs = counts.select("shard", "number", "blocks", (earlier - F.col("count")).alias("start"),
                         F.least(earlier, most).alias("end")).union(extra)
    draws = (runs.where("end > start")
             .select("shard", "number", "blocks", F.explode(F.expr("sequence(start, end - 1)")).alias("draw")))
    turn, place = F.floor(F.col("draw") / F.col("blocks")), F.col("draw") % F.col("blocks")
    factor = F.when(F.col("blocks") % PRIMES[0] == 0, PRIMES[1]).otherwise(PRIMES[0]).cast("decimal(20,0)")
    offset = F.pmod(F.xxhash64(F.lit(SEED), "number", turn), F.col("blocks"))
    return draws.select("shard", "number",
                        ((factor * place.cast("decimal(18,0)") + offset) % F.col("blocks")).cast("long").alias("block"))


def mixed_pieces(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of ``rows`` (row, source, size), which must be a stored table.

    Returns the sources with their targets, and the pieces: row, its first word (from 0),
    number of words, and how many times the mix holds them.
    """
    sources = saved(source_targets(rows), "source_targets")
    groups = max(1, rows.count() // GROUP_ROWS)
    grouped = (rows.where("size > 0").join(sources, rows["source"].eqNullSafe(sources["source"]))
               .select("row", "number", "size", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")))
    sizes = grouped.groupBy("number", "group").agg(F.sum("size").alias("in_group"))
    before = sizes.select("number", "group", (F.sum("in_group").over(Window.partitionBy("number").orderBy("group"))
                                              - F.col("in_group")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("number", "group").orderBy("row")) - F.col("size")
    placed = (grouped.withColumn("within", within).join(before, ["number", "group"])
              .select("row", "number", "size", (F.col("before") + F.col("within")).alias("start")))
    end = F.col("start") + F.col("size")
    cut = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                           F.floor((end - 1) / BLOCK_WORDS))))
           .withColumn("from", F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS))
           .withColumn("to", F.least(end, (F.col("block") + 1) * BLOCK_WORDS))
           .select("row", "number", "block", (F.col("from") - F.col("start")).alias("first"),
                   (F.col("to") - F.col("from")).alias("words")))
    times = drawn_blocks(sources).groupBy("number", "block").agg(F.count("*").alias("times"))
    # Spark takes the drawn blocks for as small as the counts they come from; they must not be broadcast.
    return sources, cut.join(times.hint("merge"), ["number", "block"]).select("row", "first", "words", "times")


def mix_shares(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, its size in words, its
    source's size and target, and how many words the mix takes of it, repeats counted.

    Null and empty texts have size 0 and are not taken. Null is a source of its own. Rows with a
    repeated doc_id count as documents of their own. The same rows give the same mix.
    """
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                 .withColumn("row", F.monotonically_increasing_id()), "sized_documents")
    sources, pieces = mixed_pieces(rows)
    taken = pieces.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (rows.join(taken, "row", "left").join(sources, rows["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each text that the mix takes from, cut to what it takes.

    A text keeps its taken pieces in their order; what the mix holds twice is written twice.
    All columns of ``docs`` stay; ``n_chars``, if there is one, is counted anew. Texts of which
    nothing is taken are left out.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
                 .withColumn("row", F.monotonically_increasing_id()), "sized_documents")
    _, pieces = mixed_pieces(rows.select("row", "source", "size"))
    taken = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("pieces"))
    words = F.regexp_extract_all(F.concat("doc.text", F.lit(" ")), F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    # The text is split once per document: a lambda's argument is computed before its body.
    cut = ("array_join(flatten(transform(pieces, p -> flatten(array_repeat("
           "slice(w, cast(p.first + 1 as int), cast(p.words as int)), cast(p.times as int))))), '')")
    mixed = (rows.join(taken, "row").select("doc", "pieces", F.array(words).alias("split"))
             .select("doc", F.rtrim(F.expr(f"transform(split, w -> {cut})")[0]).alias("text")))
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return mixed.select(*(fresh.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_shares(read_table(spark, sf_dir, "documents"))
