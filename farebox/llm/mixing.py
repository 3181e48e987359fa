"""Mixing sources to target weights.

Every source gets a target in words.  Its documents are dealt by hash into
blocks of some ``block_words`` words; the source's quota is the number of whole
blocks that fill its target, in as many passes over the source as it takes, and
one last block cut where the target is reached.  A splitting tree hands these
quotas to the output shards: each node gives its left half of the shards a
multivariate-hypergeometric share of every source's blocks and the rest to its
right half, so all blocks are used exactly once and every shard is a fair draw
of the whole mix.  Each shard then takes the next blocks of each source's
permuted order and shuffles its own rows.

Only hashes decide, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.expressions import bind, word_count
from farebox.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
SEED = 7


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size, weight, target for ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source; what is cut off is shared again among the others.  That ends at one
    level of words per unit of weight which every source below its limit gets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources that reach their limit at a lower level come first.
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(w) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "weight", F.least(
                "limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _uniform(*parts) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / float(1 << 52)


def _running_total(rows: DataFrame, amount: Column, name: str, *order: str) -> DataFrame:
    """``rows`` with the running total of ``amount`` within each source, in a random order of ``order``.

    Each source is cut into 4,096 slices of that order, so no task sorts all its rows.
    """
    placed = rows.withColumn("_at", F.xxhash64(F.lit(SEED), *order)).withColumn("_slice", F.shiftright("_at", 52))
    before = F.sum("_sum").over(Window.partitionBy("source_no").orderBy("_slice")) - F.col("_sum")
    slices = placed.groupBy("source_no", "_slice").agg(F.sum(amount).alias("_sum")).select(
        "source_no", "_slice", before.alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("source_no", "_slice").orderBy("_at", *order))
    return placed.join(slices, ["source_no", "_slice"]).withColumn(name, F.col("_before") + within).drop(
        "_at", "_slice", "_before")


def _drawn(own: Column, others: Column, places: Column, at: Column) -> Column:
    """How many of ``own`` blocks fill ``places`` drawn without replacement from these and ``others``.

    ``at``, from 0 to 1, picks from the hypergeometric distribution.  Counts are taken
    outward from the likeliest, each weighed by the one before, up to where all that
    is left weighs less than ``at`` can tell: some root of the number of blocks.
    """
    total = (own + others).cast("double")
    fewest, most = F.greatest(F.lit(0).cast("long"), places - others), F.least(own, places)
    middle = F.floor((places + 1) * ((own + 1) / (total + 2)))
    spread = F.sqrt(places * (own / F.greatest(total, F.lit(1))) * (others / F.greatest(total - 1, F.lit(1)))
                    * (1 - places / F.greatest(total, F.lit(1))))

    def odds(n: Column) -> Column:
        """How much likelier n + 1 is than n."""
        return ((own - n) / (n + 1)) * ((places - n) / (others - places + n + 1))

    def walk(start: Column, reach: Column, goal: Column) -> Column:
        """The sum of all weights, and the count at which it passes ``goal``."""
        def steps(state: Column, by: int, far: Column) -> Column:
            def step(s: Column, _: Column) -> Column:
                weight = s["weight"] * odds(s["n"]) if by > 0 else s["weight"] / odds(s["n"] - 1)
                return bind(weight, lambda w: F.struct(
                    (s["n"] + by).alias("n"), w.alias("weight"), (s["sum"] + w).alias("sum"),
                    F.coalesce(s["found"], F.when(s["sum"] + w > goal, s["n"] + by)).alias("found")))
            return F.aggregate(F.array_repeat(F.lit(0), F.least(reach, far).cast("int")), state, step)

        def at_start(total: Column, found: Column) -> Column:
            return F.struct(start.alias("n"), F.lit(1.0).alias("weight"), total.alias("sum"), found.alias("found"))
        return bind(steps(at_start(F.lit(1.0), F.when(goal < 1, start)), 1, most - start),
                    lambda up: steps(at_start(up["sum"], up["found"]), -1, start - fewest))

    return bind(F.least(F.greatest(middle, fewest), most), lambda start: bind(
        F.ceil(spread * 10) + 30, lambda reach: bind(
            walk(start, reach, F.lit(float("inf")))["sum"], lambda weights: walk(start, reach, at * weights)["found"])))


def _left_share(quotas: Column, node: Column, capacity: Column) -> Column:
    """Per source, how many of its blocks are among ``capacity`` drawn from all ``quotas``."""
    def draw(acc: Column, q: Column) -> Column:
        others = acc["left"] - q["blocks"]
        taken = _drawn(q["blocks"], others, acc["open"], _uniform(node, q["source_no"]))
        return bind(taken, lambda n: F.struct(
            others.alias("left"), (acc["open"] - n).alias("open"), F.concat(acc["shares"], F.array(F.struct(
                q["source_no"].alias("source_no"), n.alias("blocks")))).alias("shares")))

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q["blocks"])
    nothing = F.array().cast("array<struct<source_no:int,blocks:bigint>>")
    return F.aggregate(quotas, F.struct(total.alias("left"), capacity.cast("long").alias("open"),
                                        nothing.alias("shares")), draw)["shares"]


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Exact shares of every source's blocks per shard: source_no, shard, blocks.

    ``quotas`` has source_no (int) and blocks.  The table of tree nodes doubles
    with each level down to one row per shard, and is spread over tasks as it grows.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.col("source_no").cast("int").alias("source_no"),
        F.col("blocks").cast("long").alias("blocks")))).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("count"), "quotas")
    for level in range(max(0, math.ceil(math.log2(shards)))):
        if level % 8 == 7:
            nodes = nodes.repartition("first")
        half = F.floor(F.col("count") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["blocks"])
        left = _left_share(F.col("quotas"), F.struct("first", "count"),
                           F.round(total * half / F.col("count")))
        split = F.when(F.col("count") == 1, F.array(F.struct("first", "count", "quotas"))).otherwise(
            bind(left, lambda l: F.array(
                F.struct(F.col("first"), half.alias("count"), l.alias("quotas")),
                F.struct((F.col("first") + half).alias("first"), (F.col("count") - half).alias("count"),
                         F.zip_with("quotas", l, lambda q, s: F.struct(
                             q["source_no"].alias("source_no"),
                             (q["blocks"] - s["blocks"]).alias("blocks"))).alias("quotas")))))
        nodes = nodes.select(F.inline(split))
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas")).where("blocks > 0")


def mix_sources(documents: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                weights=WEIGHTS, share: float = 1.5, most: float = 2.0,
                block_words: int = 50_000, shard_words: int = 20_000_000) -> DataFrame:
    """``documents`` with ``mix``: size, source_size, target and draws (a column of that name is replaced).

    ``draws`` lists where a document goes, one (pass, shard, place) per copy;
    sorting a shard by place shuffles it.  A source's taken words differ from
    its target by half its largest document at most, mostly far less.  Documents without words are
    never drawn.  A document is known by its key and all its values but maps, so
    only repeated rows are drawn alike.
    ``most`` bounds how often a document is drawn.
    """
    checkpoint_dir(documents.sparkSession)
    values = [c for c, kind in documents.dtypes if c not in (key, "mix") and "map<" not in kind]
    h = F.xxhash64(F.lit(SEED), F.col(key), *values)
    sized = documents.select(F.col(source).alias("source"), h.alias("h"),
                             size.cast("long").alias("size")).checkpoint()
    sources = (source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                              weights, share, most)
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("n_blocks", F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)))
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))).checkpoint()
    block = F.pmod(F.col("h"), F.col("n_blocks"))
    same = F.col("source").eqNullSafe(F.col("of"))
    facts = sources.select(F.col("source").alias("of"), "source_no", "n_blocks", "whole", "part")

    dealt = sized.where("size > 0").join(facts, same).withColumn("block", block)
    blocks = dealt.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("whole").alias("whole"), F.first("part").alias("part")).checkpoint()
    blocks = _running_total(blocks, F.col("words"), "until", "block").withColumn(
        "room", F.col("part") - (F.col("until") - F.col("words")))
    # The block in which the last pass reaches the target is cut: documents in hash
    # order while they fit, then the one other document that comes closest to what is missing.
    in_block = Window.partitionBy("source_no", "block")
    fits = F.col("until") <= F.col("room")
    missing = F.col("room") - F.coalesce("used", F.lit(0))
    cut = (dealt.select("source_no", "block", "h", "size")
           .join(blocks.where("room > 0 and room < words").select("source_no", "block", "room"),
                 ["source_no", "block"])
           .withColumn("until", F.sum("size").over(in_block.orderBy("h")))
           .withColumn("used", F.max(F.when(fits, F.col("until"))).over(in_block))
           .groupBy("source_no", "block").agg(
               F.max(F.when(fits, F.col("h"))).alias("last_h"),
               F.min(F.when(~fits & (F.abs(F.col("size") - missing) < missing), F.struct(
                   F.abs(F.col("size") - missing), "h")))["h"].alias("closest_h")))
    passes = F.concat(
        F.when(F.col("whole") > 0, F.sequence(F.lit(1).cast("long"), F.col("whole"))).otherwise(
            F.array().cast("array<long>")),
        F.when(F.col("room") > 0, F.array(F.col("whole") + 1)).otherwise(F.array().cast("array<long>")))
    drawn = _running_total(
        blocks.select("source_no", "block", "whole", "room", "words", F.explode(passes).alias("pass")),
        F.lit(1), "rank", "pass", "block").checkpoint()

    words = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    shares = split_quotas(drawn.groupBy("source_no").agg(F.count("*").alias("blocks")),
                          max(1, math.ceil(words / shard_words)))
    upto = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    places = shares.withColumn("upto", upto).select("source_no", "shard", F.explode(F.sequence(
        F.col("upto") - F.col("blocks") + 1, F.col("upto"))).alias("rank"))
    draws = (drawn.join(places, ["source_no", "rank"]).join(cut, ["source_no", "block"], "left")
             .groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("pass"), "shard",
                 ((F.col("pass") > F.col("whole")) & (F.col("room") < F.col("words"))).alias("cut"),
                 "last_h", "closest_h"))).alias("block_draws")))

    wanted = sources.select(F.col("source").alias("_of"), F.struct(
        "source_no", "n_blocks", "source_size", "target").alias("_source"))
    own = F.filter("_draws", lambda d: (F.col("_size") > 0) & (
        ~d["cut"] | F.coalesce(F.col("_h") <= d["last_h"], F.lit(False)) | F.col("_h").eqNullSafe(d["closest_h"])))
    placed = F.transform(own, lambda d: F.struct(
        d["pass"].alias("pass"), d["shard"].alias("shard"),
        F.xxhash64(F.lit(SEED), F.col("_h"), d["pass"]).alias("place")))
    return (documents.withColumn("_h", h).withColumn("_size", size.cast("long"))
            .join(wanted, F.col(source).eqNullSafe(F.col("_of")))
            .withColumn("_block", F.pmod("_h", "_source.n_blocks"))
            .join(draws.select(F.col("source_no").alias("_no"), F.col("block").alias("_b"),
                               F.col("block_draws").alias("_draws")),
                  (F.col("_source.source_no") == F.col("_no")) & (F.col("_block") == F.col("_b")), "left")
            .select(*(documents[c] for c in documents.columns if c != "mix"), F.struct(
                F.col("_size").alias("size"), F.col("_source.source_size").alias("source_size"),
                F.col("_source.target").alias("target"),
                F.coalesce(placed, F.array().cast("array<struct<pass:bigint,shard:int,place:bigint>>"))
                .alias("draws")).alias("mix")))


def shuffled_shards(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per drawn copy, partitioned by shard and shuffled within it."""
    copies = mixed.withColumn("_draw", F.explode("mix.draws")).withColumn("shard", F.col("_draw.shard"))
    return (copies.repartition("shard").sortWithinPartitions("shard", "_draw.place")
            .drop("mix", "_draw"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(documents, word_count(F.col("text")))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.size("mix.draws")).alias("taken"))
