"""Mix sources to target weights: how often each document is taken, so that every source gets its share of words.

A source whose target is r times its size takes each of its documents r times
on average: the whole part of r for certain, and once more with the fraction
that is left. These fractions are settled by pivotal rounding. Two open
documents meet, and words are moved between them, in a random direction, until
one of them is taken for certain or not at all. The expected copies of each
document and the words of the two together stay as they are.

Documents meet in small groups. Each group leaves one open document, and these
meet again, level by level, up to one per source. Long documents are settled
first; what their last one adds or lacks is made up for by the shorter ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.rows import quoted, row_key
from pixelfold.session import fresh_dir

# Documents that meet in one group, on average.
GROUP = 64
_OPEN = "struct<key: binary, size: double, p: double>"
_SETTLED = "array<struct<key: binary, extra: int>>"


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, percent: int, limit: int) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): words to take from each.

    All take ``percent`` % of all sizes, shared by weight. No target is above
    ``limit`` times its source's size; what that leaves is shared by weight among the others.
    """
    most = limit * F.col("source_size")
    rate, full = None, -1
    while True:
        capped = F.lit(False) if rate is None else rate * F.col("weight") >= most
        r = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, most).otherwise(0)).alias("used"),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)).alias("weight"),
            F.count(F.when(capped, 1)).alias("full"),
        ).first()
        if r.full == full or not r.weight:
            break
        full, rate = r.full, max(0.0, (percent * r.total / 100 - r.used) / r.weight)
    return sources.withColumn("target", F.least(F.lit(rate or 0.0) * F.col("weight"), most.cast("double")))


def _meet(items: Column, seed: int) -> Column:
    """Let the items (key, size, p) of a group meet one after another: (open item, settled ones)."""
    start = F.struct(F.lit(None).cast(_OPEN).alias("open"), F.array().cast(_SETTLED).alias("settled"))

    def let(value: Column, body) -> Column:
        """body(value), with value computed once."""
        return F.transform(F.array(value), body)[0]

    def moved(state: Column, a: Column, b: Column) -> Column:
        # Words that can go from b to a, and from a to b, before one of them is settled.
        gains = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
        loses = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
        luck = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        return let(F.struct(gains.alias("gains"), loses.alias("loses"), luck.alias("luck")), lambda m: settle(state, a, b, m))

    def settle(state: Column, a: Column, b: Column, m: Column) -> Column:
        to_a = m["luck"] * (m["gains"] + m["loses"]) < m["loses"]
        words = F.when(to_a, m["gains"]).otherwise(-m["loses"])
        # Which of the two is settled: the one with less room in this direction.
        a_first = F.when(to_a, (1 - a["p"]) * a["size"] <= b["p"] * b["size"]).otherwise(a["p"] * a["size"] <= (1 - b["p"]) * b["size"])
        extra = F.when(a_first, to_a).otherwise(~to_a).cast("int")
        done = F.struct(F.when(a_first, a["key"]).otherwise(b["key"]).alias("key"), extra.alias("extra"))
        left_a = F.struct(a["key"].alias("key"), a["size"].alias("size"), _share(a["p"] + words / a["size"]).alias("p"))
        left_b = F.struct(b["key"].alias("key"), b["size"].alias("size"), _share(b["p"] - words / b["size"]).alias("p"))
        return F.struct(F.when(a_first, left_b).otherwise(left_a).alias("open"), F.array_append(state["settled"], done).alias("settled"))

    def step(state: Column, item: Column) -> Column:
        first = F.struct(item.alias("open"), state["settled"].alias("settled"))
        return F.when(state["open"].isNull(), first).otherwise(moved(state, state["open"], item))

    return F.aggregate(items, start, step)


def _share(p: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """(key, extra) for units (source, key, size, p): 1 for those taken once more, else 0."""
    levels = max(1, math.ceil(math.log(max(units.count(), 2), GROUP)))
    place = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(GROUP**levels))
    left = units.select("source", "key", "size", "p", place.alias("place"))
    settled = None
    for _ in range(levels):
        left = left.withColumn("place", F.floor(F.col("place") / GROUP))
        # Sorted by size, so that those that meet are alike and the longest stays open.
        items = F.array_sort(F.collect_list(F.struct("size", "key", "p")))
        items = F.transform(items, lambda i: F.struct(i["key"].alias("key"), i["size"].alias("size"), i["p"].alias("p")))
        met = left.groupBy("source", "place").agg(items.alias("items")).select("source", "place", _meet(F.col("items"), seed).alias("met")).checkpoint()
        done = met.select(F.explode("met.settled").alias("s")).select("s.key", "s.extra")
        settled = done if settled is None else settled.union(done)
        left = met.select("source", "met.open.key", "met.open.size", "met.open.p", "place")
    luck = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    return settled.union(left.select("key", (luck < F.col("p")).cast("int")))


def mix_sources(docs: DataFrame, weights: DataFrame, percent: int = 100, limit: int = 2, seed: int = 1) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (words to take from the source) and ``copies`` to documents.

    ``weights`` has a row (source, weight) for every source, null included. All
    sources together take ``percent`` % of the corpus, and no document is taken
    more than ``limit`` times. The words taken from a source differ from its
    target by about one of its shorter documents, or by up to its longest one where
    the shorter ones are too few to make up for it. Rows equal in doc_id, text and
    source are taken equally often, and texts without words never. A given
    column with the name of a new one is replaced. The same rows and seed give the same copies.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Written once, so that Spark knows its size and lost tasks don't start from the texts."""
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    new = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in new]
    named = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).cast("binary")
    key = F.unhex(F.md5(F.concat(row_key(), named)))
    sized = stored(docs.select(key.alias("key"), "source", word_count(F.col("text")).alias("size")), "mix-sizes")

    def of_source(df: DataFrame, values: DataFrame, how: str = "left") -> DataFrame:
        return df.join(values.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), how).drop("of")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    weighted = of_source(sizes, weights.select("source", F.col("weight").cast("double").alias("weight"))).fillna(0.0, ["weight"])
    sources = stored(source_targets(stored(weighted, "mix-weights"), percent, limit), "mix-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    units = sized.where("size > 0").groupBy("key").agg(F.first("source").alias("source"), F.first("size").alias("one"), F.sum("size").cast("double").alias("size"))
    units = of_source(units, sources.select("source", rate.alias("rate"), (F.col("source_size") / F.col("n")).alias("mean")))
    units = units.select("key", "source", "size", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("p"), (F.col("one") > F.col("mean")).alias("long"))
    units = stored(units, "mix-chances")
    long, short = units.where("p > 0 and long"), units.where("p > 0 and not long")
    settled = _settle(long, seed)

    # What the long documents take beyond their share comes off the shorter ones' chances.
    over = long.join(settled, "key").groupBy("source").agg(F.sum(F.col("size") * (F.col("extra") - F.col("p"))).alias("over"))
    room = short.groupBy("source").agg(F.sum("size").alias("room"))
    shift = stored(of_source(room, over).select("source", F.coalesce(F.col("over") / F.col("room"), F.lit(0.0)).alias("shift")), "mix-shifts")
    short = of_source(short, shift).withColumn("p", _share(F.col("p") - F.col("shift")))
    settled = settled.union(_settle(short, seed + 2))

    copies = units.join(settled, "key", "left").select("key", F.col("size"), (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))
    given = docs.select(*(quoted(c).alias(f"c{i}") for i, c in enumerate(kept)), "source", key.alias("key"))
    out = of_source(given.join(sized.select("key", "size").distinct().join(copies.select("key", "copies"), "key", "left"), "key"), sources)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "size", "source_size", "target", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"))
