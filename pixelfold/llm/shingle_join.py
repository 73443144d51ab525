"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Similar documents are first gathered in groups, each around a leader. A
token-group matrix then holds the union of each group's leading tokens. A
document's tokens found in a group's union bound its overlap with any member,
so only groups above the bound are opened.

In an open group every document is compared with the leader alone. What two
documents have in common beyond the leader shows in these differences: similar
documents differ from it in much the same way. The differences are short, so a
group of thousands of near copies needs few comparisons of whole sets.

Leading tokens come from prefix filtering: sorted by one global order, common
shingles last, two similar sets must share several of their first tokens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.components import components
from pixelfold.llm.repeat_filter import repeat_filter, suspected
from pixelfold.llm.rows import keeping_columns, row_key, sliced
from pixelfold.session import fresh_dir


# A group's members differ from its leader in at most this many times as many tokens as similar sets do.
SPREAD = 5


def _sets(column: pa.Array, size: int):
    """By row: the sorted distinct shingle hashes; texts shorter than a shingle are one as a whole."""
    for _, b, data, offsets in tb.chunks(column):
        words = tb.Words(data, offsets)
        hashes = words.hashes(tb.lower_ascii(data))
        first, shingles = tb.windows(hashes, words.offsets, size)
        cuts = np.searchsorted(first, words.offsets)
        for row in range(len(words.counts)):
            own = shingles[cuts[row] : cuts[row + 1]]
            if not len(own) and words.counts[row]:
                own = tb.span_hashes(hashes, words.offsets[row : row + 1], words.offsets[row + 1 : row + 2])
            yield np.unique(own)


def _shared(n):
    """How many leading tokens similar sets of at least n tokens must share."""
    return 1 + n // 16


def _leading(n: int, percent: int) -> int:
    """How many of a set's n tokens lead it."""
    return min(n, n + percent * -n // 100 + _shared(n))


def _prefix(tokens: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """A set's leading tokens: rare ones first, then by how common they are."""
    length, (known, level) = _leading(len(tokens), percent), common
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        tokens = tokens[np.argsort(np.where(known[at] == tokens, level[at], 0), kind="stable")]
    return tokens[:length]


def _digest(tokens: np.ndarray) -> int:
    return int(tb.span_hashes(tokens, np.array([0]), np.array([len(tokens)])).view(np.int64)[0])


def _common_tokens(docs: DataFrame, size: int, percent: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, sorted, and how common each is; ``most`` at most (9 MB by default).

    Twice as many tokens of a set are counted as lead it: common ones make room for those that follow.
    """

    def count(batches):
        for batch in batches:
            found = [t[: 2 * _leading(len(t), percent)] for t in _sets(batch.column(0), size)]
            tokens, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

    counted = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.where("n >= 4").orderBy(F.desc("n"), "token").limit(most).toArrow()
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(found["n"].to_numpy()[order]).astype(np.uint8)


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return (100 * a >= percent * b) & (100 * b >= percent * a)


def _room(room: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of a and b tokens can be similar if only ``room`` tokens of one occur in any other set."""
    return (100 + percent) * room >= percent * (a + b)


def _compare(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set sizes of pairs (a, b, spread) of digests, and the tokens that only one of the two holds.

    Leaves out pairs with more than ``spread`` times as many such tokens as similar sets may have.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "candidate-pairs")
    pairs.write.parquet(folder)
    pairs = spark.read.parquet(folder)
    twice = lambda column: [np.repeat(column.to_numpy().view(np.uint64), 2)]
    wanted = repeat_filter(pairs.select(F.explode(F.array("a", "b")).alias("d")), twice, 1 << 26)
    wanted = spark.sparkContext.broadcast(wanted)

    def sets(batches):
        for batch in sliced(batches):
            found = {}
            for tokens in _sets(batch.column(0), size):
                if len(tokens) and len(suspected(wanted.value, np.array([digest := _digest(tokens)]).view(np.uint64))):
                    found[digest] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["d", "tokens"])

    def compare(batches):
        for batch in batches:
            for a, b, spread, x, y in zip(*batch.columns):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                apart, total = np.setxor1d(x, y, assume_unique=True), len(x) + len(y)
                if (100 + percent) * len(apart) <= spread.as_py() * (100 - percent) * total:
                    row = {"a": a.as_py(), "b": b.as_py(), "na": len(x), "nb": len(y), "apart": apart.view(np.int64)}
                    yield pa.RecordBatch.from_pydict({k: pa.array([v]) for k, v in row.items()})

    held = docs.select("text").mapInArrow(sets, "d long, tokens binary").dropDuplicates(["d"])
    left, right = (held.select(F.col("d").alias(k), F.col("tokens").alias(f"t{k}")) for k in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "spread", "ta", "tb")
    return joined.mapInArrow(compare, "a long, b long, na long, nb long, apart array<long>").checkpoint()


def _far(percent: int) -> Column:
    """Whether a document is not similar to its group's leader."""
    return (100 + percent) * F.size("apart") > (100 - percent) * (F.col("na") + F.col("nb"))


def _central_leaders(homes: DataFrame, percent: int) -> DataFrame:
    """New (a, b) for groups with members unlike their leader: led by the member nearest to what most of them hold."""
    unlike = homes.groupBy("b").agg(F.count("*").alias("members"), F.max(_far(percent)).alias("any_far")).where("any_far")
    each = homes.join(unlike, "b").select("b", "a", "members", F.explode("apart").alias("token"))
    most = each.groupBy("b", "token").agg(F.count("*").alias("holders"), F.first("members").alias("members")).where("2 * holders > members").select("b", "token", F.lit(-1).alias("step"))
    distance = each.join(most, ["b", "token"], "left").groupBy("b", "a").agg(F.sum(F.coalesce("step", F.lit(1))).alias("distance"))
    central = distance.where("distance < 0").groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("central"))
    alone = homes.select(F.col("b").alias("a")).distinct().join(homes.select("a"), "a", "left_anti").select("a", F.col("a").alias("b"))
    return homes.select("a", "b").union(alone).join(central, "b").where("a != central").select("a", "b", "central")


def _pairs_in_groups(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that may be similar, from how documents ``a`` differ from leaders ``b``.

    Leaves out pairs that are both similar to the leader, which connects them.
    All others share some of their rarest differences: one of the two among the
    first half of those that similar sets may have, the other among all of them.
    """
    far = compared.withColumn("far", _far(percent)).withColumn("n_apart", F.size("apart"))
    open_groups = far.groupBy("b").agg(F.max("far").alias("any_far")).where("any_far")
    each = far.join(open_groups, "b", "left_semi").select("b", "a", "na", "nb", "n_apart", "far", "home", F.explode("apart").alias("token"))
    shared = each.groupBy("b", "token").agg(F.count("*").alias("holders")).where("holders > 1")
    rare_first = Window.partitionBy("b", "a").orderBy(F.coalesce("holders", F.lit(1)), "token")
    placed = each.join(shared, ["b", "token"], "left").withColumn("place", F.row_number().over(rare_first) - 1).where("holders > 1")

    place, most = F.col("place"), (100 - percent) * F.col("na")
    early = (2 * (100 + percent) * place < (100 + percent) * F.col("n_apart") + (100 - percent) * (F.col("na") - F.col("nb"))) & (~F.col("far") | (2 * percent * place <= most))
    x, y = placed.where(early).alias("x"), placed.where(F.col("far") & (percent * place <= most)).alias("y")
    left, right = F.col("x.n_apart"), F.col("y.n_apart")
    in_common = F.least(left - F.col("x.place"), right - F.col("y.place"))
    fits = (F.col("x.b") == F.col("y.b")) & (F.col("x.token") == F.col("y.token")) & (F.col("x.a") != F.col("y.a"))
    fits &= (F.col("x.home") | F.col("y.home")) & (~F.col("x.far") | (left <= right))
    fits &= (100 + percent) * (left + right - 2 * in_common) <= (100 - percent) * (F.col("x.na") + F.col("y.na"))
    return x.join(y, fits).select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, most_common: int = 1 << 20) -> DataFrame:
    """Component of every document under links of at least ``percent`` Jaccard similarity.

    Sets are the distinct ``size``-word shingles with A-Z in lower case. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    reach, its own included), ``component`` (null without shingles) and ``row_key``. Texts
    without words have no shingles and link with nothing. Null ids are passed
    over when a component is named, unless it has no others. No link between
    different sets is left out.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common_tokens(docs, size, percent, most_common))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        for batch in sliced(batches):
            digests, sizes, prefixes, seen = [], [], [], set()
            for tokens in _sets(batch.column(1), size):
                digest = _digest(tokens) if len(tokens) else None
                digests.append(digest)
                sizes.append(len(tokens))
                prefixes.append(None if digest is None or digest in seen else _prefix(tokens, common.value, percent).tobytes())
                seen.add(digest)
            columns = [batch.column(0), batch.column(2), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), pa.array(prefixes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "digest", "n", "prefix"])

    folder = fresh_dir(spark, "shingle-prefixes")
    given = docs.select("doc_id", "text", row_key().alias("row_key"))
    given.mapInArrow(describe, f"doc_id {id_type}, row_key binary, digest long, n long, prefix binary").write.parquet(folder)
    described = spark.read.parquet(folder)
    distinct = described.where("prefix is not null").select("digest", "n", "prefix").dropDuplicates(["digest"])
    unpack = lambda column: [np.frombuffer(b"".join(column.to_pylist()), np.uint64)]
    repeats = spark.sparkContext.broadcast(repeat_filter(distinct.select("prefix"), unpack, 1 << 27))

    def post(batches):
        for batch in batches:
            for digest, n, prefix in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(prefix, np.uint64)
                place = suspected(repeats.value, tokens)
                tokens_shared = tokens[place]
                k, least = len(tokens_shared), -(-percent * n // 100)
                room = n - len(tokens) + k
                if k >= min(_shared(least), len(tokens)) and (100 + percent) * room >= percent * (n + least):
                    columns = [pa.array(tokens_shared.view(np.int64)), *(pa.array(np.full(k, x)) for x in (digest, n, room)), pa.array(100 * n - (100 + percent) * (place + 1))]
                    yield pa.RecordBatch.from_arrays(columns, ["token", "digest", "n", "room", "reach"])

    folder = fresh_dir(spark, "shared-tokens")
    distinct.mapInArrow(post, "token long, digest long, n long, room long, reach long").write.parquet(folder)
    posted = spark.read.parquet(folder)
    needed = 1 + F.floor(F.ceil(percent * F.col("n") / 100) / 16)
    enough = F.col("hits") >= needed
    # Sets of n and m tokens that are similar share the needed tokens among the first of each: those whose
    # reach (100 n less 100 + percent for every place up to the token's) makes up for percent of m.
    reaches = lambda reach, m: reach + (100 + percent) * needed >= percent * m

    # Each token proposes a leader among its documents of about one size: the one with the fewest tokens of its own, the likely original of its copies.
    n, own = F.col("n"), 1 - F.col("room") / F.col("n")
    posted = posted.withColumn("about", F.floor(F.log("n") / math.log(100 / min(percent, 99))))
    leaders = posted.groupBy("token", "about").agg(F.min_by(F.struct("digest", "n"), F.struct(own, -F.col("room"), "digest")).alias("leader"), F.count("*").alias("holders"))
    offered = posted.join(leaders.where("holders > 1"), ["token", "about"]).where((F.col("digest") != F.col("leader.digest")) & _similar_size(n, F.col("leader.n"), percent))
    offered = offered.groupBy("digest", "n", F.col("leader.digest").alias("b")).agg(F.count("*").alias("hits")).where(enough)
    chosen = offered.groupBy(F.col("digest").alias("a")).agg(F.max_by("b", F.struct("hits", "b")).alias("b"))
    homes = _compare(docs, chosen.withColumn("spread", F.lit(SPREAD)), size, percent)
    moves = _central_leaders(homes, percent).checkpoint()
    moved = _compare(docs, moves.select("a", F.col("central").alias("b"), F.lit(SPREAD).alias("spread")), size, percent)
    homes = homes.join(moves.select("b").distinct(), "b", "left_anti").select(homes.columns).union(moved).withColumn("home", F.lit(True))

    # The matrix: for every token the groups whose union holds it, with the sizes of their members.
    member = posted.join(homes.select(F.col("a").alias("digest"), F.col("b").alias("leader")), "digest", "left").withColumn("grp", F.coalesce("leader", "digest")).drop("leader")
    matrix = member.groupBy("token", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("room").alias("most"), F.max("reach").alias("furthest"))
    mixed = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1").select("token")
    matrix = matrix.join(mixed, "token").withColumnRenamed("grp", "other")
    low = F.greatest("low", F.ceil(percent * n / 100))
    fits = (F.col("grp") != F.col("other")) & (F.col("digest") != F.col("other")) & (100 * F.col("high") >= percent * n) & (100 * n >= percent * F.col("low"))
    fits &= _room(F.col("room"), n, low, percent) & _room(F.col("most"), n, low, percent) & reaches(F.col("reach"), low) & reaches(F.col("furthest"), n)
    opened = member.join(matrix, "token").where(fits).groupBy("digest", "n", "other").agg(F.count("*").alias("hits")).where(enough)

    # A visitor similar to a member differs from the leader little more than the member does; alone, a leader is the only member.
    led = homes.select(F.col("b").alias("other"), F.lit(2 + 100 * (SPREAD + 1) // percent).alias("spread")).distinct()
    visits = opened.join(led, "other", "left").select(F.col("digest").alias("a"), F.col("other").alias("b"), F.coalesce("spread", F.lit(1)).alias("spread"))
    compared = homes.union(_compare(docs, visits, size, percent).withColumn("home", F.lit(False)))
    found = _compare(docs, _pairs_in_groups(compared, percent).withColumn("spread", F.lit(1)), size, percent)
    links = compared.where(~_far(percent)).select("a", "b").union(found.select("a", "b"))

    ends = described.join(components(links).withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    names = ends.where("digest is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = ends.join(names, "component", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component", "row_key")


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest doc_id.

    Rows equal in doc_id and text are one document and stay once. Documents
    without words are in no group and stay.
    """

    def first_of_each(docs: DataFrame) -> DataFrame:
        found = similar_documents(docs, **options)
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
        kept = found.where("component is not null").groupBy("component").agg(first).select(F.col("first.row_key").alias("_kept"))
        kept = kept.union(found.where("component is null").select("row_key").distinct())
        once = docs.withColumn("_key", row_key()).withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key"))).where("_copy = 1")
        return once.join(kept, F.col("_key") == F.col("_kept"), "left_semi")

    return keeping_columns(docs, first_of_each)
