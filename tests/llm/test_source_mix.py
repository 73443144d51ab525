"""Mixing by weight: targets against plain arithmetic, and the words taken from each source."""

import collections
import random

from pixelfold.llm import source_mix


def expected_targets(sizes: dict, weights: dict, total: float, limit: int) -> dict:
    """Share by weight, stop at the limits, share the rest again."""
    target, open_ = {}, set(sizes)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > limit * sizes[s]}
        if not above:
            return target | share
        target |= {s: limit * sizes[s] for s in above}
        open_ -= above
    return target


def made_up_rows() -> list[tuple]:
    """Invented texts of very different length from a few sources, with odd rows."""
    rng, rows = random.Random(2), []
    for source, n in (("a", 300), ("b", 40), ("é", 90), (None, 60), ("small", 3)):
        rows += [(len(rows) + i, "w " * int(rng.paretovariate(1.1) * 4), source, 5) for i in range(n)]
    return [*rows, (1000, None, "a", 5), (1001, "", "a", 5), (1002, " \n", "empty", 5), (3, rows[3][1], "a", 5), (None, "no id", "b", 5)]


def test_each_source_gets_its_words(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(4)
    weights = {"a": 1, "b": 3, "é": 2, None: 1, "small": 2, "empty": 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = source_mix.mix_sources(docs, table, percent=120, limit=2, seed=7).collect()
    again = source_mix.mix_sources(docs.repartition(2), table, percent=120, limit=2, seed=7).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "text", "source", "size", "source_size", "target", "copies"}
    sizes, taken = collections.Counter({s: 0 for s in weights}), collections.Counter()
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    target = expected_targets(sizes, weights, 1.2 * sum(sizes.values()), 2)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6
    for s in ("a", "b", "é", None):
        # Within a document of mean size, or 2 % where short documents have no room to make up for the long ones.
        assert abs(taken[s] - target[s]) <= max(sizes[s] / sum(r.source == s for r in found), 0.02 * target[s]), s


def test_chances_are_kept(spark):
    """Over many seeds a document is taken as often as its source's target asks for."""
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "a") for i in range(40)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    runs = [source_mix.mix_sources(docs, weights, percent=40, seed=10 * s).select("doc_id", "copies").collect() for s in range(12)]
    mean = sum(r.copies for run in runs for r in run) / len(runs) / 40
    assert 0.3 < mean < 0.5


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs, spark.createDataFrame([], "source string, weight int")).count() == 0
