"""Periodic runs against a search of every period, on small made-up texts."""

import random
import re

import pytest

from pixelfold.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def every_run(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= shortest)


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts = [None, "", " \n ", "a", "a a", "a " * 11, "a " * 12, "a " * 700, "a b " * 6 + "a", "x " + "é　ß " * 9]
    for size in (20, 60, 200, 900):
        for _ in range(6):
            words = [rng.choice("ab" if size < 100 else "abcdefgh") for _ in range(size)]
            for _ in range(4):
                start, period = rng.randrange(size), rng.randint(1, size // 3)
                for i in range(start + period, min(size, start + period * rng.randint(2, 5) + rng.randint(0, 3))):
                    words[i] = words[i - period]
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return [*texts, texts[-1]]


@pytest.mark.parametrize("tile_words", [4, 32, 1 << 14])
def test_runs_equal_those_of_a_full_search(spark, tile_words):
    texts = made_up_texts()
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)] + [(None, None, None, None), (7, texts[7], "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.k` long").repartition(3)
    found = periodic_runs.collapse_runs(docs, shortest=12, tile_words=tile_words).collect()
    assert sorted(r["a.k"] for r in found if r.doc_id is not None) == sorted([*range(len(texts)), 7])
    for r in found:
        words = WORD.findall((texts[r.doc_id] if r.doc_id is not None else None) or "")
        runs = every_run(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert (r.text or "") == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
