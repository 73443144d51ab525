"""Quality rules on how well a public tokeniser's vocabulary fits a text.

Text in a language the vocabulary knows takes few tokens per character, hardly
any byte fallback, and tokens spread over many ids. Noise, broken encodings
and endless repetition don't. What is usual differs by language or script, so
each gets its own rejection bands from all of its documents.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbatch as tb
from pixelfold.llm.bpe import WordIds
from pixelfold.llm.rows import annotate, quoted

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
# How many usual deviations a measure may lie from its group's median.
WIDTHS = {"chars_per_token": 3.5, "fallback_share": 8.0, "token_entropy": 5.0}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_models: dict[int, tuple] = {}


def _model(definition: bytes) -> tuple:
    """(encoder, which ids are single bytes, words met so far), kept by the Python process."""
    import sentencepiece

    key = hash(definition)
    if key not in _models:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=definition)
        _models.clear()
        _models[key] = encoder, np.array([encoder.is_byte(i) for i in range(encoder.get_piece_size())]), WordIds(1 << 20)
    return _models[key]


@cache
def _scripts() -> tuple[np.ndarray, np.ndarray]:
    """Script names, and which of them the first two UTF-8 bytes of a letter mean (0: none)."""
    names, table = {None: 0, "LATIN": 1}, np.zeros(1 << 16, np.int64)
    for letter in filter(str.isalpha, map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x20001, 64)])):
        lead, second = letter.encode()[:2]
        if not table[lead << 8 | second]:
            table[lead << 8 | second] = names.setdefault(unicodedata.name(letter, "OTHER").split()[0], len(names))
    return np.array(list(names), object), table


def _main_script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The script of most letters of each text, None without letters."""
    names, table = _scripts()
    n, lead = len(offsets) - 1, np.flatnonzero(data >= 0xC2)
    lead = lead[lead + 1 < len(data)]
    text = np.searchsorted(offsets, lead, side="right") - 1
    code = table[data[lead].astype(np.int64) << 8 | data[lead + 1]]
    letters = np.bincount(text * len(names) + code, minlength=n * len(names)).reshape(n, -1)
    letters[:, 0] = 0
    letters[:, 1] += np.diff(np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets])
    return names[np.where(letters.any(axis=1), letters.argmax(axis=1), 0)]


def _repeated(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a run of ``window`` words that its text holds twice or more."""
    first, runs = tb.windows(hashes, offsets, window)
    text = np.searchsorted(offsets, first, side="right").astype(np.uint64)
    _, code, count = np.unique(tb.mix(runs + text * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = first[count[code] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + window, -1)
    return np.cumsum(cover[:-1]) > 0


def measure(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add word statistics, the three tokeniser measures and the main script to every row.

    ``model_path`` is a SentencePiece model with byte fallback; by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Words are
    tokenised one by one. Texts without words count 0 and measure null.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder, is_byte, known = _model(definition.value)
        parts = []
        for a, b, data, offsets in tb.chunks(texts):
            words = tb.Words(data, offsets)
            n, text, hashes = b - a, words.text_of(), words.hashes()
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            chars = np.bincount(text, letters[words.ends] - letters[words.starts], n)
            repeated = np.bincount(text, _repeated(hashes, words.offsets, 5), n)
            symbols = np.diff(np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[offsets])

            breaks = np.flatnonzero(data == 10)
            starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
            full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
            line_text = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)[full]
            lines = tb.byte_hashes(data, starts[full], ends[full])
            distinct = np.unique(np.stack([line_text.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
            copies = np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n)

            codes, unique = pd.factorize(hashes)
            if len(known.keys) > known.limit:
                known.clear()
            new = np.flatnonzero(~known.find(unique)[1])
            if len(new):
                sample = np.zeros(len(unique), np.int64)
                sample[codes] = np.arange(len(codes))
                raw = data.tobytes()
                found = encoder.encode([raw[words.starts[i] : words.ends[i]].decode("utf-8", "replace") for i in sample[new]], num_threads=1)
                known.add(unique[new], np.fromiter(map(len, found), np.int32, len(found)), np.fromiter((i for x in found for i in x), np.uint16))
            at = known.find(unique)[0][codes]
            size = known.length[at]
            ids = known.ids[tb.ragged(known.begin[at], size)]
            owner = np.repeat(text, size)
            tokens = np.bincount(owner, minlength=n)
            cell, count = np.unique(owner * len(is_byte) + ids, return_counts=True)
            spread = np.bincount(cell // len(is_byte), count * np.log2(count), n)
            with np.errstate(divide="ignore", invalid="ignore"):
                entropy = np.log2(tokens) - spread / tokens
                measures = [chars / tokens, np.bincount(owner, is_byte[ids], n) / tokens, entropy]
            parts.append([words.counts, chars, symbols, copies, repeated, *measures, _main_script(data, offsets)])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 9
        whole = [pa.array(c.astype(np.int64)) for c in columns[:5]]
        return whole + [pa.array(c, mask=columns[0] == 0) for c in columns[5:8]] + [pa.array(columns[8], pa.string())]

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return annotate(docs, f"{counts}, {', '.join(f'{m} double' for m in MEASURES)}, script string", compute)


def apply_rules(measured: DataFrame, group: str, weight: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows.

    The base rules reject texts under ten words and those with over a fifth of
    their words in repeated runs. Of the others, a text is kept if each measure
    lies within WIDTHS times the usual deviation from the usual value of its group
    (``group`` names a column with the language or script; null is a group of
    its own). The usual value is the median and the deviation half the distance
    between the quartiles, over all texts of the group that pass the base rules; a
    small floor stands in where they hardly differ. Short texts vary more: the
    band widens with 1 / sqrt(words).

    A group's quartiles are averaged with those of the text's script, which count
    as ``weight`` more texts; those of a script with the quartiles of all texts in
    the same way. Small groups thus lean on their script, without any limit
    at which the rule changes.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed)
    passed = rows.where(~F.col("base_failed")).select(quoted(group).alias("_group"), F.col("script").alias("_script"), *MEASURES)
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    sets = passed.groupingSets([["_group"], ["_script"], []], "_group", "_script")
    # One row per language or script, of which there are a few hundred, and one for all texts.
    bands = sets.agg(F.grouping_id().alias("_level"), F.count("*").alias("_rows"), *quartiles).collect()
    everything = [next((r[m] for r in bands if r["_level"] == 3), None) or [0.0] * 3 for m in MEASURES]
    named = lambda column: F.concat(F.lit("="), F.coalesce(column.cast("string"), F.lit("\0")))

    def table(level: int, name: str) -> Column:
        """From a group's name to its number of texts and their quartiles, measure by measure."""
        found = [r for r in bands if r["_level"] == level]
        keys = ["=" + ("\0" if r[name] is None else str(r[name])) for r in found]
        values = [[float(r["_rows"]), *(float(q) for m in MEASURES for q in r[m])] for r in found]
        return F.map_from_arrays(F.lit(keys or ["none"]), F.array(*(F.array(*map(F.lit, v)) for v in values or [[0.0] * (1 + 3 * len(MEASURES))])))

    own, script = F.element_at(table(1, "_group"), named(quoted(group))), F.element_at(table(2, "_script"), named(F.col("script")))
    rows = rows.withColumns({"_own": own, "_wider": script})
    floor = {"chars_per_token": 0.0125, "fallback_share": 0.005, "token_entropy": 0.025}
    slack = 1 + F.sqrt(30 / F.greatest("n_words", F.lit(1)))
    kept = ~F.col("base_failed")
    for i, m in enumerate(MEASURES):
        usual = []
        for k in range(3):
            at = 1 + 3 * i + k
            wider = (F.col("_wider")[0] * F.col("_wider")[at] + weight * everything[i][k]) / (F.col("_wider")[0] + weight)
            usual.append((F.col("_own")[0] * F.col("_own")[at] + weight * wider) / (F.col("_own")[0] + weight))
        low, middle, high = usual
        kept &= F.abs(F.col(m) - middle) <= slack * WIDTHS[m] * F.greatest((high - low) / 2, F.lit(floor[m]))
    return rows.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_own", "_wider")
