"""Alignment of two vocabularies against the tokenisers' own output, on small made-up texts."""

import collections
import os

import pytest

from pixelfold.llm import bpe, token_alignment

TEXTS = [
    None, "", " ", "a", "The quick brown fox, isn't it?", "  two  blanks\n\nand lines\t", "naïve café 漢字かな交じり文 🙂🙂", "<|endoftext|> </s> <s>",
    "holds ▁ the mark", "word " * 300, "漢字" * 200, "x" * 500 + " y " + "z1!" * 90, "the quick the quick", "it's  'll   ﻿ end", "\U0001fae8 new sign",
]


def expected(text: str | None, first, second) -> tuple[int, int, str, dict]:
    """Counts, groups in writing and links, token by token."""
    if not text:
        return 0, 0, "", {}
    byte_of = {chr(c): b for b, c in enumerate(bpe._alphabet().tolist())}
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    spelled_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a.ids]
    pieces = [second.id_to_piece(i) for i in b]
    spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
        return 0, 0, "", {}
    spans = []
    for ids, spelled in ((a.ids, spelled_a), (b, spelled_b)):
        at, own = 0, []
        for i, s in zip(ids, spelled):
            own.append((at, at + len(s), i))
            at += len(s)
        spans.append(own)
    cuts = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
    written = ";".join("|".join(",".join(str(i) for s, e, i in side if begin < e <= end) for side in spans) for begin, end in zip([0, *cuts], cuts))
    links = collections.Counter((i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e)
    return len(a.ids), len(b), written, dict(links)


@pytest.fixture(scope="module")
def vocabularies():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@pytest.mark.parametrize(("part_chars", "max_pairs"), [(1 << 16, 1 << 20), (7, 5), (40, 0)])
def test_groups_and_links(spark, vocabularies, part_chars, max_pairs):
    texts = [*TEXTS, TEXTS[4]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, TEXTS[4], "x", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n.a` string, n_best int").repartition(3)
    found = token_alignment.rate_links(token_alignment.align_tokens(docs, part_chars=part_chars), max_pairs).collect()
    assert len(found) == len(rows)
    wanted = [expected(t, *vocabularies) for _, t, *_ in rows]
    counts = collections.Counter(pair for *_, links in wanted for pair in links)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    for r in found:
        n_a, n_b, written, links = wanted[-1 if r.doc_id is None else r.doc_id]
        n_best = sum(n for (a, b), n in links.items() if counts[a, b] == most[a])
        total = sum(n * counts[pair] for pair, n in links.items())
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, written), r.doc_id
        assert (r.n_groups, r.n_links, r.n_best, r.count_sum) == (written.count(";") + bool(written), sum(links.values()), n_best, total), r.doc_id


def test_fragments_compose_in_any_order(vocabularies):
    """(f g) h equals f (g h), and both equal the whole."""
    import numpy as np

    length = np.array([1, 2, 3, 5])
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(3, 12)).astype(np.uint16) for _ in range(2))
        cuts = [np.sort(rng.integers(0, len(x) + 1, 2)) for x in (a, b)]
        starts = [[0, *np.cumsum(length[x])[c - 1] * (c > 0)] for x, c in zip((a, b), cuts)]
        parts = [token_alignment.Fragment.of(int(starts[0][i]), x, int(starts[1][i]), y, (length, length)) for i, (x, y) in enumerate(zip(np.split(a, cuts[0]), np.split(b, cuts[1])))]
        f, g, h = parts
        left, right = f.compose(g, (length, length)).compose(h, (length, length)), f.compose(g.compose(h, (length, length)), (length, length))
        whole = token_alignment.Fragment.of(0, a, 0, b, (length, length))
        as_text = lambda x: [v.tolist() if isinstance(v, np.ndarray) else v for v in vars(x).values()]
        assert as_text(left) == as_text(right) == as_text(whole)


def test_no_rows(spark):
    assert token_alignment.rate_links(token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
