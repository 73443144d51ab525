"""The jobs over a tables folder against plain versions on small made-up tables, and documents followed through the pipeline."""

import binascii
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pixelfold.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> dict[int, str | None]:
    """Invented texts with copies, near copies, common lines, passages and odd rows, by doc_id."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(500)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base, texts = " ".join(words(30)), words(90), [None, "", " \n ", "one word", "a b " * 40]
    for i in range(70):
        lines = [" ".join(words(rng.randint(5, 30))) for _ in range(4)] + ["All rights reserved"] * (i % 3 == 0) + [passage] * (i % 7 == 0)
        texts.append("\n".join(lines))
    texts += [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (10, 40, 89)] + [texts[20], texts[20]]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts, path = made_up_texts(), str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en" if i % 5 else None, f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, "Which city has the longest bridge of the north? The city of Harlow.")], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def results(query, spark, folder):
    found = {r.doc_id: r for r in query(spark, folder).collect()}
    assert found.keys() == made_up_texts().keys()
    return found


def test_shared_lines(spark, folder):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    texts = {i: (t or "").split("\n") for i, t in made_up_texts().items()}
    seen = collections.Counter(k for lines in texts.values() for k in {key(x) for x in lines} - {""})
    for i, r in results(queries.drop_repeated_lines, spark, folder).items():
        kept = [x for x in texts[i] if seen[key(x)] < 10]
        assert tuple(r) == (i, len(texts[i]), len(texts[i]) - len(kept), sha("\n".join(kept)))


def test_similar_documents(spark, folder):
    sets = {}
    for i, t in made_up_texts().items():
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    found = results(queries.link_similar_documents, spark, folder)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_word_statistics(spark, folder):
    for i, r in results(queries.check_tokeniser_fit, spark, folder).items():
        text = made_up_texts()[i] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        repeated = len({k + d for at in windows.values() if len(at) > 1 for k in at for d in range(5)})
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (r.base_failed and r.kept)


def test_repeated_passages(spark, folder):
    seen = set()
    found = results(queries.drop_repeated_spans, spark, folder)
    for i, text in sorted(made_up_texts().items()):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone[k : k + 20] |= window in seen
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert tuple(found[i]) == (i, len(words), gone.sum(), sha(kept))


def test_token_ids(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, stored, start = results(queries.encode_and_decode_documents, spark, folder), results(queries.write_and_read_token_files, spark, folder), 0
    for i, text in sorted(made_up_texts().items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        raw = np.array(ids, "<u4").tobytes()
        assert tuple(encoded[i]) == (i, len(ids), hashlib.sha256(raw).hexdigest(), sha(tokenizer.decode(ids, skip_special_tokens=False)))
        assert tuple(stored[i]) == (i, start, len(ids) + 1, binascii.crc32(raw + bytes(4)))
        start += len(ids) + 1


def test_documents_through_the_pipeline(spark, folder, tmp_path):
    """Good documents stay; a copy, a near copy and a document with a benchmark item go; the common line is cut."""
    texts = made_up_texts()
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    leak = spark.createDataFrame([(500, "before it. " + "Which city has the longest bridge of the north? The city of Harlow. and after", "en", "s0", 90)], rows.schema)
    rows.union(leak).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    copies = {i for i in texts if texts[i] and any(texts[j] == texts[i] for j in range(i))}
    near = {i for i, t in texts.items() if t and " new " in f" {t} "}
    assert found.keys() == texts.keys() - copies - (near - {min(near)})
    seen = collections.Counter(x for t in texts.values() for x in set((t or "").split("\n")))
    plain = "\n".join(x for x in texts[5].split("\n") if seen[x] < 10)
    assert found[5].decoded_sha256 == sha(plain) != sha(texts[5])
