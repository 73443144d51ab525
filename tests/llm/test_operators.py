"""Corpus operators against brute-force versions, on small made-up rows with nulls, repeats and odd texts."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from pixelfold.llm import bpe, components, decontaminate, fertility, licences, line_dedup, quality_model, shingle_join, span_dedup, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_lines string, row_key int"


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = " ".join(words(45)), []
    for i in range(60):
        lines = [" ".join(words(rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), "  All Rights\tReserved. " if i % 8 else "all rights\treserved.")
        if i % 5 == 0:
            lines.append(passage)
        texts.append("\n".join(lines))
    base = words(120)
    for i in range(12):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(120)] = "x%d" % i
        texts.append(" ".join(copy))
    texts += ["", None, " \n\t\n ", "one", "one", "it's <|endoftext|> 's　🙂", "a " * 3000, texts[3], texts[3].upper()]
    rows = [(i, t, "kept", None) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, "no id here", None, 1), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def unique():
    """Texts by id, repeated rows once."""
    return {r[0]: r[1] or "" for r in made_up_rows() if r[0] is not None}


def fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_shared_lines_go_from_every_document(docs, unique):
    blank = " \t\n\r\x0b\x0c"
    seen = collections.Counter(k for t in unique.values() for k in {fold(x.strip(blank)) for x in t.split("\n")} - {""})
    found = line_dedup.drop_repeated_lines(docs, min_docs=10, filter_bits=1 << 16)
    assert found.columns.count("n_lines") == 1 and "row_key" in found.columns
    for r in found.where("doc_id is not null").collect():
        lines = unique[r.doc_id].split("\n")
        kept = [x for x in lines if seen[fold(x.strip(blank))] < 10]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_first_occurrence_of_a_shared_line_can_stay(docs):
    kept = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True, filter_bits=1 << 16).collect()
    assert [r.doc_id for r in kept if "rights\treserved" in (r.text or "").lower()] == [0]


@pytest.mark.parametrize("bits", [1 << 10, 1 << 20])
def test_later_spans_go(docs, unique, bits):
    seen, expected = set(), {}
    for i in sorted(unique):
        words = WORD.findall(unique[i])
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(run)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    for r in span_dedup.drop_repeated_spans(docs, filter_bits=bits).where("doc_id is not null").collect():
        assert (r.text, r.n_words, r.n_removed) == expected[r.doc_id]


def test_similar_documents_equal_all_pairs(docs, unique):
    sets = {}
    for i, t in unique.items():
        w = WORD.findall(fold(t))
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = shingle_join.similar_documents(docs, size=4, percent=85).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = shingle_join.one_per_group(docs, size=4, percent=85)
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(i for i in sets if group[i] == i) and kept.columns == docs.columns


@pytest.mark.parametrize("small", [0, 1 << 20])
def test_components_of_a_long_chain(spark, small):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.components(links, small).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_ids_equal_the_tokenizer_and_decode_to_the_text(docs, unique):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs)
    for r in bpe.decode_ids(encoded).where("doc_id is not null").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == own.encode(unique[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(ids)
        assert r.decoded == unique[r.doc_id]
    checked = bpe.checked_round_trip(docs).where("doc_id = 0").first()
    assert checked.decoded_sha256 == hashlib.sha256(unique[0].encode()).hexdigest()


@pytest.mark.parametrize("block_tokens", [token_files.BLOCK_TOKENS, 1, 50])
def test_token_files_hold_all_documents_in_order(docs, spark, scratch, block_tokens):
    token_files.write_token_files(docs, f"{scratch}/ids", end_id=0, block_tokens=block_tokens)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert len(found) == docs.count()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens and r.ids[-4:] == bytes(4)
        start += r.n_tokens


def test_packed_ids_round_trip():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 50_000).astype(np.uint16)
    codebook, control, data = token_files.pack(ids)
    assert (token_files.unpack(codebook, control, data, len(ids)) == ids).all() and len(data) < 2 * len(ids)


def test_benchmark_items_are_found_in_any_dress(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("aeioustrn") for _ in range(6)) for _ in range(n))
    items = [(i, f"{words(20)}? {words(5)}.") for i in range(30)]
    docs = [(i, f"{words(90)} {items[i][1] if i % 2 else ''} {words(300)}") for i in range(20)]
    docs += [(20, items[4][1].upper().replace(" ", "!! ")), (21, items[5][1].split("?")[0]), (22, None), (23, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (99, None), (98, "?!")], "item_id int, text string")
    expected = {(i, i) for i in range(1, 20, 2)} | {(20, 4)}
    for rows in (10, 20_000):
        found = decontaminate.find_benchmark_items(docs, items, block_rows=rows)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontaminate.drop_contaminated(docs, items).count() == 24 - 11


def test_repeated_and_templated_benchmark_items_are_found(spark):
    repeated = "Which river runs past the old stone mill? The slow green one."
    other = [(i, f"{' '.join(f'w{i}x{k}' for k in range(12))}? y{i} z{i} v{i}.") for i in range(40)]
    # These differ in one word only, so nearly all their words occur in many items.
    templated = [(i, f"How many apples are left in the big basket number {i}? There are seven apples left.") for i in range(100, 140)]
    docs = spark.createDataFrame([(0, f"before it {repeated} after it"), (1, templated[3][1]), (2, "The old mill.")], "doc_id long, text string")
    for rows in ([(1, repeated), (2, repeated)], [*other, *((i, repeated) for i in range(50, 60))]):
        found = decontaminate.find_benchmark_items(docs, spark.createDataFrame(rows, "item_id int, text string"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, i) for i, text in rows if text == repeated}
    items = spark.createDataFrame(templated, "item_id int, text string")
    assert (1, 103) in {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [0, 2]


def test_licences_by_sentence_order(spark):
    texts = [
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
        "x = 1\nReleased under the MIT License.\nmore", "SPDX-License-Identifier: BSD-2-Clause", "All rights reserved.", "A licence to drive.", None, "",
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "licences int, text string")).collect()
    assert [r.licences for r in found] == [["Apache-2.0"], ["MIT"], ["BSD-2-Clause"], [], [], [], []]
    assert found[0].licence_sentences == ["apache-2.0", "apache-use"] and found[3].licence_sentences == ["reserved"]


LICENCE_SENTENCES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-use": "You may not use this file except in compliance with the License.",
    "mit": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    "gpl-2.0": "This program is distributed under the terms of the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice and this list.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice and this list.",
    "bsd-names": "Neither the name of the author may be used to endorse or promote products derived from it.",
    "reserved": "All  rights  reserved.",
    "cc by 4.0": "This text is available under CC BY 4.0.",
    "cc by sa 4.0": "This work is released under CC BY-SA 4.0.",
    "cc by nc 4.0": "Distributed under CC BY-NC 4.0.",
}


def test_every_licence_sentence_is_recognised(spark):
    rows = spark.createDataFrame(list(LICENCE_SENTENCES.items()), "name string, text string")
    assert {r.name: r.licence_sentences for r in licences.scan_licences(rows).collect()} == {name: [name] for name in LICENCE_SENTENCES}


def test_standard_notices_name_their_licence(spark):
    gnu = "This {} is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {}\nLicense as published by the Free Software Foundation{} either\nversion {} of the License, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions.\n"
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from it.\n"
    )
    notices = [
        (gnu.format("program", ":", "General Public", ",", "3"), "GPL-3.0-or-later"), (gnu.format("program", ";", "General Public", ";", "2"), "GPL-2.0-or-later"),
        (gnu.format("library", ";", "Lesser General Public", ";", "2.1"), "LGPL-2.1-or-later"), (gnu.format("library", ":", "Lesser General Public", ",", "3"), "LGPL-3.0-or-later"),
        (gnu.format("program", ":", "Affero General Public", ",", "3"), "AGPL-3.0-or-later"), ("GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007", "AGPL-3.0"),
        ("Licensed under the GNU Lesser General Public License v3.0.", "LGPL-3.0"), ("Apache License 2.0", "Apache-2.0"), ("Licensed under the Apache License 2.0.", "Apache-2.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "CC-BY-NC-SA-3.0"), ("CC0 1.0 Universal", "CC0-1.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file", "MPL-2.0"),
        (bsd + bsd, "BSD-3-Clause"), ("Either version 3 of the License, or any later version.", None), ("Zero license", None), ("The new bridge is available under the old terms.", None),
    ]
    found = licences.scan_licences(spark.createDataFrame(notices, "text string, name string")).collect()
    assert [(r.text, r.licences) for r in found] == [(text, [name] if name else []) for text, name in notices]


def test_tokeniser_rules_reject_what_is_unusual_for_the_group(spark):
    rng = random.Random(2)
    common = "the of and to in that is was for on with as by at from this have are not be".split()
    rows = [(i, " ".join(rng.choice(common) for _ in range(80)), "en") for i in range(80)]
    rows += [(100, " ".join("ᚠᚡᚢ" + chr(0x16A0 + i) for i in range(40)), "en"), (101, "a b c d e " * 9, "en"), (102, None, None), (103, "few words", "en")]
    measured = fertility.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in fertility.apply_rules(measured, "lang").collect()}
    assert all(found[i].kept for i in range(80))
    assert (found[100].base_failed, found[100].kept) == (False, False) and found[100].fallback_share > 0.5
    assert found[101].n_repeat_words == 45 and all(found[i].base_failed and not found[i].kept for i in (101, 102, 103))


def made_up_measures(spark, rows: list[tuple]):
    """Measured rows of (doc_id, lang, characters per token), alike in all else."""
    rows = [(i, lang, 400, 0, chars, 0.0, 6.5, "LATIN") for i, lang, chars in rows]
    return spark.createDataFrame(rows, "doc_id int, lang string, n_words long, n_repeat_words long, chars_per_token double, fallback_share double, token_entropy double, script string")


def test_rejection_bands_are_as_narrow_as_the_group(spark):
    alike = [(i, "en", 2.2 + 0.001 * (i % 100 - 50)) for i in range(200)]
    found = fertility.apply_rules(made_up_measures(spark, [*alike, (200, "en", 2.05)]), "lang").collect()
    assert [r.doc_id for r in found if not r.kept] == [200]


def test_small_groups_are_judged_by_their_script(spark):
    alike = [(i, "en", 2.2 + 0.001 * (i % 100 - 50)) for i in range(200)]
    rows = made_up_measures(spark, [*alike, (200, "nl", 2.2), (201, "nl", 1.5), (202, None, 2.2), (203, None, 1.5)])
    found = fertility.apply_rules(rows, "lang").collect()
    assert [r.doc_id for r in found if not r.kept] == [201, 203]
    texts = ["Größe über alles", "Привет, мир and", "สวัสดี", "漢字漢字", "12 + 3", "", None]
    measured = fertility.measure(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.script for r in measured] == ["LATIN", "CYRILLIC", "THAI", "CJK", None, None, None]


def test_models_tell_made_up_classes_apart(spark):
    rng = random.Random(4)
    plain = lambda n: [rng.choice(["river", "stone", "light", "field", "under", "green", "house"]) for _ in range(n)]
    rows = []
    for i in range(400):
        bad, noisy = i % 4 == 0, i % 3 == 0
        words = plain(40) + ["grumbol", "snarkle"] * bad  # invented words that stand for abuse
        rows.append((i, " ".join(w + "%%" * noisy for w in words), int(not noisy), int(bad)))
    rows = spark.createDataFrame(rows, "doc_id int, text string, label int, rude int")
    model = quality_model.train(rows.where("doc_id < 250"), metadata=("rude",))
    held = quality_model.score(rows.where("doc_id >= 250"), model, metadata=("rude",)).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.97
    chain = toxicity.train(rows.where("doc_id < 250").selectExpr("text", "rude as mild", "rude as toxic"), ("mild", "toxic"))
    held = toxicity.score(rows.where("doc_id >= 250"), chain).collect()
    assert np.mean([(r.toxic >= 0.5) == r.rude for r in held]) > 0.97
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, quality_model.train(odd.selectExpr("text", "1 as label"))).collect())


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id int, text string")
    for found in (
        line_dedup.drop_repeated_lines(none, filter_bits=1 << 12), span_dedup.drop_repeated_spans(none, filter_bits=1 << 12),
        shingle_join.similar_documents(none), decontaminate.find_benchmark_items(none, items), bpe.checked_round_trip(none),
        licences.scan_licences(none), fertility.apply_rules(fertility.measure(none), "lang"),
        quality_model.score(none, quality_model.train(none.selectExpr("text", "1 as label"))),
        toxicity.score(none, toxicity.train(none.selectExpr("text", "1 as toxic"), ("toxic",))),
    ):
        assert found.collect() == []


def test_columns_of_any_name_come_back_unchanged(spark):
    """Filters of documents and the pipeline's stages leave columns alone that are named like their own."""
    import corpus_pipeline

    names = ["row_key", "_key", "_copy", "score", "a.b", "n_lines", "k", "component"]
    texts = [" ".join(f"word{i * j % 97}" for j in range(1, 60)) for i in range(1, 6)]
    rows = [(i, t, *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    items = spark.createDataFrame([(1, "What is never asked here? Nothing.")], "item_id long, text string")
    empty = docs.limit(0)
    for done in (
        lambda d: shingle_join.one_per_group(d),
        lambda d: decontaminate.drop_contaminated(d, items),
        lambda d: corpus_pipeline.drop_shared_lines(spark, d, ""),
        lambda d: corpus_pipeline.keep_one_of_similar(spark, d, ""),
        lambda d: span_dedup.drop_repeated_spans(d).select(*(f"`{c}`" for c in d.columns)),
    ):
        found = done(docs)
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows
        assert done(empty).count() == 0
