"""Find licences by their sentences: known sentences get identifiers, and ordered rules match the identifiers.

Sentences are compared after normalisation (lower case, single blanks, no
marks), so layout and punctuation don't matter. A rule names a licence and the
sentence identifiers that must follow each other in this order; others may
stand between them as long as they aren't licence sentences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.rows import quoted

_GIVEN = r"((this|the|all)( [a-z0-9]+){0,4} (is|are) )?(made )?(licensed|released|distributed|available) under (the terms of )?(the |an? )?"
_VERSION = r"(version |v ?)?"
_LATER = r"( or( at your option)?( any)? later( version)?)"
_FSF = r"( as published by the free software foundation)"

# Licences known by name, as (SPDX identifier, regular expression of the long name).
_NAMED = (
    ("Apache-2.0", rf"apache (software )?license {_VERSION}2(\.0)?( january 2004)?|apache 2\.0 license"),
    ("MIT", r"mit license( mit)?"),
    ("ISC", r"isc license( isc)?"),
    ("BSD-2-Clause", r"bsd 2 clause (simplified )?license|simplified bsd license"),
    ("BSD-3-Clause", r"bsd 3 clause (new or revised |new |revised )?license|(new|modified|revised) bsd license"),
    ("MPL-2.0", rf"mozilla public license {_VERSION}2\.0"),
    ("EPL-2.0", rf"eclipse public license {_VERSION}2\.0"),
    ("BSL-1.0", rf"boost software license {_VERSION}1\.0"),
    ("Zlib", r"zlib license"),
    ("Unlicense", r"unlicense"),
    ("CC0-1.0", r"(creative commons zero|(creative commons )?(cc0|cc zero))( 1\.0)?( universal)?( public domain dedication)?( license)?"),
)
_GNU = (
    ("GPL", r"(gnu general public license|gnu gpl)", ("2.0", "3.0")),
    ("LGPL", r"(gnu (lesser|library) general public license|gnu lgpl)", ("2.0", "2.1", "3.0")),
    ("AGPL", r"(gnu affero general public license|gnu agpl)", ("3.0",)),
)
_TERMS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(ative)?s"}
_CREATIVE_COMMONS = [f"by{terms} {version}" for terms in ("", " sa", " nd", " nc", " nc sa", " nc nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]


def _number(version: str) -> str:
    """Matches 3.0 and 3, but 2.1 only in full."""
    return re.escape(version).replace(r"\.0", r"(\.0)?")


def _creative_commons(name: str) -> str:
    *terms, version = name.split()
    long, number = " ".join(_TERMS[t] for t in terms), re.escape(version)
    return rf"(creative commons|cc) ({' '.join(terms)}|{long}) {number}( international| unported| generic)?( public)?( license)?( cc {' '.join(terms)} {number})?"


def _gnu_sentences(family: str, name: str, version: str) -> tuple:
    """A version alone, and the same with later ones; both name the licence themselves."""
    number, key = _number(version), f"{family.lower()}-{version}"
    dated = r"( (only|\d+ [a-z]+ \d{4}))?"
    return (
        (key, rf"({_GIVEN})?{name} {_VERSION}{number}{dated}|.*under the terms of the {name} {_VERSION}{number}{_FSF}"),
        (f"{key}-later", rf"({_GIVEN})?{name} {_VERSION}{number}{_LATER}|.*under the terms of the {name}{_FSF}? either version {number} of the license{_LATER}"),
    )


# Known licence sentences as (identifier, regular expression over normalised text).
SENTENCES = (
    *((name.lower(), rf"({_GIVEN})?({pattern})( the license)?") for name, pattern in _NAMED),
    ("apache-use", r"you may not use this file except in compliance with the license"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy .*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies .*"),
    ("isc-grant", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that .*"),
    ("0bsd-grant", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsl-grant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation .*"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely .*"),
    ("unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("epl-2.0-grant", r"this program and the accompanying materials are made available under the terms of the eclipse public license (version |v ?)?2\.0 .*"),
    ("cc0-grant", r"to the extent possible under law .* (waived|dedicated) all copyright and related (and|or) neighboring rights to .*"),
    *(sentence for family, name, versions in _GNU for version in versions for sentence in _gnu_sentences(family, name, version)),
    # A notice can end its sentence before the version; the version then belongs to the licence named just before.
    *((f"{family.lower()}-free", rf".*under the terms of the {name}{_FSF}?") for family, name, _ in _GNU),
    *((f"later-{version}", rf"either version {_number(version)} of the license{_LATER}") for version in ("2.0", "2.1", "3.0")),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted .*"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice .*"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice .*"),
    ("bsd-names", r"neither the name of .* may be used to endorse or promote products .*"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license v 2\.0"),
    ("reserved", r"all rights reserved"),
    *((f"cc {name}", rf"({_GIVEN})?{_creative_commons(name)}") for name in _CREATIVE_COMMONS),
)

# Licence and the sentence identifiers that make it, in order. Earlier rules take their sentences first.
RULES = (
    ("Apache-2.0", ("apache-2.0", "apache-use")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("EPL-2.0", ("epl-2.0-grant",)),
    ("CC0-1.0", ("cc0-grant",)),
    *((f"{family}-{v}-or-later", (f"{family.lower()}-free", f"later-{v}")) for family, _, versions in _GNU for v in versions),
    *((f"{family}-{v}-or-later", (f"{family.lower()}-{v}-later",)) for family, _, versions in _GNU for v in versions),
    *((f"{family}-{v}", (f"{family.lower()}-{v}",)) for family, _, versions in _GNU for v in versions),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    *((name, (name.lower(),)) for name, _ in _NAMED),
    *((f"CC-{name.upper().replace(' ', '-')}", (f"cc {name}",)) for name in _CREATIVE_COMMONS),
)

# Every known sentence holds one of these, so other text is passed over quickly.
_HINTS = r"licen[sc]e|permission|redistribut|copyright|endorse|rights[^a-z0-9]+reserved|(released|distributed|available)[^a-z0-9]+under|public[^a-z0-9]+domain|creative[^a-z0-9]+commons|neighboring|\bcc|\bgnu"


def _sentences(text: Column) -> Column:
    """Normalised sentences; a line that goes on in lower case or within a licence's name belongs to the sentence before it."""
    goes_on = r"[a-z(]|General Public|Public License|License,? (?:as|v|\d)|Version \d|(?:Software )?Foundation"
    unwrapped = F.regexp_replace(text, rf"(?<=[\w,)])[ \t\r]*\n[ \t/*#;]*(?={goes_on})", " ")
    found = F.filter(F.split(unwrapped, r"(?<=[.;:!?])(?<!\bv[.])\s+|\n"), lambda s: F.lower(s).rlike(_HINTS))
    plain = F.transform(found, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^a-z0-9.]+|[.](?![0-9])", " ")))
    return F.transform(plain, lambda s: F.regexp_replace(s, " +", " "))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add ``licence_sentences``, the identifiers in the text's order, and ``licences``, the names they make.

    SPDX tags name their licence directly. Names are sorted and distinct. Texts
    without licence sentences, empty and null ones get empty arrays.
    """
    identify = lambda s: F.coalesce(*(F.when(s.rlike(f"^({pattern})$"), F.lit(key)) for key, pattern in SENTENCES))
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.when(text.rlike(f"(?i){_HINTS}"), F.filter(F.transform(_sentences(text), identify), lambda k: k.isNotNull()))
    ids = F.coalesce(marked, F.array().cast("array<string>"))
    tags = F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:\s*([A-Za-z0-9.+-]+)"), F.lit(1))
    # Matched sentences leave the sequence, so a later, shorter rule doesn't count them again.
    state = F.struct(F.concat(F.lit("|"), F.array_join("_ids", "||"), F.lit("|")).alias("left"), F.col("_tags").alias("names"))
    rules = F.array(*(F.struct(F.lit(licence).alias("name"), F.lit(f"|{'||'.join(keys)}|").alias("keys")) for licence, keys in RULES))

    def apply(so_far: Column, rule: Column) -> Column:
        hit = F.contains(so_far["left"], rule["keys"])
        return F.struct(
            F.when(hit, F.replace(so_far["left"], rule["keys"], F.lit(" "))).otherwise(so_far["left"]).alias("left"),
            F.when(hit, F.array_append(so_far["names"], rule["name"])).otherwise(so_far["names"]).alias("names"),
        )

    old = [c for c in docs.columns if c.lower() not in ("licence_sentences", "licences")]
    found = docs.select(F.struct(*(quoted(c).alias(f"c{i}") for i, c in enumerate(old))).alias("_row"), ids.alias("_ids"), tags.alias("_tags"))
    names = F.when((F.size("_ids") > 0) | (F.size("_tags") > 0), F.aggregate(rules, state, apply, lambda s: F.array_sort(F.array_distinct(s["names"]))))
    return found.select(
        *(F.col("_row")[f"c{i}"].alias(c) for i, c in enumerate(old)),
        F.col("_ids").alias("licence_sentences"),
        F.coalesce(names, F.array().cast("array<string>")).alias("licences"),
    )
