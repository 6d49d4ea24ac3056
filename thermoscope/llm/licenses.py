"""License scan: ordered signature rules over whole texts.

Rules are regular expressions over a text's words.  A rule is tried only where
its keyword occurs, and only in documents that have any license vocabulary.
Where detections overlap, one that lies inside a detection of higher priority
(or a longer one of the same priority) is suppressed.
"""

from __future__ import annotations

import functools
import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.text import let, lower_ascii

#: Phrases whose every place is reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licenses: label, names as regular expressions over lower-case words, version (a regular expression, or none).
LICENSES = [
    ("mit", ["mit", "expat", "x11"], ""),
    ("apache-2", ["apache", "apache software", "asl"], "2(?: 0)?"),
    ("apache-1.1", ["apache", "apache software"], "1 1"),
    ("gpl-2", ["gnu general public", "gnu gpl", "gpl"], "2(?: 0)?"),
    ("gpl-3", ["gnu general public", "gnu gpl", "gpl"], "3(?: 0)?"),
    ("lgpl-2.1", ["gnu lesser general public", "gnu lgpl", "lgpl"], "2 1"),
    ("lgpl-3", ["gnu lesser general public", "gnu lgpl", "lgpl"], "3(?: 0)?"),
    ("agpl-3", ["gnu affero general public", "gnu agpl", "agpl"], "3(?: 0)?"),
    ("gfdl", ["gnu free documentation", "gfdl"], "(?:1 [123])?"),
    ("mpl-1.1", ["mozilla public", "mpl"], "1 1"),
    ("mpl-2", ["mozilla public", "mpl"], "2(?: 0)?"),
    ("epl-1", ["eclipse public", "epl"], "1(?: 0)?"),
    ("epl-2", ["eclipse public", "epl"], "2(?: 0)?"),
    ("bsd-2-clause", ["bsd 2 clause", "simplified bsd", "freebsd"], ""),
    ("bsd-3-clause", ["bsd 3 clause", "new bsd", "modified bsd", "revised bsd"], ""),
    ("bsd-4-clause", ["bsd 4 clause", "original bsd"], ""),
    ("isc", ["isc", "internet systems consortium"], ""),
    ("zlib", ["zlib", "zlib libpng"], ""),
    ("boost-1", ["boost software", "bsl"], "(?:1 0)?"),
    ("artistic-2", ["artistic", "perl artistic"], "2(?: 0)?"),
    ("cddl-1", ["common development and distribution", "cddl"], "(?:1 0)?"),
    ("eupl-1.2", ["european union public", "eupl"], "1 2"),
    ("unlicense", ["unlicense", "the unlicense"], ""),
    ("wtfpl", ["wtfpl", "do what the fuck you want to public"], ""),
    ("ofl-1.1", ["sil open font", "open font", "ofl"], "(?:1 1)?"),
    ("odbl", ["open database", "odbl"], "(?:1 0)?"),
    ("psf", ["python software foundation", "psf"], "(?:2(?: 0)?)?"),
    ("cc0", ["cc0", "cc zero", "creative commons zero"], "(?:1 0)?"),
    ("cc-by", ["cc by", "creative commons attribution"], "[1-4] [05]"),
    ("cc-by-sa", ["cc by sa", "creative commons attribution share ?alike"], "(?:[1-4] [05])?"),
    ("cc-by-nd", ["cc by nd", "creative commons attribution no ?deriv(?:ative)?s"], "(?:[1-4] [05])?"),
    ("cc-by-nc", ["cc by nc", "creative commons attribution non ?commercial"], "(?:[1-4] [05])?"),
    ("cc-by-nc-sa", ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"], "(?:[1-4] [05])?"),
    ("cc-by-nc-nd", ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"], "(?:[1-4] [05])?"),
]
#: Licenses often named without a version: label, names.
UNVERSIONED = [
    ("gpl", ["gnu general public", "gnu gpl", "gpl"]),
    ("lgpl", ["gnu lesser general public", "gnu library general public", "gnu lgpl", "lgpl"]),
    ("agpl", ["gnu affero general public", "gnu agpl", "agpl"]),
    ("apache", ["apache", "apache software"]),
    ("mpl", ["mozilla public", "mpl"]),
    ("epl", ["eclipse public", "epl"]),
    ("bsd", ["bsd", "bsd style"]),
    ("artistic", ["artistic", "perl artistic"]),
    ("eupl", ["european union public", "eupl"]),
    ("cc-by", ["cc by", "creative commons attribution"]),
]
#: Sentences of license texts and headers that tell the license without naming it: label, words, as regular expressions.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "permission is hereby granted free of charge"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd-3-clause", "neither the name of (?:[^ ]+ ){1,12}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public"),
    ("lgpl-2.1", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public"),
    ("lgpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public"),
    ("agpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("agpl", "if your software can interact with users remotely through a computer network"),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public"),
    ("cddl-1", "the contents of this file are subject to the terms of the common development and distribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("ofl-1.1", "the font software may be sold as part of a larger software package"),
    ("psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
]
#: Ways to name a license, by falling priority, with the confidence each one gives.
WORDINGS = [
    (1.0, "spdx licen[cs]e identifier {name}{version}(?: only| or later)?"),
    (0.95, "(?:licen[cs]ed|released|distributed|available|published|provided|covered|use) (?:only )?under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]es?)?{version}"),
    (0.9, "{name} licen[cs]e{version}"),
    (0.7, "under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]es?)?{version}"),
    (0.6, "(?:licen[cs]e|licen[cs]ing) (?:is )?(?:the )?{name}{version}"),
]
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches words, each led by a space; smaller ``rank`` wins."""

    keyword: str
    pattern: str
    rank: int
    label: str
    confidence: float


def _version(version: str) -> str:
    """Words after a name: ``version 2``, ``v 2``, ``v2`` or ``2``, or the number written onto the name, as in ``gplv3``."""
    optional = version.startswith("(?:")
    number = f"(?: version | v ?| |v|)(?:{version[3:-2] if optional else version})"
    return f"(?:{number})?" if optional else number if version else ""


def signature_rules() -> list[Rule]:
    """Rules for each name of each license in each wording, and for the sentences of license texts."""
    rules = []
    # A name without its version gives way to the same words with it.
    named = [(*known, 0) for known in LICENSES] + [(label, names, "", len(WORDINGS) + 1) for label, names in UNVERSIONED]
    for label, names, version, later in named:
        for name in names:
            # Names of the GNU licenses mean nothing else, so they also count alone.
            alone = [(0.5, "{name}{version}")] if name.startswith("gnu") or name.endswith("gpl") else []
            for rank, (confidence, wording) in enumerate(WORDINGS + alone):
                pattern = " " + wording.format(name=name, version=_version(version)) + "(?= )"
                rules.append(Rule(" " + name.split(" ?")[0].split("(")[0].strip(), pattern, rank + later, label, confidence))
    return rules + [Rule(" " + _opening(words), f" {words}(?= )", 0, label, 0.95) for label, words in SENTENCES]


def _opening(words: str) -> str:
    """The whole words with which a sentence's regular expression begins."""
    return re.split(r"[(\[?]", words)[0].rpartition(" ")[0]


def _vocabulary() -> list[str]:
    """Parts of single words; a text that any rule matches has one of them, however its words are separated."""
    return sorted({"licen", "spdx", "under", "gnu", "gpl"} | {max(_opening(words).split(" "), key=len) for _, words in SENTENCES})


def _detections(words: Column, rule: Column) -> Column:
    """Spans of ``rule`` in ``words``, a string with a space around each word; the start counts words from 0."""
    spaces = lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    start = F.lit(0).cast("int")
    span = lambda at, m: F.struct(at.alias("start"), (at + spaces(m)).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence"))
    none = F.filter(F.array(span(start, F.lit(""))), lambda x: F.lit(False))

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.split(words, rule["pattern"]).alias("gap"), found.alias("hit"))
        step = lambda acc, p: let(acc["at"] + spaces(p["gap"]), lambda at: F.struct((at + spaces(F.coalesce(p["hit"], F.lit("")))).alias("at"), F.when(p["hit"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span(at, p["hit"])))).alias("spans")))
        return F.aggregate(pairs, F.struct(start.alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])

    return let(found, lambda f: F.when(F.size(f) == 0, none).otherwise(placed(f)))


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` stand consecutively, as an array of (start, label)."""
    first, *rest = phrase.split(" ")
    at = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    follows = lambda i: [F.coalesce(F.get(words, i + n) == word, F.lit(False)) for n, word in enumerate(rest, 1)]
    at = F.filter(at, lambda i: functools.reduce(Column.__and__, follows(i)))
    return F.transform(at, lambda i: F.struct(i.cast("bigint").alias("start"), F.lit(label).alias("label")))


def _unsuppressed(spans: Column) -> Column:
    better = lambda a, b: (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & ((a["rank"] < b["rank"]) | ((a["rank"] == b["rank"]) & (a["end"] - a["start"] > b["end"] - b["start"])))
    return let(spans, lambda all: F.filter(all, lambda s: ~F.exists(all, lambda other: better(other, s))))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licenses its texts name; columns of the same names are replaced.

    ``n_words``; ``phrase_starts`` (array of long) and ``phrase_labels`` for the
    fixed phrases; ``detections``, the rules' spans in words that no better one
    contains; ``labels`` of both, sorted; ``score``, the confidence of the best
    detection, 0 without one.

    Words are runs of letters and digits, A-Z counting as a-z.  A null text has
    none.  Each row is scanned by itself, so ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = F.from_json(F.lit(json.dumps([asdict(r) for r in signature_rules()])), "array<struct<keyword:string,pattern:string,rank:int,label:string,confidence:double>>")
    lowered = F.lower(text)
    concerned = lowered.rlike("|".join(_vocabulary())) | lowered.rlike(r"(?<![a-z0-9])cc[^a-z0-9]+by(?![a-z0-9])")
    words = F.filter(F.split(lower_ascii(text), _SEPARATORS), lambda w: w != "")

    def scanned(words: Column) -> Column:
        joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        spans = let(joined, lambda j: F.flatten(F.transform(F.filter(rules, lambda r: F.contains(j, r["keyword"])), lambda r: _detections(j, r))))
        return F.struct(F.concat(*[_phrase_places(words, p, label) for p, label in PHRASES.items()]).alias("phrases"), _unsuppressed(spans).alias("detections"))

    found = docs.withColumn("_scan", F.when(concerned, let(words, scanned)))
    none = F.array()
    label = lambda c: F.coalesce(F.transform(F.col(c), lambda x: x["label"]), none.cast("array<string>"))
    sorted_labels = lambda c: F.array_sort(F.array_distinct(c))
    best = F.array_max(F.transform("_scan.detections", lambda d: d["confidence"]))
    return found.withColumns({
        "n_words": F.regexp_count(text, F.lit(_WORD)).cast("bigint"),
        "phrase_starts": F.coalesce(F.transform("_scan.phrases", lambda p: p["start"]), none.cast("array<bigint>")),
        "phrase_labels": sorted_labels(label("_scan.phrases")),
        "detections": F.col("_scan.detections"),
        "labels": sorted_labels(F.concat(label("_scan.phrases"), label("_scan.detections"))),
        "score": F.coalesce(best, F.when(F.size("_scan.phrases") > 0, 0.5), F.lit(0.0)),
    }).drop("_scan")
