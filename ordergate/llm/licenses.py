"""Find licence notices in texts by an ordered list of signatures.

A text is read as words of small letters and digits, so punctuation, line breaks
and capitals don't matter.  Each signature is a pattern over whole words with a
keyword that all its matches hold; only texts with the keyword are searched for
the pattern.  Of the stretches found, one that lies within another is dropped, and
of two equal ones the signature that comes first in the list wins.

Fixed phrases are reported apart from the signatures, whatever overlaps them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import documents

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_L, _V = "licen[cs]e", "(?:version |v )?"

#: Licences: label, keyword, and how notices name them.
NAMES = [
    ("apache-2.0", "apache", f"apache (?:software )?{_L} {_V}2(?: 0)?|apache 2(?: 0)?(?: {_L})?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_L} {_V}1 1"),
    ("apache", "apache", f"apache (?:software )?{_L}"),
    ("mit-0", "mit no attribution", f"mit no attribution {_L}"),
    ("mit", " mit licen", f"mit {_L}"),
    ("mit", "expat licen", f"expat {_L}"),
    ("mit", "x11 licen", f"x11 {_L}"),
    ("bsd-4-clause", "bsd", f"(?:original|4 clause|four clause) bsd {_L}|bsd 4 clause(?: {_L})?"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified|3 clause|three clause) bsd {_L}|bsd 3 clause(?: {_L})?"),
    ("bsd-2-clause", "bsd", f"(?:simplified|freebsd|2 clause|two clause) bsd {_L}|bsd 2 clause(?: {_L})?"),
    ("0bsd", "bsd", f"(?:zero clause|0 clause) bsd(?: {_L})?|0bsd"),
    ("bsd", "bsd", f"bsd(?: style)? {_L}"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public {_L}(?: {_V}3(?: 0)?)?"),
    ("agpl-3.0", "agpl", "agpl(?:v3| v?3(?: 0)?)?"),
    ("lgpl-3.0", "lesser general public", f"(?:gnu )?lesser general public {_L} {_V}3(?: 0)?"),
    ("lgpl-2.1", "lesser general public", f"(?:gnu )?lesser general public {_L} {_V}2 1"),
    ("lgpl", "lesser general public", f"(?:gnu )?lesser general public {_L}"),
    ("lgpl-2.0", "library general public", f"(?:gnu )?library general public {_L}(?: {_V}2(?: 0)?)?"),
    ("lgpl-3.0", "lgpl", "lgpl(?:v3| v?3(?: 0)?)"),
    ("lgpl-2.1", "lgpl", "lgpl(?:v2 1| v?2 1)"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl-3.0", "general public", f"(?:gnu )?general public {_L} {_V}3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl-2.0", "general public", f"(?:gnu )?general public {_L} {_V}2(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?:v3| v?3(?: 0)?)"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?:v2| v?2(?: 0)?)"),
    ("gpl", "general public", f"gnu general public {_L}"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gfdl-1.3", "free documentation", f"(?:gnu )?free documentation {_L} {_V}1 3"),
    ("gfdl-1.2", "free documentation", f"(?:gnu )?free documentation {_L} {_V}1 2"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_L}"),
    ("mpl-2.0", "mozilla public", f"mozilla public {_L} {_V}2(?: 0)?"),
    ("mpl-1.1", "mozilla public", f"mozilla public {_L} {_V}1 1"),
    ("mpl", "mozilla public", f"mozilla public {_L}"),
    ("epl-2.0", "eclipse public", f"eclipse public {_L} {_V}2(?: 0)?"),
    ("epl-1.0", "eclipse public", f"eclipse public {_L} {_V}1(?: 0)?"),
    ("epl", "eclipse public", f"eclipse public {_L}"),
    ("eupl-1.2", "european union public", f"european union public {_L} {_V}1 2"),
    ("eupl", "european union public", f"european union public {_L}"),
    ("cddl-1.1", "common development", f"common development and distribution {_L} {_V}1 1"),
    ("cddl-1.0", "common development", f"common development and distribution {_L}(?: {_V}1 0)?"),
    ("cpl-1.0", "common public", f"common public {_L}(?: {_V}1 0)?"),
    ("ms-pl", "microsoft public", f"microsoft public {_L}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_L}"),
    ("artistic-2.0", "artistic licen", f"artistic {_L} {_V}2(?: 0)?"),
    ("artistic-1.0", "artistic licen", f"artistic {_L}(?: {_V}1(?: 0)?)?"),
    ("bsl-1.0", "boost software", f"boost software {_L}(?: {_V}1(?: 0)?)?"),
    ("busl-1.1", "business source", f"business source {_L}(?: {_V}1 1)?"),
    ("elastic-2.0", "elastic licen", f"elastic {_L}(?: {_V}2(?: 0)?)?"),
    ("sspl-1.0", "server side public", f"server side public {_L}(?: {_V}1)?"),
    ("isc", " isc licen", f"isc {_L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_L}"),
    ("python-2.0", "python software", f"python software foundation {_L}(?: {_V}2(?: 0)?)?"),
    ("python-2.0", "psf licen", f"psf {_L}"),
    ("php-3.01", "php licen", f"php {_L}(?: {_V}3 01)?"),
    ("ruby", "ruby licen", f"ruby {_L}"),
    ("vim", " vim licen", f"vim {_L}"),
    ("postgresql", "postgresql", f"postgresql {_L}"),
    ("openssl", "openssl", f"openssl {_L}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa(?: open source)? {_L}"),
    ("upl-1.0", "universal permissive", f"universal permissive {_L}(?: {_V}1(?: 0)?)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {_L}(?: {_V}1 1)?"),
    ("odbl-1.0", "open database", f"open database {_L}(?: {_V}1(?: 0)?)?"),
    ("odc-by-1.0", "open data commons", f"open data commons attribution {_L}(?: {_V}1(?: 0)?)?"),
    ("pddl-1.0", "public domain dedication", f"(?:open data commons )?public domain dedication and {_L}"),
    ("ogl-3.0", "open government", f"open government {_L} {_V}3(?: 0)?"),
    ("ogl", "open government", f"open government {_L}"),
    ("cdla-permissive", "community data", f"community data {_L} agreement permissive(?: {_V}\\d(?: 0)?)?"),
    ("openrail", "openrail", "(?:creativeml )?openrail(?: m)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", f"beerware(?: {_L})?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "creative commons attribution"),
    ("cc", "creative commons", f"creative commons(?: {_L})?"),
]
#: Versions of the Creative Commons licences; their notices name one after the terms.
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

#: Sentences that stand in a licence's own text, or that state terms without naming one.
SENTENCES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "compliance with the", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute it", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "redistribute it", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("wtfpl", "do what the", "do what the fuck you want to public license"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)\\d\\d(?: (?:19|20)\\d\\d)?"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "tous droits", "tous droits réservés"),
    ("reserved", "todos los derechos", "todos los derechos reservados"),
    ("reserved", "may be reproduced", "no part of this (?:book|publication|work|document) may be reproduced"),
    ("non-commercial", "for non", "for non ?commercial (?:use|purposes) only"),
    ("personal-use", "personal use only", "for (?:your )?personal use only"),
    ("proprietary", "proprietary", "proprietary and confidential"),
]

#: Every signature's and phrase's matches hold one of these, and few other texts do.
ROOTS = ("licen", "gpl", "cc by", "cc0", "apache", "bsd", "wtfpl", "openrail", "beerware", "creative commons", "public domain", "copyright", "reserv", "vorbehalten", "tous droits",
         "hereby granted", "redistribut", "altered source", "unencumbered", "may be reproduced", "for non", "personal use only", "proprietary")

#: How far each kind of signature is to be trusted, in the order in which they are tried.
TRUST = {"tag": 1.0, "sentence": 0.95, "grant": 0.9, "name": 0.6, "phrase": 0.5}
_GRANT = "(?:(?:licensed|released|distributed|published|available|offered|provided|issued) (?:to you )?under|subject to|covered by) (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?"

_HIT = "struct<start: int, before_end: int, rank: int, label: string, kind: string>"
#: Stretches whose furthest end is looked up together.
BLOCK = 64


def signatures() -> list[tuple[str, str, str, str]]:
    """kind, label, keyword and pattern of all signatures, the stronger ones first."""
    names = []
    for label, keyword, name in NAMES:
        if re.match("cc(-|$)", label):
            names += [(f"{label}-{v}", keyword, f"(?:{name})(?: {_L})? {_V}{v.replace('.', ' ')}(?: international| unported)?") for v in CC_VERSIONS]
        names.append((label, keyword, name))
    labels = dict.fromkeys(label for label, _, _ in names)
    tags = [("tag", x, "spdx", "spdx license identifier " + re.sub("[.-]", " ", x) + "(?: (?:only|or later))?") for x in labels]
    return [*tags, *(("sentence", *s) for s in SENTENCES), *(("grant", x, k, f"{_GRANT}(?:{n})") for x, k, n in names), *(("name", *n) for n in names)]


def plain_words(text: Column) -> Column:
    """The words of a text in small letters, with one space before, between and after them."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), small, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _none() -> Column:
    return F.lit([]).cast(f"array<{_HIT}>")


def _places(words: Column, rule: Column) -> Column:
    """Where a signature's pattern matches: the first word, and minus the last one so that longer matches sort first."""
    # "<" and ">" stand in no word, so they can mark the ends of matches.
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit("<$0>"))
    ends = lambda parts, sign, test: F.filter(F.transform(parts, lambda w, i: F.when(test(w), sign * (i - 1))), lambda i: i.isNotNull())
    pairs = lambda text: _once(F.split(text, " "), lambda parts: F.arrays_zip(
        ends(parts, 1, lambda w: w.startswith("<")).alias("start"), ends(parts, -1, lambda w: w.endswith(">")).alias("before_end")))
    return _once(marked, lambda text: F.when(F.contains(text, F.lit("<")), F.transform(
        pairs(text), lambda p: F.struct(p["start"], p["before_end"], rule["rank"], rule["label"], rule["kind"]).cast(_HIT))).otherwise(_none()))


def _hits(words: Column, rules: list[tuple[str, str, str, str]]) -> Column:
    """All matches of the signatures whose keyword the text has, in order of place."""
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    table = F.expr("array(" + ", ".join(
        f"named_struct('rank', {rank}, 'kind', {quoted(kind)}, 'label', {quoted(label)}, 'keyword', {quoted(keyword)}, 'pattern', {quoted(pattern)})"
        for rank, (kind, label, keyword, pattern) in enumerate(rules)) + ")")
    return F.array_sort(F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), lambda r: _places(words, r))))


def _outermost(hits: Column) -> Column:
    """``hits`` in order of place without those that lie within one before them."""
    def outer(ends: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(ends) / BLOCK).cast("int")), lambda b: F.array_max(F.slice(ends, b * BLOCK + 1, BLOCK)))

        def reaches(i: Column, tops: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            return F.greatest(F.array_max(F.slice(tops, 1, block)), F.array_max(F.slice(ends, block * BLOCK + 1, i % BLOCK)))

        return _once(blocks, lambda tops: F.filter(hits, lambda hit, i: F.coalesce(reaches(i, tops) < -hit["before_end"], F.lit(True))))

    return _once(F.transform(hits, lambda h: -h["before_end"]), outer)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, phrases and notices: what was found in each text, by place.

    Both are arrays of start, end (words, the end not included), label and kind.
    A null text has no words.  Columns of ``docs`` with these names are replaced.
    """
    rules = signatures()
    own = [("phrase", label, f" {phrase} ", phrase) for phrase, label in PHRASES.items()]
    shown = lambda hits: F.transform(hits, lambda h: F.struct(h["start"].alias("start"), (1 - h["before_end"]).alias("end"), h["label"].alias("label"), h["kind"].alias("kind")))
    spaces = lambda words: F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
    # Few texts have a root at all; the others never see the list of signatures.
    rooted = lambda words: F.exists(F.array(*map(F.lit, ROOTS)), lambda root: F.contains(words, root))
    some = lambda searched, hits: F.when(searched, hits).otherwise(_none())
    found = _once(plain_words(F.col("text")), lambda words: _once(rooted(words), lambda searched: F.struct(
        (spaces(words) - 1).cast("long").alias("n_words"),
        shown(some(searched, _hits(words, own))).alias("phrases"), shown(some(searched, _once(_hits(words, rules), _outermost))).alias("notices"))))
    return docs.withColumn("_found", found).withColumns({x: F.col(f"_found.{x}") for x in ("n_words", "phrases", "notices")}).drop("_found")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the licences that each document names, where the fixed phrases stand, and how sure the labels are."""
    found = scan(documents(spark, folder).select("doc_id", "text"))
    listed = lambda *hits: F.array_join(F.array_sort(F.array_distinct(F.transform(F.concat(*map(F.col, hits)), lambda h: h["label"]))), ",")
    starts = F.transform("phrases", lambda h: h["start"])
    trust = F.create_map(*(F.lit(x) for pair in TRUST.items() for x in pair))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed("phrases").alias("base_labels"), listed("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "notices"), lambda h: trust[h["kind"]])), F.lit(0.0)).alias("score"))
