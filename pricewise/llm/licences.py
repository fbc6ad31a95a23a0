"""Recognise licences from the sentences that grant them.

A text is reduced to its words, so that line ends and punctuation don't part a sentence.
Known sentences are looked up in it, and the sequence of their identifiers is matched
against rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import ascii_lower

# What stands before the name of a licence that is granted; \G lets a second name follow the first ("MIT or Apache").
_UNDER = (
    r"(?:(?:(?:released|licen[sc]ed|distributed|available|provided) |licen[sc]es this file )(?:to you )?(?:under|with) "
    r"(?:the terms of )?(?:either )?(?:of )?|\G (?:and|or) )(?:the |an? )?"
)
_GPL = r"gnu general public licen[sc]e "
_LGPL = r"gnu lesser general public licen[sc]e "
_AGPL = r"gnu affero general public licen[sc]e "
_CC = _UNDER + r"(?:cc|creative commons) (?:by|attribution)"
_NC, _SA, _ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv(?:ative)?s?(?: works)?)"


def _gpl_notice(version: str, name: str = _GPL) -> str:
    return (
        rf"under the terms of the {name}(?:version {version} as published by the free software foundation"
        rf"|as published by the free software foundation (?:either )?version {version})"
    )


# Identifier -> pattern in a text of lower-case words divided by one space; of two that fit, the first counts.
SENTENCES = {
    "mit_name": _UNDER + r"(?:mit|expat) licen[sc]e",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice (?:\S+ ){0,9}?shall be included in all copies",
    "apache_name": _UNDER + r"apache licen[sc]e (?:version |v ?)?2 0",
    "apache_comply": r"you may not use this (?:file|work) except in compliance with the licen[sc]e",
    "apache_as_is": r"unless required by applicable law or agreed to in writing",
    "gpl_version_3": _gpl_notice("3"),
    "gpl_version_2": _gpl_notice("2"),
    "gpl3_name": _UNDER + _GPL + r"(?:version |v ?)3",
    "gpl2_name": _UNDER + _GPL + r"(?:version |v ?)2",
    "gpl_redistribute": rf"under the terms of the {_GPL}as published by the free software foundation",
    "lgpl3": rf"{_gpl_notice('3', _LGPL)}|{_UNDER}{_LGPL}(?:version |v ?)3|{_LGPL}version 3 29 june 2007",
    "lgpl2_1": rf"{_gpl_notice('2 1', _LGPL)}|{_UNDER}{_LGPL}(?:version |v ?)2 1|{_LGPL}version 2 1 february 1999",
    "agpl3": rf"{_gpl_notice('3', _AGPL)}|{_UNDER}{_AGPL}(?:version |v ?)3|{_AGPL}version 3 19 november 2007",
    "isc_grant": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
        r"granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc_name": _UNDER + r"isc licen[sc]e",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "unlicense_name": _UNDER + r"unlicen[sc]e",
    "cc0_waiver": r"waived all copyright and related or neighbou?ring rights to",
    "cc0_name": _UNDER + r"(?:cc0|creative commons (?:cc0|zero))|creative commons legal code cc0 1 0 universal",
    "epl2": r"under the terms of the eclipse public licen[sc]e (?:version |v ?)?2 0|eclipse public licen[sc]e v 2 0 the accompanying",
    "epl1": r"under the terms of the eclipse public licen[sc]e (?:version |v ?)?1 0|eclipse public licen[sc]e v 1 0 the accompanying",
    "boost_grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_name": r"(?:distributed|licen[sc]ed|released) under the boost software licen[sc]e version 1 0",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "bsd_redistribute": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_endorse": r"neither the names? of (?:\S+ ){1,40}?may be used to endorse or promote products",
    "as_is": r"software is provided (?:by (?:\S+ ){1,40}?)?as is",
    "cc_by_nc_sa": _CC + _NC + _SA,
    "cc_by_nc_nd": _CC + _NC + _ND,
    "cc_by_nc": _CC + _NC,
    "cc_by_sa": _CC + _SA,
    "cc_by_nd": _CC + _ND,
    "cc_by": _CC,
    "mpl_name": r"subject to the terms of the mozilla public licen[sc]e v(?:ersion)? ?2 0",
}
# A line or sentence that only names the licence, as above its text.
_MIT_TITLE = (
    r"(?m)(?:^|[.!?;]\s)[^\p{L}\p{N}\n]*(?:(?:under|with) )?(?:the |an )?(?:mit|expat) licen[sc]e(?: \(mit\))?"
    r"[^\p{L}\p{N}\n]*(?:$|[.!?;]\s)"
)


@dataclass(frozen=True)
class LicenceRule:
    """``licence`` holds where ``sentences`` occur in this order, others in between."""

    licence: str
    sentences: tuple[str, ...]


# In order of preference: a rule whose licence an earlier rule has found adds nothing.
RULES = (
    LicenceRule("MIT", ("mit_grant", "mit_condition")),
    LicenceRule("MIT", ("mit_name",)),
    LicenceRule("Apache-2.0", ("apache_name",)),
    LicenceRule("Apache-2.0", ("apache_comply", "apache_as_is")),
    LicenceRule("GPL-3.0", ("gpl3_name",)),
    LicenceRule("GPL-3.0", ("gpl_version_3",)),
    LicenceRule("GPL-2.0", ("gpl2_name",)),
    LicenceRule("GPL-2.0", ("gpl_version_2",)),
    LicenceRule("LGPL-3.0", ("lgpl3",)),
    LicenceRule("LGPL-2.1", ("lgpl2_1",)),
    LicenceRule("AGPL-3.0", ("agpl3",)),
    LicenceRule("ISC", ("isc_grant",)),
    LicenceRule("ISC", ("isc_name",)),
    LicenceRule("Unlicense", ("unlicense_release",)),
    LicenceRule("Unlicense", ("unlicense_name",)),
    LicenceRule("CC0-1.0", ("cc0_waiver",)),
    LicenceRule("CC0-1.0", ("cc0_name",)),
    LicenceRule("EPL-2.0", ("epl2",)),
    LicenceRule("EPL-1.0", ("epl1",)),
    LicenceRule("BSL-1.0", ("boost_grant",)),
    LicenceRule("BSL-1.0", ("boost_name",)),
    LicenceRule("Zlib", ("zlib_grant",)),
    LicenceRule("BSD-3-Clause", ("bsd_redistribute", "bsd_endorse", "as_is")),
    LicenceRule("BSD-2-Clause", ("bsd_redistribute", "as_is")),
    LicenceRule("CC-BY-NC-SA", ("cc_by_nc_sa",)),
    LicenceRule("CC-BY-NC-ND", ("cc_by_nc_nd",)),
    LicenceRule("CC-BY-SA", ("cc_by_sa",)),
    LicenceRule("CC-BY-NC", ("cc_by_nc",)),
    LicenceRule("CC-BY-ND", ("cc_by_nd",)),
    LicenceRule("CC-BY", ("cc_by",)),
    LicenceRule("MPL-2.0", ("mpl_name",)),
)
# Every known sentence holds one of these; texts without any are not searched.
_HINT = r"licen[sc]|permission|redistribut|applicable|endorse|software|creative|copyright|cc0|cc[^\p{L}\p{N}]+by"


def _identifier(sentence: Column) -> Column:
    """Identifier of a sentence that one of the patterns has found."""
    known = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES.items()):
        known = F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(known)
    return known


def _identifiers(text: Column) -> Column:
    """Known sentences of the lower-case ``text`` in order; a title comes first."""
    words = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    any_known = "|".join(SENTENCES.values())
    found = F.transform(F.regexp_extract_all(words, F.lit(rf"(?:\b|\G)(?:{any_known})\b"), F.lit(0)), _identifier)
    title = F.when(text.rlike(_MIT_TITLE), F.array(F.lit("mit_name"))).otherwise(F.array().cast("array<string>"))
    return F.when(text.rlike(_HINT), F.concat(title, found)).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame, rules: tuple[LicenceRule, ...] = RULES) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` (arrays of strings) to every document.

    Sentences are found wrapped or on one line, and several in one sentence of the text.
    BSD-2-Clause is left out where BSD-3-Clause holds. A NULL or empty text has neither;
    columns of these names are replaced.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    found = docs.withColumn("licence_sentences", _identifiers(text))
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", " "), F.lit(" "))
    licences = [
        F.when(sequence.rlike(" " + " (?:.* )?".join(rule.sentences) + " "), F.lit(rule.licence)) for rule in rules
    ]
    names = F.array_distinct(F.array_compact(F.array(*licences)))
    return found.withColumn(
        "licences",
        F.when(F.array_contains(names, "BSD-3-Clause"), F.array_remove(names, "BSD-2-Clause")).otherwise(names),
    ).withColumn("licence_sentences", F.array_distinct("licence_sentences"))
