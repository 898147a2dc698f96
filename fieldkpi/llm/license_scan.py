"""Licences in documents, recognised by known sentences in order and by mentions of a licence's name.

One pattern marks every known sentence, mention and title in a text, whatever marks,
line breaks and comment signs stand between the words. The marked pieces are looked up,
which gives the text a sequence of identifiers; other text between them counts as
unknown. A licence is found where a mention or a telling sentence names it, or where the
identifiers of its rule follow one another in the sequence: for short licences in one
piece, for long ones, whose rules name a few of their sections, with other text between.
Everything runs as Spark SQL expressions within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of licence texts and notices in lower-case words, with their identifier. "..." stands for one to
# twelve words of any kind.
MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction including without limitation "
             "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
             "permit persons to whom the software is furnished to do so")
FREE_PROGRAM = "is free software you can redistribute it and or modify it under the terms of the gnu"
PUBLISHED = "as published by the free software foundation"
NO_ENDORSEMENT = "be used to endorse or promote products derived from this software without specific prior written permission"
PLACED = "which contains a notice placed by the copyright holder"
APACHE_GRANT = ("subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive "
                "no charge royalty free irrevocable")
CC_4_KINDS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
              "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}
SENTENCES = {
    # Sections by which the long licences are known, even without their titles.
    "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document":
        "apache-2.0-terms",
    f"{APACHE_GRANT} copyright license": "apache-2.0-copyright",
    f"{APACHE_GRANT} except as stated in this section patent license": "apache-2.0-patents",
    f"this license agreement applies to any program or other work {PLACED} saying it may be distributed under the terms of this general public "
    "license": "gpl-1.0-scope",
    f"this license applies to any program or other work {PLACED} saying it may be distributed under the terms of this general public license":
        "gpl-2.0-scope",
    "you may copy and distribute verbatim copies of the program s source code as you receive it": "gpl-copies",
    f"this license agreement applies to any software library {PLACED} or other authorized party saying it may be distributed under the terms of "
    "this library general public license": "lgpl-2.0-scope",
    f"this license agreement applies to any software library or other program {PLACED} or other authorized party saying it may be distributed "
    "under the terms of this lesser general public license": "lgpl-2.1-scope",
    "you may copy and distribute verbatim copies of the library s complete source code as you receive it": "lgpl-copies",
    "this license refers to version 3 of the gnu general public license": "gpl-3.0-scope",
    "this license refers to version 3 of the gnu affero general public license": "agpl-3.0-scope",
    "you may convey verbatim copies of the program s source code as you receive it": "gpl-3.0-copies",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license":
        "lgpl-3.0-scope",
    "you may convey a covered work under sections 3 and 4 of this license without being bound by section 3 of the gnu gpl": "lgpl-3.0-exception",
    "each contributor hereby grants you a world wide royalty free non exclusive license": "mpl-2.0-grant",
    "all distribution of covered software in source code form including any modifications that you create or to which you contribute must be "
    "under the terms of this license": "mpl-2.0-source",
    "permission is hereby granted free of charge to any person obtaining a copy of the font software to use study copy merge embed modify "
    "redistribute and sell modified and unmodified copies of the font software": "ofl-1.1-grant",
    "the font software modified or unmodified in part or in whole must be distributed entirely under this license": "ofl-1.1-share",
    "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written "
    "agreement is hereby granted": "postgresql-grant",
    **{f"you accept and agree to be bound by the terms and conditions of this creative commons {words} 4 0 international public license":
       f"cc-{kind}-4.0-terms" for kind, words in CC_4_KINDS.items()},
    "subject to the terms and conditions of this public license the licensor hereby grants you a worldwide royalty free non sublicensable non "
    "exclusive irrevocable license": "cc-4.0-grant",
    f"{MIT_GRANT} subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit-notice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or "
    "substantial portions of the software": "mit-notice",
    **{f"{FREE_PROGRAM} {kind}general public license {PUBLISHED} {text}": f"{short}-{version}-notice"
       for kind, short, version in (("", "gpl", "1.0"), ("", "gpl", "2.0"), ("", "gpl", "3.0"), ("library ", "lgpl", "2.0"),
                                    ("lesser ", "lgpl", "2.1"), ("lesser ", "lgpl", "3.0"), ("affero ", "agpl", "3.0"))
       for number in [version.removesuffix(".0").replace(".", " ")]
       for text in (f"either version {number} of the license", f"version {number} of the license", f"version {number}",
                    f"either version {number}")},
    # Sections in which one GNU licence speaks of the other.
    "is covered by the gnu lesser general public license instead": "gpl-2.0-section",
    "is covered by the gnu library general public license instead": "gpl-2.0-section",
    "a work licensed under version 3 of the gnu affero general public license": "gpl-3.0-section",
    "a work licensed under version 3 of the gnu general public license": "agpl-3.0-section",
    MIT_GRANT: "mit-0-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted":
        "0bsd-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
    "and redistribute it freely subject to the following restrictions": "zlib-grant",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "bsl-1.0-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement this "
    "product includes software developed by": "bsd-advertising",
    f"neither the name of ... nor the names of its contributors may {NO_ENDORSEMENT}": "bsd-names",
    f"neither the name of ... nor the names of contributors may {NO_ENDORSEMENT}": "bsd-names",
    f"the name of ... may not {NO_ENDORSEMENT}": "bsd-names",
}
# Rules over the sequence of identifiers, for licences that take several sentences; list numbers and "and" do not count.
# Other text may stand where a rule has LATER.
LATER = "(?:.* )?"
RULES = {
    "Apache-2.0": f"apache-2.0-terms {LATER}apache-2.0-copyright {LATER}apache-2.0-patents ",
    "GPL-1.0": f"gpl-1.0-scope {LATER}gpl-copies ",
    "GPL-2.0": f"gpl-2.0-scope {LATER}gpl-copies ",
    "GPL-3.0": f"gpl-3.0-scope {LATER}gpl-3.0-copies ",
    "LGPL-2.0": f"lgpl-2.0-scope {LATER}lgpl-copies ",
    "LGPL-2.1": f"lgpl-2.1-scope {LATER}lgpl-copies ",
    "LGPL-3.0": f"lgpl-3.0-scope {LATER}lgpl-3.0-exception ",
    "AGPL-3.0": f"agpl-3.0-scope {LATER}gpl-3.0-copies ",
    "MPL-2.0": f"mpl-2.0-grant {LATER}mpl-2.0-source ",
    "OFL-1.1": f"ofl-1.1-grant {LATER}ofl-1.1-share ",
    **{f"CC-{kind.upper()}-4.0": f"cc-{kind}-4.0-terms {LATER}cc-4.0-grant " for kind in CC_4_KINDS},
    "MIT": "mit-grant mit-notice ",
    "BSD-4-Clause": "bsd-grant bsd-source (?:bsd-binary )?bsd-advertising ",
    "BSD-3-Clause": "bsd-grant bsd-source (?:bsd-binary )?bsd-names ",
    "BSD-2-Clause": "bsd-grant bsd-source (?:bsd-binary )?+(?!bsd-names |bsd-advertising )",
}
# Sentences that tell the licence by themselves.
TELLING = {"gpl-1.0-notice": "GPL-1.0", "gpl-2.0-notice": "GPL-2.0", "gpl-3.0-notice": "GPL-3.0", "lgpl-2.0-notice": "LGPL-2.0",
           "lgpl-2.1-notice": "LGPL-2.1", "lgpl-3.0-notice": "LGPL-3.0", "agpl-3.0-notice": "AGPL-3.0", "isc-grant": "ISC",
           "0bsd-grant": "0BSD", "mit-0-grant": "MIT-0", "unlicense-grant": "Unlicense", "zlib-grant": "Zlib", "bsl-1.0-grant": "BSL-1.0",
           "postgresql-grant": "PostgreSQL"}


def _gnu(kind: str, short: str, version: str = "") -> str:
    """The pattern of a GNU licence's names; without ``version``, of those that leave it open."""
    name = rf"(?:gnu )?(?:{kind}general public licen[sc]e(?: {short})?|{short})"
    number = rf"(?:licen[sc]e |version |v )*v?{version}\b"
    return rf"(?:{name} {number}|(?:gnu )?{short}v?{version}\b|version {version} (?:0 )?of the {name})" if version else rf"{name}\b"


def _versioned(names: str, version: str) -> str:
    return rf"(?:{names})(?: licen[sc]e| version| v)* ?v?{version}\b"


NC, SA, ND = "(?:nc|non ?commercial)", "(?:sa|share ?alike)", "(?:nd|no ?deriv(?:ative)?s?)"
CREATIVE_COMMONS = {"BY-NC-SA": f" {NC} {SA}", "BY-NC-ND": f" {NC} {ND}", "BY-NC": f" {NC}", "BY-SA": f" {SA}", "BY-ND": f" {ND}", "BY": ""}
# Licences by the pattern with which their names begin, in lower-case words; the first that fits counts. A name that
# leaves the version open gives the licence without one.
NAMES = {
    "MIT-0": "mit (?:0|no attribution)", "MIT": "(?:mit|expat|x11 licen[sc]e)\\b",
    **{f"Apache-{v}": _versioned("(?:apache|asl)(?: software| public)?", n) for v, n in (("2.0", "2"), ("1.1", "1 1"))},
    "Apache": "apache(?: software| public)? licen[sc]e",
    "AGPL-3.0": _gnu("affero ", "agpl", "3"), "AGPL": _gnu("affero ", "agpl"),
    "LGPL-2.1": _gnu("lesser ", "lgpl", "2 1"), "LGPL-2.0": _gnu("(?:library|lesser) ", "lgpl", "2"),
    "LGPL-3.0": _gnu("lesser ", "lgpl", "3"), "LGPL": _gnu("(?:library|lesser) ", "lgpl"),
    **{f"GPL-{n}.0": _gnu("", "gpl", n) for n in "123"}, "GPL": _gnu("", "gpl"),
    **{f"GFDL-1.{n}": _versioned("gnu free documentation|gfdl", f"1 {n}") for n in "123"}, "GFDL": "gnu free documentation|gfdl",
    "MPL-1.1": _versioned("mozilla public licen[sc]e(?: mpl)?|mpl", "1 1"), "MPL-2.0": _versioned("mozilla public licen[sc]e(?: mpl)?|mpl", "2"),
    "MPL": "mozilla public|mpl\\b", "EPL-1.0": _versioned("eclipse public|epl", "1"), "EPL-2.0": _versioned("eclipse public|epl", "2"),
    "CDDL-1.0": "cddl|common development", "EUPL-1.2": _versioned("european union public|eupl", "1 2"), "ISC": "isc\\b",
    "0BSD": "0bsd|zero clause bsd|bsd zero", "BSD-2-Clause": "(?:bsd (?:2|two)|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e)",
    "BSD-3-Clause": "(?:bsd (?:3|three)|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd (?:4|four)|(?:4|four) clause bsd|original bsd)", "BSD": "bsd\\b",
    "BSL-1.0": "boost software|bsl 1", "Zlib": "zlib", "Unlicense": "unlicense", "WTFPL": "wtfpl",
    "Artistic-1.0": _versioned("artistic", "1"), "Artistic-2.0": _versioned("artistic", "2"), "Artistic": "artistic licen[sc]e",
    "PSF-2.0": "psf|python software foundation", "PostgreSQL": "postgresql", "OFL-1.1": "(?:sil )?open font|ofl",
    "ODbL-1.0": "open database|odbl", "CC0-1.0": "(?:creative commons )?cc0|(?:creative commons|cc) zero",
    **{f"CC-{kind}{end}": rf"(?:creative commons|cc|creative commons cc)? ?(?:by|attribution){more}\b{number}"
       for kind, more in CREATIVE_COMMONS.items()
       for end, number in [*((f"-{v}", rf"(?: licen[sc]e| version)* v?{v.replace('.', ' ')}\b") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")), ("", "")]},
}
# The words that names consist of; a run of them is taken for a name and compared with the patterns.
NAME_WORD = ("(?:licen[sc]e|version|v?[0-9]|v|mit|expat|x11|no|attribution|apache2?|asl|software|public|gnu|general|lesser|library|affero|"
             "[al]?gpl(?:v?[123])?|free|documentation|gfdl|mozilla|mpl|eclipse|epl|cddl|common|development|european|union|eupl|isc|0?bsd|"
             "zero|two|three|four|clause|simplified|freebsd|new|modified|revised|original|style|boost|bsl|zlib|libpng|unlicense|wtfpl|artistic|"
             "psf|python|foundation|postgresql|sil|open|font|ofl|database|odbl|creative|commons|cc0?|by|nc|sa|nd|noncommercial|non|"
             "commercial|sharealike|share|alike|noderivatives|noderivs|derivatives|derivs|international|unported|generic|universal)")
# Alone on a line, these are no titles, as they stand for other things too.
NO_TITLE = r"(?:general public licen[sc]e|mit|expat|apache|isc|bsd|zlib|postgresql|attribution|by|psf|python software foundation|no|open database|common development)( \d)*$"
# What leads up to a name in a mention: a grant, a field such as "License: " or an SPDX line; further names follow "or" and "and".
MENTION = (r"(?:(?<!\b(?:not|never)\s{1,3}(?:\w{1,15}\s{1,3})?)(?:(?:licen[sc]ed|released|distributed|redistributed|published|available|provided|offered|shared|issued|covered|"
           r"governed|is|are|made|used|it)\s+(?:\w+\s+)?(?:under|by|with|subject\s+to)\s+|(?:subject\s+to|uses?|under)\s+(?=the\s+(?:terms|\w+\s+licen)))|"
           r"licen[sc]es?(?:-identifier)?[\"'*_\s]*(?:::?|=)[^\p{L}\p{N}]*(?:osi\s+approved\W+)?|^\W*licen[sc]e[^\p{L}\p{N}\n]*\n\W*|"
           r"\G(?:-or-later|-only|\+)?[^\p{L}\p{N}/.]*+(?:/|(?:or|and)(?:/or)?\W)\W*)"
           r"(?:(?:the|a|an|either|both|of|terms|and|conditions|permissive|open[\s-]source)\W+){0,8}?")
# Every text with a known sentence, mention or title has one of these, so other texts need no look-up.
HINT = r"(?i)licen[sc]|permission|redistribut|advertising|unencumbered|verbatim|\bcc|commons|gpl|gfdl|bsd|apache|mit\b|under|wtf|mpl|ofl|odbl"
WORD = r"[\p{L}\p{N}]"
# Between the words of a sentence, and between those of a name: there no sentence may end, but "v. 2" is one name.
GAP = r"[^\p{L}\p{N}]++"
NAME_GAP = r"(?:(?!(?<!\bv)[.!?;]\s)[^\p{L}\p{N}/]){1,80}+"
# A title may go on with its date.
DATE = r"(?:[\s,-]+(?:\d{1,2} )?[a-z]+ (?:\d{1,2}(?:st|nd|rd|th)?, )?\d{4})?"


def known_pieces() -> str:
    """The pattern of all known pieces: group 1 is a sentence (or its end, after "..."), 2 a name mentioned, 3 a title."""
    def longest_first(texts: list[str], gap: str) -> str:
        return "|".join(text.replace(" ", gap) for text in sorted(texts, key=len, reverse=True))

    heads: dict[str, list[str]] = {}
    for sentence in SENTENCES:
        head, _, rest = sentence.rpartition(" ... ")
        heads.setdefault(head, []).append(rest)
    fillers = "|".join(head.replace(" ", GAP) + rf"{GAP}(?:{WORD}++{GAP}){{1,12}}?" for head in heads if head)
    ends = longest_first([rest for found in heads.values() for rest in found], GAP)
    name = rf"(?:version {{1,3}}[0-9](?:\.[0-9])?\s+of\s+the\s+)?{NAME_WORD}(?!{WORD})(?:{NAME_GAP}{NAME_WORD}(?!{WORD})){{0,14}}+"
    return (rf"(?m)(?:(?<!{WORD})|\G)(?:(?:{fillers})?({ends})|{MENTION}({name})"
            rf"|^[^\p{{L}}\p{{N}}\n]*+(?:the )?({name}){DATE}[^\p{{L}}\p{{N}}\n]*+$)(?!{WORD})")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences, mentions and titles in a text, in order; other text counts as ``-``.

    Pieces without words, list numbers and an "and" or "or" between two sentences are passed over.
    """
    known = F.create_map(*[F.lit(x) for sentence, name in SENTENCES.items() for x in (sentence.rpartition(" ... ")[2], name)])

    def named(words: Column, kind: str) -> Column:
        return F.coalesce(*[F.when(words.rlike(f"^(?:{name})"), F.lit(f"{licence.lower()}-{kind}")) for licence, name in NAMES.items()])

    def in_words(piece: Column) -> Column:
        return F.struct(piece.alias("piece"), F.trim(F.regexp_replace(piece, r"[^\p{L}\p{N}]+", " ")).alias("words"))

    def identify(found: Column) -> Column:
        piece, words = found["piece"], found["words"]
        name = F.when(piece.startswith("\2\2"), F.when(~words.rlike(f"^{NO_TITLE}"), named(words, "title"))).when(
            piece.startswith("\2"), named(words, "reference")).otherwise(F.try_element_at(known, words))
        return F.when(~words.rlike(r"^(?:(?:\d{1,2}|[a-z]|[ivx]{1,4}|and|or)(?: |$))*$"),
                      F.when(piece.contains("\2"), F.coalesce(name, F.lit("-"))).otherwise("-"))

    marked = F.regexp_replace(F.lower(F.translate(text, "\1\2", "  ")), F.lit(known_pieces()), F.lit("\1$1\2$2\2$3\1"))
    return F.when(text.rlike(HINT), F.array_compact(F.transform(F.transform(F.split(marked, "\1", -1), in_words), identify))).otherwise(
        F.array().cast("array<string>"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licenses`` (distinct names) and ``license_sentences`` added.

    ``docs`` needs ``text``; columns of these names are replaced. ``licenses`` has those named by
    a single piece first, in the order of the text, then those found by rules. ``license_sentences``
    lists the identifiers of the known pieces found, repeats included. A null or empty text has neither.
    """
    telling = TELLING | {f"{licence.lower()}-{kind}": licence for licence in NAMES for kind in ("reference", "title")}
    named = F.create_map(*[F.lit(x) for pair in telling.items() for x in pair])

    def joined(ids: Column) -> Column:
        return F.struct(ids.alias("ids"), F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).alias("sequence"))

    def matched(text: Column) -> Column:
        ruled = [F.when(text["sequence"].rlike(f" {rule}"), F.lit(name)) for name, rule in RULES.items()]
        single = F.transform(text["ids"], lambda x: F.try_element_at(named, x))
        return F.struct(F.array_distinct(F.array_compact(F.concat(single, F.array(*ruled)))).alias("names"),
                        F.array_remove(text["ids"], "-").alias("license_sentences"))

    def precise(text: Column) -> Column:
        """Without names that leave the version open where the text gives one."""
        names = text["names"]
        return F.struct(F.filter(names, lambda x: ~F.exists(names, lambda y: (y != x) & (
            F.regexp_replace(y, r"-\d.*$", "") == x))).alias("licenses"), text["license_sentences"].alias("license_sentences"))

    # One-element arrays bind the identifiers to a name, and the generator keeps later filters above it:
    # written as plain columns, Spark would cut the text into sentences again for every rule.
    found = F.transform(F.transform(F.transform(F.array(sentence_ids(F.coalesce("text", F.lit("")))), joined), matched), precise)
    return docs.drop("licenses", "license_sentences").select("*", F.inline_outer(found))
