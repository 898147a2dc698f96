"""Official licence texts, wrapped and on one line, as files and as comments."""

import re

from fieldkpi.llm.license_scan import HINT, SENTENCES, find_licenses

MIT = """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".\n'
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def licenses_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["licenses"] for r in find_licenses(docs).orderBy("doc_id").collect()]


def test_official_texts_are_found_wrapped_on_one_line_and_in_comments(spark):
    official = {"MIT": MIT.partition("\n")[2], "BSD-2-Clause": BSD_2 + DISCLAIMER, "BSD-3-Clause": BSD_3 + DISCLAIMER, "GPL-3.0": GPL_3}
    layouts = [lambda t: t, lambda t: " ".join(t.split()), lambda t: re.sub("(?m)^", " * ", t), lambda t: t.replace("\n", "\r\n"),
               lambda t: re.sub(r"(?m)^(\d)\.", r"(\1)", t)]
    texts = [(name, layout(text)) for name, text in official.items() for layout in layouts]
    assert licenses_of(spark, [text for _, text in texts]) == [[name] for name, _ in texts]
    # A made-up clause between the official ones makes another licence of it.
    assert licenses_of(spark, [BSD_2.replace("1. ", "1. Pay a fee.\n2. "), MIT]) == [[], ["MIT"]]


# Sections of official texts in their order, without the titles; "[...]" stands for the sections between them.
SECTIONS = {
    "Apache-2.0": """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1
        through 9 of this document. [...] 2. Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor
        hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce,
        prepare Derivative Works of, and distribute the Work. 3. Grant of Patent License. Subject to the terms and conditions of this License,
        each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable (except as stated in
        this section) patent license to make, have made, use, and otherwise transfer the Work. [...]""",
    "GPL-2.0": """0. This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be
        distributed under the terms of this General Public License. [...] 1. You may copy and distribute verbatim copies of the Program's
        source code as you receive it, in any medium.""",
    "GPL-3.0": """0. Definitions. "This License" refers to version 3 of the GNU General Public License. [...] 4. Conveying Verbatim Copies.
        You may convey verbatim copies of the Program's source code as you receive it, in any medium.""",
    "AGPL-3.0": """"This License" refers to version 3 of the GNU Affero General Public License. [...]
        You may convey verbatim copies of the Program's source code as you receive it, in any medium.""",
    "LGPL-2.1": """0. This License Agreement applies to any software library or other program which contains a notice placed by the copyright
        holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License (also called "this
        License"). [...] 1. You may copy and distribute verbatim copies of the Library's complete source code as you receive it.""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General
        Public License, supplemented by the additional permissions listed below. [...] 1. Exception to Section 3 of the GNU GPL. You may convey a
        covered work under sections 3 and 4 of this License without being bound by section 3 of the GNU GPL.""",
    "MPL-2.0": """2.1. Grants Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: [...] 3.1. Distribution of
        Source Form All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You
        contribute, must be under the terms of this License.""",
    "CC-BY-NC-SA-4.0": """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this
        Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License ("Public License"). [...] Subject to the terms and
        conditions of this Public License, the Licensor hereby grants You a worldwide, royalty-free, non-sublicensable, non-exclusive,
        irrevocable license to exercise the Licensed Rights in the Licensed Material to: [...]""",
}


def test_long_licences_are_found_by_their_sections_in_order(spark):
    texts = [text.replace("[...]", "Other sections, such as this one, follow here. They have no known sentence.") for text in SECTIONS.values()]
    assert licenses_of(spark, texts) == [[name] for name in SECTIONS]
    # One section alone is a quotation, and so are sections in another order.
    halves = [text.split("[...]") for name, text in SECTIONS.items() if name in ("GPL-2.0", "MPL-2.0")]
    assert licenses_of(spark, [half[0] for half in halves] + [half[1] + half[0] for half in halves]) == [[]] * 4


def test_every_known_sentence_has_a_hint():
    assert all(re.search(HINT, piece) for piece in SENTENCES)


def test_usual_mentions_name_their_licence(spark):
    cases = {
        "This project is released under the MIT License.": ["MIT"], "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)": ["GPL-2.0", "MIT"], "Text.\n\nCreative Commons Attribution 4.0 International": ["CC-BY-4.0"],
        "Licensed under the Mozilla Public License, v. 2.0.": ["MPL-2.0"], "It is distributed under the terms of the GNU LGPL v2.1 or later.": ["LGPL-2.1"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "License: ISC": ["ISC"], '{"license": "AGPL-3.0-only"}': ["AGPL-3.0"], "License :: OSI Approved :: BSD License": ["BSD"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": ["CC-BY-NC-SA-3.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"], "released under the GPLv2": ["GPL-2.0"],
        "## License\n\nMIT": ["MIT"], "This is not released under the MIT License.": [], "She studied at MIT and is under age.": [],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n": ["GPL-2.0"],
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
        GPL_3.replace("General", "Affero General"): ["AGPL-3.0"], GPL_3.replace("version 3", "version 2"): ["GPL-2.0"]}
    assert dict(zip(cases, licenses_of(spark, list(cases)))) == cases
