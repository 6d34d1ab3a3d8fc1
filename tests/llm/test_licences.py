"""Licence notices as they stand in files, and the licences they state."""

import re

from wharfline.llm.licences import RULES, SENTENCES, document_licences, find_licences

APACHE = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

MIT_WARRANTY = """

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"""

GPL3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""

GPL2 = GPL3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")

LGPL = """   This library is free software; you can redistribute it and/or
   modify it under the terms of the GNU Lesser General Public
   License as published by the Free Software Foundation; either
   version 2.1 of the License, or (at your option) any later version."""

GPL2_ONLY = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation."""

MPL = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""

GO = """// Copyright 2009 The Go Authors. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file."""

CC0 = """To the extent possible under law, the person who associated CC0 with
this work has waived all copyright and related or neighboring
rights to this work."""

CC = "This work is licensed under a Creative Commons\nAttribution{} 4.0 International License."

# Notices and the ids of all known sentences in them.
NOTICES = [
    (APACHE, "Apache-2.0", ["apache2-grant", "apache2-use", "apache2-copy", "as-is-license", "apache2-see"]),
    (MIT + MIT_WARRANTY, "MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    (GPL3, "GPL-3.0-or-later", ["gpl3-grant", "gpl-warranty", "gpl-details"]), (GPL2, "GPL-2.0-or-later", ["gpl2-grant", "gpl-warranty", "gpl-details"]),
    (MPL, "MPL-2.0", ["mpl2-grant"]), (ISC, "ISC", ["isc-grant"]), (BSD, "BSD-style", ["bsd-grant"]), (GO, "BSD-style", ["rights-reserved", "bsd-short"]),
    (CC0, "CC0-1.0", ["cc0-short"]), (CC.format(""), "CC-BY-4.0", ["cc-by-short"]), (CC.format("-ShareAlike"), "CC-BY-SA-4.0", ["cc-by-sa-short"]),
    (CC.format("-NonCommercial"), "CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("Copyright (c) 2020, The Authors\nAll rights reserved.\n\n" + BSD, "BSD-style", ["rights-reserved", "bsd-grant"]),
    (LGPL, "LGPL-2.1-or-later", ["lgpl21-grant"]), (GPL2_ONLY, "GPL-2.0-only", ["gpl2-only-grant"]),
    ("This is free and unencumbered software released into the public domain.", "Unlicense", ["unlicense-grant"]),
    ("Licensed under the Apache License 2.0.", "Apache-2.0", ["apache2-name"]),
    ("// SPDX-License-Identifier: GPL-2.0-only\nint main()", "GPL-2.0-only", ["tag-GPL-2.0-only"]),
    ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause", ["tag-BSD-3-Clause"])]

CASES = [
    (APACHE, ["Apache-2.0"]), (MIT, ["MIT"]), ("x\nReleased under the MIT License.\nAll rights reserved.", ["MIT"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("the apache license is a licence", []), (None, []), ("", []),
    ("This work is licensed under the GNU General Public License, version 3.\n" * 3, ["GPL-3.0-only"]), ("Copyright. " * 50_000, [])]


def test_notices(spark):
    rows = [(i, text, "x") for i, (text, _) in enumerate(CASES)] + [(None, "All rights reserved", None)] * 2
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string, licences string")).collect()
    assert {r.key: r.licences for r in got if r.key is not None} == {i: want for i, (_, want) in enumerate(CASES)}
    assert [r.licences for r in got if r.key is None] == [["Proprietary"]] * 2


def test_official_notices(spark):
    rows = [(i, text.replace("\n", end)) for end in ("\n", "\r\n") for i, (text, _, _) in enumerate(NOTICES)]
    for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        _, licence, ids = NOTICES[r.key]
        assert r.sentences == ids and r.licences == [licence]


def test_every_rule_can_fit(spark):
    rows = [(i, "\n".join(SENTENCES[s][0].capitalize() + "." for s in run)) for i, (_, run) in enumerate(RULES)]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.key: r.licences for r in got} == {i: [licence] for i, (licence, _) in enumerate(RULES)}


def test_licence_lines_of_documents(spark, data_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    lines = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
             "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "Proprietary": "All rights reserved.",
             "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3."}
    got = {r.doc_id: set(r.licences) for r in document_licences(spark, f"{data_dir}/sf0.01").collect()}
    want = {i: {k for k, line in lines.items() if re.search(f"^{re.escape(line)}$", t, re.M)} for i, t in docs.items()}
    # Reserved rights count only where no licence is granted.
    assert got == {i: found - {"Proprietary"} or found for i, found in want.items()}
    assert sum(map(bool, got.values())) > 10
