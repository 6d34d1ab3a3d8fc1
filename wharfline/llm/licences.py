"""Recognise software and content licences by the sentences that state them.

Each text is normalised, with marks where a sentence may end, and known licence sentences are looked for between
such marks.  They may hold marks too: colons, abbreviations and lines that start with a capital don't always end a
sentence.  What is left is a short sequence of sentence ids.  Ordered rules turn runs of ids into licences: longer runs come first
and take their sentences with them, so the terms of one licence aren't read again as those of a shorter one.

Line breaks inside a sentence and comment signs at the start of its lines don't matter, nor do case and
punctuation.  Only texts that name a licence, a copyright or a permission at all are cut.  Null and empty
texts have no sentences.  Repeated rows and further columns do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import table

# Known sentences by id, as normalised: small letters, digits and inner full stops.
SENTENCES = {
    "apache2-short": ["licensed under the apache license version 2.0"],
    "apache2-grant": ["licensed under the apache license version 2.0 the license", "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license"],
    "apache2-use": ["you may not use this file except in compliance with the license"],
    "apache2-copy": ["you may obtain a copy of the license at http www.apache.org licenses license 2.0", "you may obtain a copy of the license at https www.apache.org licenses license 2.0"],
    "as-is-license": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "apache2-see": ["see the license for the specific language governing permissions and limitations under the license"],
    "apache2-name": ["licensed under the apache license 2.0", "licensed under apache license 2.0", "licensed under the apache 2.0 license"],
    "mit-short": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mit-as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-short": ["use of this source code is governed by a bsd style license that can be found in the license file"],
    "gpl3-short": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3"],
    "gpl2-short": ["licensed under the gnu general public license version 2", "this work is licensed under the gnu general public license version 2"],
    "gpl3-grant": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl2-grant": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"],
    "gpl2-only-grant": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
    ],
    "lgpl21-grant": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version"],
    "lgpl3-grant": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    ],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    "gpl-warranty": ["this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"],
    "gpl-details": ["see the gnu general public license for more details"],
    "mpl2-grant": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "cc0-short": ["to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "cc-by-short": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-short": ["licensed under cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc-short": ["licensed under cc by nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "rights-reserved": ["all rights reserved"],
}

# Licence and the run of sentence ids that states it; the first rule that fits takes its sentences.
RULES = [
    ("Apache-2.0", ["apache2-grant", "apache2-use", "apache2-copy", "as-is-license", "apache2-see"]),
    ("Apache-2.0", ["apache2-grant", "apache2-copy", "as-is-license", "apache2-see"]),
    ("Apache-2.0", ["apache2-grant", "apache2-copy"]),
    ("GPL-3.0-or-later", ["gpl3-grant", "gpl-warranty", "gpl-details"]),
    ("GPL-2.0-or-later", ["gpl2-grant", "gpl-warranty", "gpl-details"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-as-is"]),
    ("Apache-2.0", ["apache2-grant"]),
    ("Apache-2.0", ["apache2-short"]),
    ("GPL-3.0-or-later", ["gpl3-grant"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-2.0-only", ["gpl2-short"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant"]),
    ("BSD-style", ["bsd-grant"]),
    ("BSD-style", ["bsd-short"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("CC0-1.0", ["cc0-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("Apache-2.0", ["apache2-name"]),
    ("GPL-2.0-only", ["gpl2-only-grant"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Proprietary", ["rights-reserved"]),
]

# Licences that a file may name in a tag, as in "SPDX-License-Identifier: MIT".
TAGGED = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later",
    "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
SENTENCES |= {f"tag-{name}": [f"spdx license identifier {name.lower().replace('-', ' ')}"] for name in TAGGED}
RULES += [(name, [f"tag-{name}"]) for name in TAGGED]

NAMES_A_LICENCE = r"(?i)licen[sc]e|copyright|permi(?:ssion|tted)|rights reserved|public domain"

# A line break before a small letter, a digit or a bracket, with any comment sign, is inside a sentence.
WRAPPED_LINE = r"\r?\n[ \t]*(?:\*|//|#|;|--)*[ \t]*(?=[a-z0-9(])"
# A tag ends with its line, whatever follows.
TAG_LINE = r"SPDX-License-Identifier:[^\r\n]*"
SENTENCE_ENDS = r"[\r\n]+|(?<=[.:;!?])\s+"


def sentence_ids(text: Column) -> Column:
    """Ids of the known licence sentences in a text, in their order."""
    known = {t: i for i, texts in SENTENCES.items() for t in texts}
    marked = F.regexp_replace(F.regexp_replace(text, r"\|", " "), TAG_LINE, "$0|")
    marked = F.regexp_replace(marked, WRAPPED_LINE, " ")
    marked = F.lower(F.concat(F.lit("|"), F.regexp_replace(marked, SENTENCE_ENDS, "|"), F.lit("|")))
    # Full stops stay only between two characters, as in a version number.
    plain = F.regexp_replace(F.regexp_replace(marked, r"[^a-z0-9.|]+|\.(?![a-z0-9])", " "), " +", " ")
    plain = F.regexp_replace(plain, r" ?\|[ |]*", "|")
    # The shortest sentence that ends at a mark is taken.
    patterns = [t.replace(".", r"\.").replace(" ", "[ |]") for t in sorted(known, key=len)]
    found = F.regexp_extract_all(plain, F.lit(rf"(?<=\|)(?:{'|'.join(patterns)})(?=\|)"), F.lit(0))
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(found, lambda s: F.try_element_at(ids, F.replace(s, F.lit("|"), F.lit(" "))))


def match_rules(ids: Column) -> Column:
    """Licences stated by a sequence of sentence ids, in the order of the rules.

    Reserved rights make a text proprietary only if it grants no licence.
    """
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{i}>" for i in run)).alias("run")) for licence, run in RULES])

    def apply(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["run"])
        # Taken sentences leave a gap, so that what stood around them doesn't form a run.
        left = F.when(fits, F.replace(state["left"], rule["run"], F.lit("|"))).otherwise(state["left"])
        return F.struct(left.alias("left"), F.when(fits, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    def granted(state: Column) -> Column:
        others = F.array_remove(F.array_distinct(state["found"]), "Proprietary")
        return F.when(F.size(others) > 0, others).otherwise(F.array_distinct(state["found"]))

    return F.aggregate(rules, start, apply, granted)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, the ids of its licence ``sentences`` and the ``licences`` they state."""
    none = F.array().cast("array<string>")
    ids = F.when(F.rlike(docs[text_col], F.lit(NAMES_A_LICENCE)), sentence_ids(docs[text_col])).otherwise(none)
    found = docs.select(docs[id_col].alias("key"), ids.alias("sentences"))
    return found.withColumn("licences", F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))).otherwise(none))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licence sentences it holds and the licences that follow from them."""
    return find_licences(table(spark, source_dir, "documents")).withColumnRenamed("key", "doc_id")
