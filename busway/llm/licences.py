"""Licence recognition by sentences, in DataFrame functions only.

A text is cut into sentences, each sentence is normalised (lower case, words and numbers only)
and looked up in a table of known licence sentences.  The identifiers found, in the order of the
text, are then held against ordered rules; a rule names a run of identifiers.  Longer notices come
before the short lines they may contain, and sentences that one rule has used are gone for the next,
so a text under several licences gets each of them once.

Sentences are sought both across line breaks, as full licence texts wrap, and within single lines,
as notices often follow text without a full stop.  A notice is cut into the same sentences however
it wraps, with or without comment marks.  Null and empty texts have no licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of public licences, normalised, by identifier; "|" parts different wordings.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "apache-licensed": "licensed under the apache license version 2 0",
    "apache-licensed-the": "licensed under the apache license version 2 0 the license",
    "apache-may-not": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-2-only": "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "gpl-3-only": "you can redistribute it and or modify it under the terms of the gnu general public license version 3 as published by the free software foundation",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl-library": "you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation",
    "agpl": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "2-or-later": "either version 2 of the license or at your option any later version|either version 2 or at your option any later version",
    "2.1-or-later": "either version 2 1 of the license or at your option any later version|either version 2 1 or at your option any later version",
    "3-or-later": "either version 3 of the license or at your option any later version|either version 3 or at your option any later version",
    "2-only": "version 2 of the license|version 2",
    "2.1-only": "version 2 1 of the license|version 2 1",
    "3-only": "version 3 of the license|version 3",
    "gpl2-text": "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software to make sure the software is free for all its users",
    "lgpl2-text": "this license the library general public license applies to some specially designated free software foundation software and to any other libraries whose authors decide to use it",
    "gpl3-text": "this license refers to version 3 of the gnu general public license",
    "lgpl2.1-text": "this license the lesser general public license applies to some specially designated software packages typically libraries of the free software foundation and other authors who decide to use it",
    "lgpl3-text": "as used herein this license refers to version 3 of the gnu lesser general public license and the gnu gpl refers to version 3 of the gnu general public license",
    "agpl3-text": "this license refers to version 3 of the gnu affero general public license",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies|permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "zlib": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
# Notices of the GNU licences name the terms, then the version.
GNU = [("GPL-3.0", "gpl", "3"), ("GPL-2.0", "gpl", "2"), ("LGPL-3.0", "lgpl", "3"), ("LGPL-2.1", "lgpl", "2.1"),
       ("LGPL-2.0", "lgpl", "2"), ("LGPL-2.0", "lgpl-library", "2"), ("AGPL-3.0", "agpl", "3")]
# Ordered rules: licence, run of sentence identifiers.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-licensed-the", "apache-may-not"]),
    ("ISC", ["isc"]),
    ("MPL-2.0", ["mpl"]),
    # The full texts end with a sample notice, which doesn't speak of them.
    ("AGPL-3.0", ["agpl3-text"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("LGPL-2.1", ["lgpl2.1-text"]),
    ("LGPL-2.0", ["lgpl2-text"]),
    ("GPL-3.0", ["gpl3-text"]),
    ("GPL-2.0", ["gpl2-text"]),
    *[(f"{name}-{extent}", [terms, f"{version}-{extent}"]) for name, terms, version in GNU for extent in ("or-later", "only")],
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-3.0-only", ["gpl-3-only"]),
    ("GPL-3.0", ["gpl3-work"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-licensed-the"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
]
# Full texts end with a sample notice, which is no second licence.
SAMPLES = {"agpl3-text": ["agpl", "3-or-later"], "lgpl2.1-text": ["lgpl", "2.1-or-later"],
           "lgpl2-text": ["lgpl-library", "2-or-later"], "gpl3-text": ["gpl", "3-or-later"], "gpl2-text": ["gpl", "2-or-later"]}
# Every licence may also be named by a line such as "SPDX-License-Identifier: MIT".
for _name in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"spdx-{_name}"] = "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", _name.lower())
    RULES.append((_name, [f"spdx-{_name}"]))
# Every known sentence holds one of these, so only sentences with one are normalised.
SIGNS = r"(?i)licen[cs]e|permission|redistribut|version\s+[23]|unencumbered"
# Sentences end at these marks, but not in "v. 2.0" or before the name of a licence, and before words that open a notice or follow a holder's name.
ENDS = (r"(?<=[.!?:;]|Foundation,)(?<!\b[vV]\.)(?<!-Identifier:)\s+"
        r"|\s+(?=Permission\s|Redistributions\s|nor\s+the\s+names\s|(?:Licensed|Released)\s+under\s"
        r"|This\s+Source\s+Code\s+Form\s|you\s+can\s+redistribute\s)")
# A line without letters and numbers parts paragraphs.
PARAGRAPH = r"\n[^\p{L}\p{N}\n]*\n"


def _known(cut: str) -> Column:
    """Identifiers of the known sentences in ``_lt``, in order, when cut at the pattern ``cut``."""
    names = F.create_map(*[F.lit(x) for k, v in SENTENCES.items() for wording in v.split("|") for x in (wording, k)])
    sentences = F.filter(F.split("_lt", cut), lambda s: s.rlike(SIGNS))
    plain = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    return F.filter(F.transform(plain, lambda s: F.element_at(names, s)), lambda k: k.isNotNull())


def _run(ids: list[str]) -> str:
    """A run of identifiers as it stands in the joined sequence; every identifier has slashes of its own."""
    return "".join(f"/{k}/" for k in ids)


def _licences(seen: Column) -> Column:
    """Names of the rules that match a joined sequence, in order of the rules."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(_run(run)).alias("run"),
                               F.lit(_run(SAMPLES.get(run[0], run))).alias("sample")) for name, run in RULES])

    def use(state: Column, rule: Column) -> Column:
        rest = F.replace(F.replace(state["seen"], rule["run"], F.lit("|")), rule["sample"], F.lit("|"))
        return F.when(state["seen"].contains(rule["run"]), F.struct(
            rest.alias("seen"), F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state)

    start = F.struct(seen.alias("seen"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, use, lambda state: F.array_distinct(state["found"]))


def recognise(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add licences (all that rules find), licence (the first of them or null) and licence_sentences, the identifiers found."""
    d = docs.withColumn("_lt", F.when(F.col(text).rlike(SIGNS), F.col(text)))
    d = d.withColumns({"_lw": _known(f"{ENDS}|{PARAGRAPH}"), "_ll": _known(f"{ENDS}|\\n")})
    # Identifiers hold no slash, so a run of them is a substring of the joined sequence.
    seen = F.concat(F.lit("/"), F.array_join("_lw", "//"), F.lit("/|/"), F.array_join("_ll", "//"), F.lit("/"))
    d = d.withColumn("_ls", F.when((F.size("_lw") > 0) | (F.size("_ll") > 0), seen))
    d = d.withColumn("licences", F.coalesce(F.when(F.col("_ls").isNotNull(), _licences(F.col("_ls"))), F.array().cast("array<string>")))
    ids = F.when(F.size("_lw") >= F.size("_ll"), F.col("_lw")).otherwise(F.col("_ll"))
    return d.withColumns({"licence": F.try_element_at("licences", F.lit(1)), "licence_sentences": F.coalesce(ids, F.array().cast("array<string>"))}) \
            .drop("_lt", "_lw", "_ll", "_ls")
