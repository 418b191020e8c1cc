"""Licences named or quoted in texts.

Texts are normalised (lower case, single blanks, no punctuation) with a mark where
a line or a sentence ends.  Known licence sentences are found from mark to mark,
with any marks in between, so they may be wrapped or hold full stops.  A licence is recognised by a rule: its
sentences, in order, with anything in between.  All work is done by SQL
expressions, without Python in the tasks.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import whole_text

#: Licence sentences as they are usually written.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "permission-mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "keep-notice-mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "permission-isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "redistribution-bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "endorsement-bsd": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

#: Licence identifiers with the sentence sequences that each stand for one.
RULES = {
    "Apache-2.0": (("apache-notice",), ("apache-notice-long", "apache-use")),
    "MIT": (("mit-notice",), ("mit-notice-licensed",), ("permission-mit", "keep-notice-mit")),
    "ISC": (("permission-isc",),),
    "GPL-3.0": (("gpl-3-notice",), ("gpl-free", "gpl-warranty")),
    "GPL-2.0": (("gpl-2-notice",),),
    "BSD-3-Clause": (("redistribution-bsd", "endorsement-bsd"),),
    "MPL-2.0": (("mpl-notice",),),
    "CC-BY-4.0": (("cc-by-4-notice",), ("cc-by-4-long",)),
    "CC-BY-SA-4.0": (("cc-by-sa-4-notice",),),
    "CC-BY-NC-4.0": (("cc-by-nc-4-notice",),),
    "CC0-1.0": (("cc0-notice",),),
}

#: Every known sentence holds one of these; texts without any are not split.
TELLTALE = r"(?i)licen[sc]e|permi|redistribut|copyright|warrant"

#: Ends of sentences and lines.
_END = r"(?<=[.:;!?])\s+|\n"


def normalised(sentence: str) -> str:
    """A sentence without marks, as it is compared."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _known(text: Column, known: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order; of those that begin at one place, the longest."""
    names = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values())))
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), _END, "\n"), "[^a-z0-9\n]+", " ")
    marked = F.trim(F.regexp_replace(marked, "[ \n]*\n[ \n]*", "\n"))
    any_of = "|".join(s.replace(" ", "[ \n]") for s in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(marked, F.lit(rf"(?<![^\n])(?:{any_of})(?![^\n])"), F.lit(0))
    return F.transform(found, lambda s: F.element_at(names, F.translate(s, "\n", " ")))


def licences(
    docs: DataFrame,
    sentences: dict[str, str] | None = None,
    rules: dict[str, tuple[tuple[str, ...], ...]] | None = None,
    telltale: str = TELLTALE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document and licence found in it: doc_id, licence, sentences.

    ``sentences`` lists all known sentences of the document in order.  Sentences may
    be lines of their own or run over several lines.  Null and empty texts have no
    licence; a null id is carried along; repeated rows are reported each.
    """
    known = {normalised(s): name for name, s in (sentences or SENTENCES).items()}
    rules = rules or RULES
    text = whole_text(docs, id_col, text_col).where(F.col("text").rlike(telltale))
    ordered = text.select("doc_id", _known(F.col("text"), known).alias("sentences"))
    sequence = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">"))

    def holds(ways: tuple[tuple[str, ...], ...]) -> Column:
        return sequence.rlike("|".join(".*".join(f"<{re.escape(name)}>" for name in way) for way in ways))

    matched = F.array_compact(F.array(*(F.when(holds(ways), F.lit(licence)) for licence, ways in rules.items())))
    return ordered.where(F.size("sentences") > 0).select("doc_id", F.explode(matched).alias("licence"), "sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in ``documents``."""
    return licences(spark.read.parquet(os.path.join(folder, "documents.parquet")))
