"""Licence scan by recognised sentences.

A text is cut into normalised sentences.  Those known from licence texts and
notices become identifiers, and the sequence of identifiers is matched against
rules, each of which is an ordered run of sentences.  A full licence text is
thus told from a notice, wrapped lines and changed punctuation do no harm, and
nothing but a short list of numbers is compared with the rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import let, read_table, text_of

# Sentences of public licences and of the usual notices, by identifier.
SENTENCES = {
    1: "Released under the MIT License",
    2: "This project is licensed under the MIT License",
    3: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    4: "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    5: "Licensed under the Apache License, Version 2.0",
    6: "Licensed under the Apache License, Version 2.0 (the \"License\")",
    7: "you may not use this file except in compliance with the License",
    8: "You may obtain a copy of the License at",
    9: "This work is licensed under the GNU General Public License, version 3",
    10: "This program is free software",
    11: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    12: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    21: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    22: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    13: "Licensed under CC BY-NC 4.0",
    14: "Licensed under CC BY 4.0",
    15: "Licensed under CC BY-SA 4.0",
    16: "This work is licensed under a Creative Commons Attribution 4.0 International License",
    17: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    18: "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    19: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    20: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}

# Licence by ordered run of sentences.  Where one rule's run is part of
# another's that also matched, only the longer one counts.
RULES = (
    ("MIT", (1,)),
    ("MIT", (2,)),
    ("MIT", (3, 4)),
    ("Apache-2.0", (5,)),
    ("Apache-2.0", (6, 7)),
    ("GPL-3.0-only", (9,)),
    ("GPL-3.0-or-later", (10, 11)),
    ("GPL-2.0-or-later", (10, 12)),
    ("GPL-3.0-or-later", (10, 21)),
    ("GPL-2.0-or-later", (10, 22)),
    ("CC-BY-NC-4.0", (13,)),
    ("CC-BY-4.0", (14,)),
    ("CC-BY-SA-4.0", (15,)),
    ("CC-BY-4.0", (16,)),
    ("BSD-2-Clause", (17, 18, 19)),
    ("BSD-3-Clause", (17, 18, 19, 20)),
)

_END = "\u0001"
# Sentences end at punctuation before a gap, and at a line that is blank but for comment signs.
_MARKS = r"[.!?;:]+(?=\s|$)"
_STOP = _MARKS + r"|\n[ \t\r#*/;%!-]*(?=\n)"


def normal_form(sentence: str) -> str:
    """Lower-case letters and digits, single spaces between them."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _parts() -> dict[str, int]:
    """Identifier by normalised sentence, each cut like the texts; what follows the first cut is numbered from 1000 on."""
    found: dict[str, int] = {}
    for number, text in SENTENCES.items():
        for k, part in enumerate(filter(None, map(normal_form, re.split(_STOP, text)))):
            found.setdefault(part, number + 1000 * k)
    return found


def _rule(numbers: tuple[int, ...]) -> tuple[int, ...]:
    """A rule's run with every sentence replaced by its parts."""
    known = _parts()
    return tuple(known[part] for n in numbers for part in filter(None, map(normal_form, re.split(_STOP, SENTENCES[n]))))


def _sentences(text: Column, ends: str) -> Column:
    """Normalised sentences of the text, cut where the pattern ``ends`` matches."""
    marked = F.regexp_replace(F.lower(text), ends, _END)
    return F.split(F.regexp_replace(marked, f"[^a-z0-9{_END}]+", " "), f" ?{_END} ?")


def _known(sentences: Column) -> Column:
    """Identifiers of the known sentences in their order."""
    forms = _parts()
    table = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    trimmed = F.transform(sentences, F.trim)
    return F.transform(F.filter(trimmed, lambda s: s.isin(*forms)), lambda s: F.element_at(table, s))


def _run(numbers: tuple[int, ...]) -> str:
    return "," + "".join(rf"{n},(?:\d+,)*?" for n in numbers[:-1]) + f"{numbers[-1]},"


def _licences(numbers: Column) -> Column:
    joined = F.concat(F.lit(","), F.array_join(F.transform(numbers, lambda n: n.cast("string")), ","), F.lit(","))

    def match(run: Column) -> Column:
        found, rules = [], [(name, _rule(numbers)) for name, numbers in RULES]
        for name, wanted in rules:
            longer = [other for _, other in rules if len(other) > len(wanted) and set(wanted) <= set(other)]
            hit = run.rlike(_run(wanted))
            for other in longer:
                hit = hit & ~run.rlike(_run(other))
            found.append(F.when(hit, F.lit(name)))
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))

    return let(joined, match)


def scan_licences(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licence_sentences`` (identifiers in order) and ``licences`` (sorted names).

    Sentences are looked for twice, with a line break as a space and as an end,
    so that both wrapped notices and notices on a line of their own are found.
    Both arrays are empty for a null text or one without known sentences.
    Input columns named like an output are replaced; every row stays.
    """
    text = text_of(text_col)
    wrapped, lines = _known(_sentences(text, _STOP)), _known(_sentences(text, _STOP + r"|\n"))
    either = F.struct(wrapped.alias("wrapped"), lines.alias("lines"))
    held = "licence sentences by cut"
    both = F.col(f"`{held}`")
    none = F.array().cast("array<string>")
    return df.withColumn(held, either).withColumns({
        "licence_sentences": F.when(F.size(both["wrapped"]) > F.size(both["lines"]), both["wrapped"]).otherwise(both["lines"]),
        "licences": F.when(F.size(both["wrapped"]) + F.size(both["lines"]) == 0, none).otherwise(
            F.array_sort(F.array_union(_licences(both["wrapped"]), _licences(both["lines"])))
        ),
    }).drop(held)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licences", "licence_sentences", (F.size("licences") > 0).alias("licensed"))
