"""Licence texts and notices, recognised by the digest of their canonical form.

Two copies of a licence differ in case, line breaks, punctuation, spelling and
the copyright line. The canonical form drops those differences, so one digest
stands for all copies, and a join on digests finds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Full texts of short licences (the others are in license_texts), without their copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_WARRANTY}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

{_WARRANTY}""",
}

# Headings that copies of these texts may have.
HEADINGS = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License", "The ISC License"),
            "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"), "BSD-2-Clause": ("BSD 2-Clause License",),
            "BSD-3-Clause": ("BSD 3-Clause License",)}

# Names that one-line notices use, with the identifier of the licence.
NAMES = {
    "the Apache License, Version 2.0": "Apache-2.0",
    "the Apache License 2.0": "Apache-2.0",
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License, version 2.0": "MPL-2.0",
    "the GNU General Public License, version 2": "GPL-2.0",
    "the GNU General Public License, version 3": "GPL-3.0",
    "the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "the GNU Affero General Public License, version 3": "AGPL-3.0",
    **{f"{lead} {kind} {version}": f"CC-{kind}-{version}" for lead in ("CC", "Creative Commons")
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}
LEADS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under",
         "This software is licensed under", "This project is licensed under")

# Spellings that mean the same in a licence.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
             "merchantibility": "merchantability", "copyright owner": "copyright holder", "favour": "favor"}


# A copyright statement: the word with a sign, a year or a placeholder, a sign with a year, or the word at the start of a
# paragraph. Licences have other lines that begin with the word, depending on where they are wrapped. The statement
# ends with its line, or where the licence begins on the same line.
_SIGNED = r"copyright[^\p{L}\p{N}\n]*?(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)[^\p{L}\p{N}\n]*+(?:copyright|\d{4})"
_OPENING = r"permission (?:is hereby granted|to use)|redistribution and use|everyone is permitted"
STATEMENT = (rf"(?m)(?:^[^\p{{L}}\p{{N}}\n©(]*+(?:{_SIGNED})|(?:\A|(?<=\n\n)|(?<=\n\r\n))[^\p{{L}}\p{{N}}\n]*+copyright\b)"
             rf"[^\n]*?(?={_OPENING}|\n|\z)|^[^\p{{L}}\p{{N}}\n]*+all rights reserved[^\p{{L}}\p{{N}}\n]*+$")


def canonical_lines(text: Column) -> Column:
    """The text in lower case, by line, with one space for all else than letters and digits, without copyright statements."""
    plain = F.regexp_replace(F.lower(text), STATEMENT, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]++", " ")
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return plain


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s++", " ")), 256)


def full_texts() -> Iterator[tuple[str, str]]:
    """(license, text): whole licences, also with a heading, without item numbers and without the advice after the terms."""
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("rota.llm").joinpath("license_texts").iterdir()]
    for code, text in [*TEXTS.items(), *sorted(stored)]:
        forms = {text, re.sub(r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1", text)}
        if code in HEADINGS:
            forms.add(re.sub(r"(?m)^\d\. ", "", text))
            forms |= {f"{heading}\n\n{form}" for heading in HEADINGS[code] for form in forms}
        yield from ((code, form) for form in sorted(forms))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text): the full texts and one-line notices that are known here."""
    notices = [(code, f"{lead} {name}") for lead in LEADS for name, code in NAMES.items()]
    return spark.createDataFrame([*full_texts(), *notices], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: doc_id, whole_license and licenses.

    ``whole_license`` is the licence that the entire text is a copy of, else
    null; ``licenses`` also holds those that a single line names or contains,
    as a sorted array. ``known`` has license and text; of licences with equal
    canonical texts the first by name counts. Null, empty and blank texts have
    none. doc_id is unique; other columns are ignored.
    """
    digests = (known.select("license", _digest(canonical_lines(F.col("text"))).alias("digest"))
               .groupBy("digest").agg(F.min("license").alias("license")))
    empty = F.sha2(F.lit(""), 256)
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    # The whole text goes first; a text of one line is not listed twice.
    parts = lines.select("doc_id", F.posexplode(F.concat(
        F.array(F.col("lines")), F.when(F.col("lines").contains("\n"), F.split("lines", "\n")).otherwise(F.array().cast("array<string>"))
    )).alias("at", "part")).select("doc_id", "at", _digest(F.col("part")).alias("digest")).filter(F.col("digest") != empty)
    found = parts.join(digests, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("at") == 0, F.col("license"))).alias("whole_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"))
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn(
        "licenses", F.coalesce("licenses", F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents consist of or name in a line."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"), known_licenses(spark))
