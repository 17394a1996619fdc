"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings don't
count. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vatio.llm import blocks

# Spellings that mean the same, as patterns on lower-case words without punctuation.
SPELLINGS = [
    (r"\b(sub|re)?licenc(e|es|ed|ing|ee|or)\b", "$1licens$2"),
    (r"\b(?:v|ver) ?(?=[0-9])", "version "),
    (r"\b(version [0-9]+) 0\b", "$1"),
    (r"\bhttps\b", "http"),
    (r"\b(author|organ)is(e|ed|ation|ations)\b", "$1iz$2"),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bmerchantibility\b", "merchantability"),
]

# The same for words that may stand on two lines, and for what licensors fill in; these hold for whole texts.
WHOLE_SPELLINGS = [pair for pair in SPELLINGS if " " in pair[0]] + [
    (r"\bneither the name .{1,200}? may be used to endorse\b", "neither name may be used to endorse"),
    (r"\bcopyright owner or contributors\b", "copyright holder or contributors"),
]

# Words that follow "copyright" in the sentences of licences; another word there is a holder's name.
SENTENCE_WORDS = (
    "also|and|are|as|convention|disclaimer|doctrines|for|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|like|line|"
    "more|notices?|of|on|or|owners?|ownership|patents?|permission|protection|resulting|rights?|statements?|status|then|those|"
    "to|treaty|under|where")
_GAP = r"[^\p{L}\p{N}\n]*"
# "(c)" also numbers clauses, so it needs a year, or a line of capitalised words
COPYRIGHT_LINE = (
    rf"(?m)^{_GAP}(?:©|(?i:copyright)\b *:? *(?i:\(c\)|©)|(?i:copyright)\b{_GAP}[0-9]{{4}}"
    rf"|(?i:copyright)\b{_GAP}(?!(?i:{SENTENCE_WORDS})\b|the\b|THE\b)\p{{L}}|\([cC]\){_GAP}[0-9]{{4}}"
    r"|\([cC]\) +(?=\p{Lu}[^\n]*\p{Ll})(?![^\n]*(?<![\p{L}\p{N}])(?!(?:and|by|contributors|for|of|others|the)\b)\p{Ll})"
    rf"|(?i:all rights reserved){_GAP}$)[^\n]*$")

MIT_TEXT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated \
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the \
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit \
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the \
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE \
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR \
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR \
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, \
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL \
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, \
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN \
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF \
THIS SOFTWARE."""

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
]

# Usual headings of texts that have none of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "Modified BSD License", "BSD License", "The BSD License"],
    "CC-BY-3.0": ["Creative Commons Legal Code"],
    "CC-BY-SA-4.0": ["Creative Commons"],
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts: with and without a title, clause numbers (BSD) and advice after the terms."""
    texts = [("MIT", MIT_TEXT), ("ISC", ISC_TEXT)]
    for file in sorted(resources.files("vatio.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        texts.append((licence, text))
        if END_OF_TERMS in text:
            terms = text[: text.index(END_OF_TERMS)]
            texts += [(licence, terms), (licence, terms + END_OF_TERMS)]
        if licence.startswith("BSD"):
            texts.append((licence, re.sub(r"(?m)^ *[0-9]\. ", "", text)))
    return texts + [(licence, f"{title}\n{text}") for licence, text in texts for title in TITLES.get(licence, ())]


LICENCES = NOTICES + full_texts()


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form; copyright lines and empty ones are left out."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    joined = F.array_join(lines, "\n")
    for pattern, instead in SPELLINGS:
        joined = F.regexp_replace(joined, pattern, instead)
    return F.split(joined, "\n")


def whole_digest(lines: Column) -> Column:
    """Digest of canonical lines as one text, wherever it is wrapped."""
    joined = F.array_join(lines, " ")
    for pattern, instead in WHOLE_SPELLINGS:
        joined = F.regexp_replace(joined, pattern, instead)
    return F.md5(joined)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (doc_id, licence, whole_text, n_lines) for the licences that ``docs`` (doc_id, text) state.

    ``known`` has licence and text. A document states one if its whole text is that text, or if one of its
    lines is; ``n_lines`` counts those lines. Null and empty texts state none, and empty known texts are
    never stated. Rows with the same doc_id are taken as one document.
    """
    digests = known.select("licence", whole_digest(canonical_lines(F.col("text"))).alias("digest")).where(
        F.col("digest") != F.md5(F.lit(""))).distinct()
    lines = docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    stated = lines.select("doc_id", F.explode(F.concat(
        F.array(F.struct(whole_digest(F.col("lines")).alias("digest"), F.lit(True).alias("whole"))),
        F.transform("lines", lambda line: F.struct(F.md5(line).alias("digest"), F.lit(False).alias("whole"))))).alias("s"))
    return (stated.select("doc_id", "s.*").join(digests, "digest").groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))


def stated_licences(spark: SparkSession, root: str) -> DataFrame:
    """Which documents state which licence."""
    known = blocks.small_table(spark, LICENCES, ["licence", "text"])
    return find_licences(blocks.table(spark, root, "documents"), known)
