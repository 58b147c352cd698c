"""Recognition of licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spellings that mean the same.  With these made equal, a text is a known
licence exactly if its digest is known.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of licence texts that mean the same, and the spelling that replaces them.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "acknowledgement": "acknowledgment",
    "favour": "favor", "fulfil": "fulfill", "wilful": "willful", "per cent": "percent", "copyright owner": "copyright holder",
    "gnu gpl": "gnu general public license", "creative commons attribution noncommercial": "cc by nc",
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
#: Short licences and the notices by which texts refer to long ones; ``licence_texts`` has the long ones.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD % ""),
    ("BSD-3-Clause", _BSD % _THIRD),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
KNOWN.append(("ISC", dict(KNOWN[:2])["0BSD"].replace(
    "hereby\ngranted.", "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")))
#: Usual title lines of the short licences.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
}
FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
TERMS_END = "END OF TERMS AND CONDITIONS"


def _short_forms(licence: str, text: str) -> set[str]:
    """A short licence with and without its title, numbers of clauses and reservation of rights; a notice as it is."""
    if len(text) < 200:
        return {text}
    bodies = {text, re.sub(r"(?m)^[0-9]\. ", "", text)}
    return {f"{title}\n{rights}\n{body}" for title in ["", *TITLES[licence]] for rights in ("", "All rights reserved.") for body in bodies}


def _long_forms(text: str) -> set[str]:
    """A long licence with and without its title and appendix, with old and new addresses, and with its notice filled in."""
    forms = {text.strip(), text.strip().partition("\n\n")[2]}
    forms |= {form.partition(TERMS_END)[0] + end for form in forms if TERMS_END in form for end in ("", TERMS_END)}
    forms |= {re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", form) for form in forms}
    forms |= {re.sub(FSF_ADDRESS, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", form) for form in forms}
    return forms | {form.replace("https:", "http:") for form in forms}


def known_licences() -> list[tuple[str, str]]:
    """Name and text of all known licences and notices, in each of their usual forms."""
    files = [f for f in resources.files("tessera.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    long = [(f.name.removesuffix(".txt"), form) for f in files for form in _long_forms(f.read_text("utf-8"))]
    return long + [(licence, form) for licence, text in KNOWN for form in _short_forms(licence, text)]


def _without_copyright(text: Column) -> Column:
    """Lower-case text without its copyright lines."""
    named = F.contains(text, F.lit("opyright")) | F.contains(text, F.lit("OPYRIGHT")) | F.contains(text, F.lit("©"))
    return F.when(named, F.regexp_replace(
        F.lower(text), r"(?m)^[ \t]*(?:copyright|©|\(c\))[^\n]*(?:[0-9]{4}|©|\(c\))[^\n]*$", " ")).otherwise(F.lower(text))


def canonical(lower: Column) -> Column:
    """Words with single spaces and in one spelling."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(words)


def find_licences(texts: DataFrame, id_col: str, text_col: str, known: DataFrame | None = None) -> DataFrame:
    """``id``, canonical ``digest``, ``licence`` of the whole text, and ``notices``: licences of single lines.

    ``known`` has ``licence`` and ``text``; by default it is ``known_licences()``.  Texts
    without a word, null ones too, have a null digest and match nothing.  Rows
    that repeat an id share their notices; other columns are ignored.
    """
    if known is None:
        known = texts.sparkSession.createDataFrame(known_licences(), "licence string, text string")

    def digested(units: DataFrame) -> DataFrame:
        """``text`` replaced by the digest of its words, which are computed once."""
        words = units.withColumn("lower", _without_copyright(F.col("text"))).withColumn("words", canonical(F.col("lower")))
        return words.withColumn("digest", F.when(F.col("words") != "", F.sha2("words", 256))).drop("text", "lower", "words")

    digests = digested(known).where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = digested(rows.select("id", F.explode(F.split("text", "\n")).alias("text")))
    notices = lines.join(digests, "digest").groupBy("id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    return (digested(rows).join(digests, "digest", "left").join(notices, "id", "left")
            .select("id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
