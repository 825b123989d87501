"""Find licence notices in documents by their likeness to known templates.

A passage (a line, a paragraph of several lines, or the comment lines of one that
also holds code) and a template are compared by the Dice coefficient of their sets
of word pairs. Two sets of very different size
cannot be alike enough, so a passage only meets templates of about its length.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Least Dice coefficient of a match.
LIKENESS = 0.8

# The GNU licences share their texts but for the name and version.
GNU_LICENSES = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}

# Paragraphs of common licence texts and of the notices that stand for them.
LICENSE_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
        "whom the Software is furnished to do so, all subject to the following:",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
        "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "EPL-1.0": [
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ],
} | {
    name: [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {called} Public "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        f"any later version." for work in ("program", "library")
    ] for name, (called, version) in GNU_LICENSES.items()
}

# What follows the first paragraphs where a whole header or licence stands unbroken.
LICENSE_RESTS = {
    "MIT": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ],
    "Apache-2.0": [""],
    "BSD": [
        f"Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        f"disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        f"the following disclaimer in the documentation and/or other materials provided with the distribution. {third}"
        f"THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        f"WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
        f"PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        f"INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
        f"GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
        f"LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
        f"OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
        for third in ("", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                      "promote products derived from this software without specific prior written permission. ")
    ],
    "ISC": [
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ],
} | {
    name: [
        f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {called} Public License for more "
        f"details. You should have received a copy of the GNU {called} Public License along with this program. If not, see "
        f"<https://www.gnu.org/licenses/>.",
    ] for name, (called, _) in GNU_LICENSES.items()
} | {
    "Zlib": [
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If "
        "you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not "
        "required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
        "original software. This notice may not be removed or altered from any source distribution.",
    ],
}

# Names by which one-line notices refer to a licence.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD": ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}", f"a Creative Commons {terms} {version} International License"]
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")
}
LEADS = ("Licensed under", "Released under", "This work is licensed under", "Distributed under", "Available under")


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def whole_text(name: str, rest: str) -> str:
    """A licence's paragraphs and what follows them; of the GNU grants only one stands in a text."""
    return " ".join([*LICENSE_TEXTS[name][:1 if name in GNU_LICENSES else None], rest])


def template_table() -> list[tuple[str, list[str]]]:
    """(licence, word pairs) of every template."""
    texts = [(name, text) for name, some in LICENSE_TEXTS.items() for text in some]
    texts += [(name, whole_text(name, rest)) for name, rests in LICENSE_RESTS.items() for rest in rests]
    notices = [(name, f"{lead} {called}") for name, some in LICENSE_NAMES.items() for called in some for lead in LEADS]
    return [(name, word_pairs(text)) for name, text in texts + notices]


def _templates_by_size(likeness: float) -> dict[int, list[tuple[str, list[str]]]]:
    """For each size of a passage's set, the templates that it may match: with
    sizes n and m the coefficient is 2 min(n, m) / (n + m) at most."""
    table = template_table()
    longest = max(len(pairs) for _, pairs in table) * (2 - likeness) / likeness
    found = {size: [
        (name, pairs) for name, pairs in table if 2 * min(size, len(pairs)) >= likeness * (size + len(pairs))
    ] for size in range(1, int(longest) + 1)}
    return {size: some for size, some in found.items() if some}


def key_words(table: list[tuple[str, list[str]]], likeness: float) -> list[str]:
    """Words of which every passage that matches a template holds at least one.

    A match shares likeness / (2 - likeness) of the template's pairs or more, so
    words that touch enough of the pairs cannot all be missing.
    """
    open_pairs = {
        at: (set(pairs), len(pairs) * (1 - likeness / (2 - likeness))) for at, (_, pairs) in enumerate(table)
    }
    keys: list[str] = []

    def rareness(word: str) -> tuple:
        """Long words first, short ones by their uncommon letters."""
        common = sum(letter in "etaoinshrdlumy0123456789" for letter in word) if len(word) < 5 else 0
        return -min(len(word), 5), common, -touched[word], word

    while open_pairs:
        touched = Counter(
            word for pairs, _ in open_pairs.values() for pair in pairs for word in set(pair.split())
        )
        keys.append(min(touched, key=rareness))
        for at, (pairs, spare) in list(open_pairs.items()):
            left = {pair for pair in pairs if keys[-1] not in pair.split()}
            open_pairs[at] = left, spare
            if len(table[at][1]) - len(left) > spare:
                del open_pairs[at]
    return keys


# How a line of a comment begins.
COMMENT = r"^\s*(#|//|/?\*|--|;|%|\.\.)"


def comment_lines(paragraph: Column) -> Column:
    """The lines of a paragraph that are comments, without the code around them."""
    return F.array_join(F.filter(F.split(paragraph, "\n"), lambda line: line.rlike(COMMENT)), "\n")


def normalised(text: Column) -> Column:
    """Lower-case words parted by single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def scan_licenses(docs: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text).

    One row for each distinct passage of a document that matches a template:
    doc_id, license, score (the Dice coefficient) and passage. Of several
    templates the most alike wins, then the one whose licence name comes last.
    Null texts and texts without a notice give no row; repeated rows repeat
    their notices.
    """
    spark = docs.sparkSession
    by_size = _templates_by_size(likeness)
    # A fixed table of some thousand short rows.
    templates = F.broadcast(spark.createDataFrame(
        [(size, [{"license": name, "pairs": pairs} for name, pairs in some]) for size, some in by_size.items()],
        "size int, templates array<struct<license: string, pairs: array<string>>>",
    ))
    table = template_table()
    lines = F.split("text", "\n")
    # Blank lines part paragraphs, in comments lines of marks only.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}]*\n"), lambda part: part.contains("\n"))
    comments = F.transform(F.filter(paragraphs, lambda part: part.rlike(f"(?m){COMMENT}")), comment_lines)
    passages = docs.select("doc_id", F.explode(F.transform(
        F.array_distinct(F.concat(lines, paragraphs, comments)),
        lambda part: F.struct(part.alias("passage"), F.split(normalised(part), " ").alias("words")),
    )).alias("part")).select("doc_id", "part.passage", "part.words")
    keys = key_words(table, likeness)
    words = passages.where(F.exists("words", lambda word: word.isin(keys)) & (F.size("words") > 1))
    pairs = F.array_distinct(F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
        lambda a, b: F.concat_ws(" ", a, b),
    ))
    sized = words.select("doc_id", "passage", pairs.alias("pairs")).withColumn("size", F.size("pairs"))
    # A match shares at least this part of the passage's own pairs.
    shared = F.size(F.filter("pairs", lambda pair: pair.isin(sorted({pair for _, some in table for pair in some}))))
    likely = sized.where(shared >= F.col("size") * (likeness / (2 - likeness)))
    scores = F.transform("templates", lambda template: F.struct(
        (2 * F.size(F.array_intersect("pairs", template["pairs"])) / (F.col("size") + F.size(template["pairs"]))).alias("score"),
        template["license"].alias("license"),
    ))
    return (
        likely.join(templates, "size").withColumn("best", F.array_max(scores)).where(F.col("best.score") >= likeness)
        .select("doc_id", "best.license", "best.score", "passage")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
