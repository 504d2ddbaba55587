"""Licences of source files: what a file says itself, or what the nearest directory above says.

Texts are compared with templates by the cosine of their TF-IDF vectors. Templates are the full
texts in the folder ``licenses``, the notices by which licences are applied to a file, and the
names of licences. Words that no template has count in a text's length, so prose that merely
speaks of a licence is far from all of them. A file without a match of its own takes the licence of
the nearest directory above it that has a licence file. Files join on the directories above them,
whose number a path's depth bounds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .saving import saved

#: Full texts by SPDX identifier, one file each.
TEXTS = Path(__file__).with_name("licenses")

#: Names by SPDX identifier. The first ones are those of a licence family without a version.
NAMES = {
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPLv3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License, version 1.0"],
    "Artistic-1.0-Perl": ["Artistic License"],
    "Artistic-2.0": ["Artistic License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0"],
}
#: Words of the Creative Commons licences that come in all versions from 2.0 on.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-ND": "Attribution NoDerivatives",
           "BY-NC": "Attribution NonCommercial", "BY-NC-SA": "Attribution NonCommercial ShareAlike",
           "BY-NC-ND": "Attribution NonCommercial NoDerivatives"}

#: Notices for the head of a file, as the licences themselves word them.
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
             "received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")
GNU_NOTICES = {"GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
               "LGPL-2.1": ("GNU Lesser General Public License", "2.1"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
               "AGPL-3.0": ("GNU Affero General Public License", "3")}
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                  "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                  "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                  "specific language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}

MIN_COSINE = 0.65
_SPEAKS_OF = r"(?i)licen[cs]e|redistribut|permission|creative commons|\bcc[ -]by|\bcc0|spdx|\b[al]?gpl"
_LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.-][^/]*)?$"
_TOKEN = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_VERSION = re.compile(r"\b(?:version|v\.?) ?(\d+(?:\.\d+)*)|\b(\d+(?:\.\d+)+)\b")
_IDENTIFIER = re.compile(r"spdx-license-identifier:|(?<=\d)-(?:or-later|only)\b")
_COMMENT = re.compile(r"\s*(?:#|//|/?\*|--|;|%|<!--)")
_UNDER = re.compile(r"(?i)\bunder\b(.*?)(?=[;(]|\. |$)")
_COPYRIGHT = re.compile(r"^\W*(?:copyright\b|\(c\)|©)")


def licence_templates() -> list[tuple[str, str]]:
    """All templates as (SPDX identifier, text)."""
    commons = [(f"CC-{short}-{v}", name) for short, words in COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0")
               for name in (f"CC {short} {v}", f"CC-{short}-{v}", f"Creative Commons {words} {v}")]
    named = [(i, name) for i, names in NAMES.items() for name in (*names, *([] if i.endswith("-or-later") else [i]))] + commons
    applied = [(i, f"This work is licensed under the terms of the {name}") for i, name in named]
    gnu = [(i, form.format(name=name, version=version)) for i, (name, version) in GNU_NOTICES.items() for form in (_GNU, _GNU + _GNU_REST)]
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return [*texts, *NOTICES.items(), *gnu, *named, *applied]


def words_of(text: str) -> Counter[str]:
    """Words of a text with their counts. 'Version 2.0', 'v. 2' and '2.0' are one word; lines
    that name a copyright holder are left out, as they differ from file to file."""
    lines = [line for line in text.lower().replace("licence", "license").split("\n") if not _COPYRIGHT.match(line)]
    numbered = _VERSION.sub(lambda m: "v" + re.sub(r"(\.0)+$", "", m[1] or m[2]), _IDENTIFIER.sub(" ", " ".join(lines)))
    return Counter(_TOKEN.findall(numbered))


class TemplateIndex:
    """Unit TF-IDF vectors of the templates, by word.

    A word's weight falls with the number of long templates that have it: these are written in the
    common words of legal prose. Unknown words weigh most.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        counted = [(name, words_of(text)) for name, text in templates]
        long = [c for _, c in counted if len(c) > 20]
        seen = Counter(word for c in long for word in c)
        self.unknown = math.log(2 + len(long))
        self.idf = {word: math.log((2 + len(long)) / (1 + seen[word])) for _, c in counted for word in c}
        self.names = [name for name, _ in counted]
        self.weights: dict[str, list[tuple[int, float]]] = {}
        for number, (_, c) in enumerate(counted):
            for word, weight in self.vector(c).items():
                self.weights.setdefault(word, []).append((number, weight))

    def vector(self, counts: Counter[str]) -> dict[str, float]:
        weights = {w: (1 + math.log(n)) * self.idf.get(w, self.unknown) for w, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()} if norm else {}

    def closest(self, text: str) -> tuple[str | None, float]:
        """The template closest to ``text`` and its cosine; of equal ones the first by name."""
        cosines = [0.0] * len(self.names)
        for word, weight in self.vector(words_of(text)).items():
            for number, other in self.weights.get(word, ()):
                cosines[number] += weight * other
        best = min(range(len(cosines)), key=lambda i: (-round(cosines[i], 9), self.names[i]), default=None)
        return (None, 0.0) if best is None or not cosines[best] else (self.names[best], cosines[best])

    def match(self, text: str, min_cosine: float) -> tuple[str | None, float | None]:
        """The licence that ``text`` states: as a whole, else in a paragraph, else in a line, else
        in what follows the word "under" in a line.

        The widest unit with a match decides, since a notice's first line may lack the version.
        """
        speaks = re.compile(_SPEAKS_OF)
        lines = text.split("\n")
        # A comment and the code below it are two paragraphs.
        blocks = groupby(lines, lambda line: (bool(line.strip()), bool(_COMMENT.match(line))))
        paragraphs = ["\n".join(block) for (filled, _), block in blocks if filled]
        for units in ([text], paragraphs, lines, [part for line in lines for part in _UNDER.findall(line)]):
            found = [self.closest(unit) for unit in dict.fromkeys(units) if speaks.search(unit)]
            name, cosine = max(found, key=lambda x: x[1], default=(None, 0.0))
            if cosine >= min_cosine:
                return name, cosine
        return None, None


def scan(files: DataFrame, templates: Iterable[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every file of ``files`` (``repo``, ``path``, ``text`` and any other column).

    Returns the columns of ``files`` but ``text``, with ``license`` (null: none found), ``cosine`` of its
    match, and ``found_in``: 'file', or the directory it is inherited from ('' is the root). Given
    columns of these three names are replaced. If a directory has several licence files, the closest
    match counts. Null and empty texts match nothing, files without a repo or path inherit nothing,
    repeated rows get a result each, and an empty table gives an empty result. ``templates`` are
    pairs of a licence's identifier and a text; by default those of ``licence_templates``.
    """
    kept = [c for c in files.columns if c not in ("text", "license", "cosine", "found_in")]
    index = files.sparkSession.sparkContext.broadcast(TemplateIndex(licence_templates() if templates is None else templates))
    # Given columns travel in one struct, so that no name can clash with those used here.
    rows = files.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("given"), "repo", "path",
                        F.when(F.col("text").rlike(_SPEAKS_OF), F.col("text")).alias("text"))
    found = [T.StructField("own", T.StringType()), T.StructField("cosine", T.DoubleType())]
    schema = T.StructType([*rows.schema.fields[:-1], *found])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [index.value.match(text.as_py(), min_cosine) if text.is_valid else (None, None) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in own], pa.string()), pa.array([x[1] for x in own], pa.float64())],
                names=schema.names)

    # Saved without texts: what follows reads it three times.
    matched = saved(rows.mapInArrow(match, schema).withColumn("dir", F.regexp_replace("path", "/?[^/]*$", "")), "licenses")
    stated = (matched.where(F.col("own").isNotNull() & F.col("path").rlike(_LICENSE_FILE))
              .groupBy("repo", F.col("dir").alias("above")).agg(F.max(F.struct("cosine", "own")).alias("stated")))
    # Inheritance is worked out per directory, of which there are far fewer than files.
    parts = F.split("dir", "/")
    above = F.when(F.col("dir") == "", F.array(F.lit(""))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    dirs = matched.select("repo", "dir").where("repo is not null and dir is not null").distinct()
    nearest = (dirs.select("repo", "dir", F.explode(above).alias("above")).join(stated, ["repo", "above"]).groupBy("repo", "dir")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated")).alias("near")))
    own = F.col("own").isNotNull()
    return matched.join(nearest, ["repo", "dir"], "left").select(
        *[F.col("given").getField(c).alias(c) for c in kept], F.coalesce("own", "near.stated.own").alias("license"),
        F.when(own, F.col("cosine")).otherwise(F.col("near.stated.cosine")).alias("cosine"),
        F.when(own, F.lit("file")).otherwise(F.col("near.above")).alias("found_in"))
