"""Licences of files: sparse TF-IDF cosine to templates, then inheritance from the nearest directory.

A file's own licence is the one its SPDX identifier names. Without one it is the template closest to the whole
text, if that is a licence file, else to a comment or paragraph about a licence, else to a single line that names a
licence or a copyright: the larger part tells versions apart that stand on another line. Licences of licence
files also hold for everything in and below their directory, unless a file, or a licence file further down,
states another.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presslake.session import materialize

# Licences by SPDX id, with the notice that files carry.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 license, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# The notices that the GNU licences ask every source file to carry.
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of "
    "the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>.",
)
_GNU = [
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
]
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
     "agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
     "ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((key, " ".join(_GNU_HEADER[:n]).format(work=work, name=name, version=version)) for key, work, name, version in _GNU for n in (1, 2)),
]
SPDX = r"(?i)SPDX-License-Identifier:\s*([a-z0-9.+:()-]+(?:[ \t]+(?:and|or|with)[ \t]+[a-z0-9.+:()-]+)*)"
BLOCK = r"(?i)licen[sc]e|copyright|public domain|redistribut|permission (is|to) "
COMMENT = r"/\*[\s\S]*?\*/|<!--[\s\S]*?-->"
STATEMENT = r"(?i)licen[sc]e|copyright|public domain|spdx"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)[^/]*$"
WORD = "[a-z]+|[0-9]+"


def license_templates(spark: SparkSession) -> DataFrame:
    """The notices and headers above and the full licence texts as a table of ``license`` and ``notice``."""
    texts = [(t.name.removesuffix(".txt"), t.read_text("utf-8")) for t in resources("presslake.llm").joinpath("license_texts").iterdir()]
    return spark.createDataFrame([*TEMPLATES.items(), *HEADERS, *sorted(texts)], "license string, notice string")


def _weights(rows: DataFrame, key: str, text: str, idf: DataFrame) -> DataFrame:
    """TF-IDF weights of each row's words, of unit length: key, word, value. Unknown words count as rare."""
    words = rows.select(key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy(key, "word").count().join(F.broadcast(idf), "word", "left")
    value = F.col("count") * F.coalesce("idf", F.lit(3.0))
    norm = F.sqrt(F.sum(value * value).over(Window.partitionBy(key)))
    return counts.select(key, "word", (value / norm).alias("value"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``path``, ``license``, ``evidence``, ``score`` and ``stated_in`` for every file.

    ``files`` has ``path`` and ``text``; ``templates`` has ``license`` and ``notice``, any number for each licence, and is
    small, since it is broadcast. Identifiers of SPDX are given as they stand in the file, with a score of 1.
    ``evidence`` is ``stated`` when the file's own text names the licence, ``inherited`` when the nearest
    directory with a licence file does, else ``none``. Of equal scores the first licence by name wins, and of several
    licence files in one directory the closest match, then the first path. Null texts state nothing; rows
    without a path inherit nothing; repeated rows give repeated results.
    """
    templates = templates.distinct().withColumn("template", F.xxhash64("license", "notice"))
    notices = templates.select("template", F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(WORD), F.lit(0))).alias("word"))
    size = F.lit(templates.count())
    idf = notices.distinct().groupBy("word").agg(F.log(1 + size / F.count("*")).alias("idf"))

    text = F.col("text")
    blocks = F.concat(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), F.split(text, r"\n\s*\n"))
    parts = [  # from the strongest evidence to the weakest
        F.when(text.rlike(SPDX), F.array(F.regexp_extract(text, SPDX, 1))),
        F.when(F.col("path").rlike(LICENSE_FILE), F.array(text)),
        F.when(text.rlike(BLOCK), F.filter(blocks, lambda block: block.rlike(BLOCK))),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(STATEMENT)),
    ]
    parts = F.array(*(F.struct(F.lit(n).alias("kind"), part.alias("parts")) for n, part in enumerate(parts)))
    parts = files.where("path is not null").select("path", F.inline(parts)).select("path", "kind", F.explode("parts").alias("part"))
    parts = materialize(parts.distinct().withColumn("key", F.md5("part")), "license_statements")
    distinct = parts.where("kind > 0").select("key", "part").distinct()  # a notice that many files repeat is compared once

    known = _weights(templates, "template", "notice", idf).withColumnRenamed("value", "weight")
    known = known.join(F.broadcast(templates.select("template", "license")), "template")
    scores = _weights(distinct, "key", "part", idf)
    scores = scores.join(F.broadcast(known), "word").groupBy("key", "template", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("score"))
    best = scores.where(F.col("score") >= min_score).groupBy("key").agg(
        F.min(F.struct((-F.round("score", 9)).alias("less"), "license")).alias("best")
    )
    named = parts.where("kind = 0").select("path", "kind", F.struct(F.lit(-1.0).alias("less"), F.col("part").alias("license")).alias("best"))
    stated = parts.where("kind > 0").select("path", "kind", "key").join(best, "key").select("path", "kind", "best").union(named)
    stated = stated.groupBy("path").agg(F.min(F.struct("kind", "best")).getField("best").alias("best"))
    stated = materialize(stated.select("path", "best.license", (-F.col("best.less")).alias("score")), "stated_licenses")

    holders = stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
    holders = holders.agg(F.min(F.struct((-F.col("score")).alias("less"), "path", "license")).alias("holder"))
    folders = files.select(_directory(F.col("path")).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = folders.withColumn("above", F.explode(F.array_distinct(above))).join(holders, "above")
    nearest = nearest.groupBy("folder").agg(F.max_by("holder", F.length("above")).alias("holder"))

    rows = files.select("path", _directory(F.col("path")).alias("folder")).join(stated, "path", "left").join(nearest, "folder", "left")
    own = F.col("license").isNotNull()
    return rows.select(
        "path",
        F.coalesce("license", "holder.license").alias("license"),
        F.when(own, "stated").when(F.col("holder").isNotNull(), "inherited").otherwise("none").alias("evidence"),
        F.coalesce("score", -F.col("holder.less")).alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("holder.path")).alias("stated_in"),
    )
