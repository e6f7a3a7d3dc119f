"""Which licence covers each file of a source tree.

Every line of a file that shares a telling term with a licence template is compared with
the templates by the cosine of sparse TF-IDF vectors.  A file without a notice of its own
takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sagebrush.llm.batches import map_batches
from sagebrush.session import materialize

#: Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0 Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Cosine from which a line counts as a notice.
CLOSE = 0.6
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"

_TERM = re.compile(r"\w[\w.-]*\w|\w")


class Templates:
    def __init__(self, templates: dict[str, str]):
        terms = {name: Counter(_TERM.findall(text.lower())) for name, text in templates.items()}
        held = Counter(term for counts in terms.values() for term in counts)
        self.weight = {term: 1 + math.log((1 + len(terms)) / (1 + n)) for term, n in held.items()}
        self.unknown = 1 + math.log(1 + len(terms))
        self.vectors = {name: self.vector(counts) for name, counts in terms.items()}
        # A line this close to a template shares one of its rarer terms.
        rare = sorted(term for term, n in held.items() if n <= 2 and not term.isdigit() and len(term) > 2)
        self.telling = re.compile("|".join(map(re.escape, rare)) or r"(?!)", re.IGNORECASE)

    def vector(self, counts: Counter) -> dict[str, float]:
        values = {term: n * self.weight.get(term, self.unknown) for term, n in counts.items()}
        length = math.sqrt(sum(value * value for value in values.values())) or 1.0
        return {term: value / length for term, value in values.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The closest template over all lines, and its cosine."""
        best = (None, 0.0)
        for line in dict.fromkeys((text or "").split("\n")):
            if self.telling.search(line):
                found = self.vector(Counter(_TERM.findall(line.lower())))
                for name, vector in self.vectors.items():
                    cosine = sum(value * found.get(term, 0.0) for term, value in vector.items())
                    if cosine > best[1] + 1e-12:
                        best = (name, cosine)
        return best if best[1] >= CLOSE else (None, best[1])


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``inherited_from`` (a directory, or null for
    a notice in the file itself) of every file (``path``, ``text``).

    ``license`` is null if neither the file nor a directory above it has one.  A null
    text has no notice; a null path inherits nothing.  Repeated rows stay.
    """
    def match(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = Templates(templates)
        found = [known.best(text) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([name for name, _ in found], pa.string()),
                                           pa.array([cosine for _, cosine in found], pa.float64())],
                                          ["path", "license", "cosine"])

    own = materialize(map_batches(files.select("path", "text"), match, "path string, license string, cosine double"),
                      "own-licenses")
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")
    # One licence for each directory, the closest; the first name on a tie.
    held = (own.where(F.element_at(parts, -1).rlike(LICENSE_FILE) & F.col("license").isNotNull())
            .groupBy(directory.alias("above"))
            .agg(F.max_by("license", F.struct("cosine", "license")).alias("given")))
    # Each directory, rather than each file, looks up its ancestors.
    depth = F.explode(F.sequence(F.lit(0), F.when(F.col("directory") == "", 0).otherwise(F.size(F.split("directory", "/")))))
    above = (own.where("path is not null and license is null").select(directory.alias("directory")).distinct()
             .withColumn("depth", depth)
             .withColumn("above", F.array_join(F.slice(F.split("directory", "/"), 1, F.col("depth")), "/")))
    nearest = (above.join(held, "above").groupBy("directory")
               .agg(F.max_by(F.struct("above", "given"), "depth").alias("nearest")))
    return (own.withColumn("directory", F.when(F.col("license").isNull(), directory))
            .join(nearest, "directory", "left")
            .select("path", F.coalesce("license", "nearest.given").alias("license"), "cosine",
                    F.col("nearest.above").alias("inherited_from")))
