"""Detect the licence of every file in a source tree.

Licence files and in-file notices are matched against templates by cosine similarity of sparse TF-IDF vectors. A notice
is any contiguous span of sentences and lines, from a one-line tag to a multi-paragraph header. A file without its own
notice inherits from the licence file in its nearest ancestor directory. A false permissive match is worse than no
match, so text that looks like a licence but matches no template is reported as ``NOASSERTION``.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import WorkerCache
from tickloom.runtime import get_shared_dir

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.+-]*?)?(\.(txt|md|rst|lesser))?$"
)
CODE_FILE = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|scala|sh|ts|xml|ya?ml)$"
# "Version 2.0" and the German "Mit." resemble licence names by chance. To avoid false positives, a passage that shares
# only a few words with a template must also contain one of these keywords.
MIN_SHARED_WORDS = 4
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc0",
)
SENTENCE_BREAK = re.compile(r"[.!?]\s|\n")
WORD = re.compile(r"[^\W_]+")
# Phrases that indicate a licence declaration, matched against lower-case tokens.
SPDX_TAG = "spdx license identifier"
DECLARATION = re.compile(
    rf"\b({SPDX_TAG}|licensed under|(released|distributed) under( \w+){{0,8}} license)\b"
)
# Modifiers that indicate a different licence but barely affect cosine similarity.
MODIFIERS = re.compile(
    r"\b(?:affero|lesser|library general|nc|nd|sa|non ?commercial|no ?deriv\w*|share ?alike)\b"
)
# At or above this similarity, a passage counts as a match even if the text contains a better one.
HIGH_CONFIDENCE_SIMILARITY = 0.8

RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "NOASSERTION"

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# SPDX identifiers of common licences, mapped to the names used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "SSPL-1.0": ["Server Side Public License, version 1"],
}
# (licence identifier, template text) pairs: published texts and headers, common one-line notices, and SPDX tags.
TEMPLATES = (
    (
        "AGPL-3.0",
        GNU_HEADER.format(name="GNU Affero General Public License", version="3"),
    ),
    ("Apache-2.0", APACHE_HEADER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", GNU_HEADER.format(name="GNU General Public License", version="2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", GNU_HEADER.format(name="GNU General Public License", version="3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("ISC", ISC_GRANT),
    (
        "LGPL-2.0",
        GNU_HEADER.format(name="GNU Library General Public License", version="2"),
    ),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    (
        "LGPL-2.1",
        GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    ),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    (
        "LGPL-3.0",
        GNU_HEADER.format(name="GNU Lesser General Public License", version="3"),
    ),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_TERMS}"),
    ("MPL-2.0", MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (RESERVED, "All rights reserved."),
    *(
        (license_id, prefix + name)
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in (
            "",
            "Licensed under the ",
            "Released under the ",
            "This work is licensed under the ",
        )
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ),
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``repo``, slash-separated ``path``, ``text``).

    Returns ``doc_id``, ``repo``, ``path``, ``license``, its cosine ``similarity``, ``license_path`` (the declaring
    file) and ``origin``: ``license_file``, ``notice``, ``inherited``, or ``none`` when the licence is null. A licence
    file that matches no template is ``NOASSERTION`` and still overrides those in parent directories. A bare "All rights
    reserved" applies only when there is no licence to inherit. Ties are broken by licence name, then by path.

    A file that declares an unknown licence, or a known one with a different version or modifier, is ``NOASSERTION``
    and inherits nothing. If a file declares several licences, the earliest is used, so a header takes precedence over
    later mentions; ``other_licenses`` lists the rest.

    Null and empty texts declare no licence, and texts are searched in full regardless of length. A null ``repo`` is
    treated as a separate repository and a null ``path`` as a file in the root. Duplicate rows each get a result, other
    columns are ignored, and empty input returns no rows.
    """
    get_shared_dir(files.sparkSession)
    index = WorkerCache(files.sparkSession, TemplateIndex, templates)

    @F.arrow_udf("struct<license: string, similarity: double, others: array<string>>")
    def detect_license(texts: pa.Array) -> pa.Array:
        fields = {
            "license": pa.string(),
            "similarity": pa.float64(),
            "others": pa.list_(pa.string()),
        }
        return pa.array(
            [index.get().stated(text.as_py() or "", min_similarity) for text in texts],
            pa.struct(fields),
        )

    path = F.coalesce("path", F.lit(""))
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    scanned_files = files.select(
        "doc_id",
        "repo",
        "path",
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))).alias(
            "folders"
        ),
        (path.rlike(LICENSE_FILE) & ~path.rlike(CODE_FILE)).alias("is_license_file"),
        detect_license("text").alias("stated"),
    )
    matched_license = F.struct(
        (F.col("stated.license") == RESERVED).cast("int").alias("weakness"),
        (-F.col("stated.similarity")).alias("distance"),
        "stated.license",
        "stated.similarity",
        F.col("path").alias("license_path"),
    )
    unknown_license = F.struct(
        F.lit(2).alias("weakness"),
        F.lit(0.0).alias("distance"),
        F.lit(UNKNOWN).alias("license"),
        F.lit(None).cast("double").alias("similarity"),
        F.col("path").alias("license_path"),
    )
    has_match = F.col("stated.license").isNotNull()
    file_licenses = (
        scanned_files.withColumn(
            "own",
            F.when(has_match, matched_license).when(
                F.col("is_license_file"), unknown_license
            ),
        )
        .withColumns(
            {
                "directory": F.struct("repo", "folders"),
                "other_licenses": F.col("stated.others"),
            }
        )
        .drop("stated", "folders")
        .checkpoint()
    )

    # Look up ancestors per directory, not per file. The inputs to both joins are checkpointed so that AQE can split
    # skewed partitions, such as the root of a huge repository or a directory that contains most of the files.
    directory_licenses = (
        file_licenses.filter(F.col("is_license_file"))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("inherited"))
        .checkpoint()
    )
    inherited_licenses = (
        file_licenses.select("directory")
        .distinct()
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size("directory.folders")))
        )
        .withColumn(
            "ancestor",
            F.struct(
                "directory.repo",
                F.slice("directory.folders", 1, "depth").alias("folders"),
            ),
        )
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
        .checkpoint()
    )
    own, inherited = F.col("own"), F.col("inherited")
    use_own_license = (
        F.col("is_license_file")
        | inherited.isNull()
        | (own["weakness"] <= inherited["weakness"])
    )
    origin = (
        F.when(own.isNull() & inherited.isNull(), "none")
        .when(F.col("is_license_file"), "license_file")
        .when(use_own_license, "notice")
        .otherwise("inherited")
    )
    return (
        file_licenses.join(inherited_licenses, "directory", "left")
        .withColumns(
            {
                "chosen": F.when(use_own_license, own).otherwise(inherited),
                "origin": origin,
            }
        )
        .select(
            "doc_id",
            "repo",
            "path",
            "chosen.license",
            "chosen.similarity",
            "chosen.license_path",
            "origin",
            F.coalesce("other_licenses", F.array()).alias("other_licenses"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def _extract_modifiers(words: Sequence[str]) -> set[str]:
    return {
        modifier.replace(" ", "")[:7] for modifier in MODIFIERS.findall(" ".join(words))
    }


class Match(NamedTuple):
    """A passage that matches a template, spanning the word offsets ``[start, end)``."""

    start: int
    end: int
    license: str
    similarity: float


class TemplateIndex:
    """Inverted index of the templates' L2-normalised sparse TF-IDF vectors.

    Terms are unigrams and bigrams, weighted by (1 + ln count) times IDF. IDF is computed from the templates alone, so a
    file's result does not depend on other files.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        tokenized = [
            (license_id, _tokenize(text)) for license_id, text in sorted(templates)
        ]
        term_counts = [Counter(chain(words, pairwise(words))) for _, words in tokenized]
        self.licenses = [license_id for license_id, _ in tokenized]
        self.modifiers = defaultdict(set)
        for license_id, words in tokenized:
            self.modifiers[license_id] |= _extract_modifiers(words)
        self.needed_words = np.array(
            [min(len(set(words)), MIN_SHARED_WORDS) for _, words in tokenized]
        )
        self.unseen_idf = 1 + math.log(1 + len(tokenized))
        self.idf = {
            term: self.unseen_idf - math.log(1 + df)
            for term, df in Counter(chain(*term_counts)).items()
        }
        postings = defaultdict(list)
        for template_id, counts in enumerate(term_counts):
            vector = {
                term: (1 + math.log(count)) * self.idf[term]
                for term, count in counts.items()
            }
            norm = math.hypot(*vector.values())
            for term, weight in vector.items():
                postings[term].append((template_id, weight / norm))
        self.postings = {term: np.array(entries) for term, entries in postings.items()}

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each template's dot product with a passage, its norm over the shared terms, and the passage's norm.

        The shared-term norm is -1 where the overlap is small enough to be coincidental.
        """
        counts = Counter(chain(words, pairwise(words)))
        shared_terms = [term for term in counts if term in self.idf]
        weights = [
            (1 + math.log(counts.pop(term))) * self.idf[term] for term in shared_terms
        ]
        unseen_sum_sq = sum(
            n_terms * (1 + math.log(count)) ** 2
            for count, n_terms in Counter(counts.values()).items()
        )
        norm = math.hypot(*weights, self.unseen_idf * math.sqrt(unseen_sum_sq))
        if not shared_terms:
            return np.zeros(len(self.licenses)), np.full(len(self.licenses), -1.0), norm
        postings = [self.postings[term] for term in shared_terms]
        entries = np.concatenate(postings)
        template_ids = entries[:, 0].astype(int)
        template_weights = entries[:, 1]
        sizes = [len(posting) for posting in postings]
        dot_products = np.bincount(
            template_ids,
            template_weights * np.repeat(weights, sizes),
            len(self.licenses),
        )
        shared_norms = np.sqrt(
            np.bincount(
                template_ids, template_weights * template_weights, len(self.licenses)
            )
        )
        text = " ".join(words)
        if not any(keyword in text for keyword in LICENSE_KEYWORDS):
            is_unigram = np.repeat(
                [isinstance(term, str) for term in shared_terms], sizes
            )
            shared_norms[
                np.bincount(template_ids, is_unigram, len(self.licenses))
                < self.needed_words
            ] = -1
        return dot_products, shared_norms, norm

    def stated(
        self, text: str, min_similarity: float
    ) -> tuple[str, float | None, list[str]] | None:
        """Return the first licence declared in ``text``, its cosine similarity, and any other declared licences."""
        words, matches = _tokenize(text), []
        if (
            words
            and self.licenses
            and round(self.compare(words)[1].max(), 6) >= min_similarity
        ):
            lengths = (
                len(_tokenize(sentence)) for sentence in SENTENCE_BREAK.split(text)
            )
            offsets = [0, *accumulate(length for length in lengths if length)]
            pending_spans = [(0, len(words))]
            while pending_spans:
                start, end = pending_spans.pop()
                threshold = (
                    max(min_similarity, HIGH_CONFIDENCE_SIMILARITY)
                    if matches
                    else min_similarity
                )
                span_offsets = offsets[
                    bisect_left(offsets, start) : bisect_left(offsets, end) + 1
                ]
                if start < end and (
                    match := self.best_match(words, span_offsets, threshold)
                ):
                    is_consistent = self._fits(
                        match.license, words[match.start : match.end]
                    )
                    matches.append(
                        match if is_consistent else match._replace(license=UNKNOWN)
                    )
                    pending_spans += (
                        []
                        if match.license == RESERVED
                        else [(start, match.start), (match.end, end)]
                    )

        license_matches = sorted(
            match for match in matches if match.license != RESERVED
        )
        if license_matches and SPDX_TAG not in " ".join(
            words[: license_matches[0].start]
        ):
            license_id, similarity = license_matches[0][2:]
        elif license_matches or (
            "licen" in text.lower() and DECLARATION.search(" ".join(words))
        ):
            license_id, similarity = UNKNOWN, None
        elif matches:
            license_id, similarity = matches[0][2:]
        else:
            return None
        return (
            license_id,
            similarity,
            sorted(
                {match.license for match in license_matches} - {license_id, UNKNOWN}
            ),
        )

    def _fits(self, license_id: str, passage: Sequence[str]) -> bool:
        """Check that any SPDX tag, version and modifiers in a passage are consistent with the licence."""
        text = " ".join(passage)
        version = re.search(r"-(\d)\.(\d)$", license_id)
        cited_version = re.search(r"\bv?(\d)\b(?: (\d)\b)?", text)
        is_same_version = (
            not version
            or not cited_version
            or cited_version.groups("0") == version.groups()
        )
        is_same_tag = (
            SPDX_TAG not in text
            or " ".join([SPDX_TAG, *_tokenize(license_id), ""]) in f"{text} "
        )
        return (
            is_same_tag
            and is_same_version
            and _extract_modifiers(passage) <= self.modifiers[license_id]
        )

    def best_match(
        self, words: list[str], offsets: list[int], min_similarity: float
    ) -> Match | None:
        """Return the best-matching span of consecutive sentences, or None if no span reaches ``min_similarity``.

        ``offsets`` holds the sentence boundaries to search, and spans may have any length. Each span is scored by its
        most similar template, and any licence takes precedence over a bare "All rights reserved".

        The search uses branch and bound over ranges of first and last sentences. Within those ranges, the longest span
        has the largest dot product and the shortest has the smallest norm. Similarity is also bounded by the template's
        norm over the terms in the longest span. Pruning therefore never discards the best match, and most texts are
        rejected at the first step.
        """

        @lru_cache(maxsize=4096)
        def compare_span(first: int, last: int) -> tuple[np.ndarray, np.ndarray, float]:
            return self.compare(words[offsets[first] : offsets[last + 1]])

        def enqueue(first_lo: int, first_hi: int, last_lo: int, last_hi: int) -> None:
            first_hi = min(first_hi, last_hi)
            last_lo = max(last_lo, first_lo)
            dot_products, bounds, _ = compare_span(first_lo, last_hi)
            if first_hi <= last_lo:
                _, _, min_norm = compare_span(first_hi, last_lo)
                bounds = np.minimum(bounds, dot_products / min_norm)
            best_idx = bounds.round(9).argmax()
            if (bound := round(float(bounds[best_idx]), 6)) >= min_similarity:
                heapq.heappush(
                    queue,
                    (
                        -bound,
                        self.licenses[best_idx],
                        first_lo,
                        first_hi,
                        last_lo,
                        last_hi,
                    ),
                )

        queue = []
        matches = set()
        threshold = min_similarity
        enqueue(0, len(offsets) - 2, 0, len(offsets) - 2)
        while queue and -queue[0][0] >= threshold:
            neg_bound, license_id, first_lo, first_hi, last_lo, last_hi = heapq.heappop(
                queue
            )
            if first_lo == first_hi and last_lo == last_hi:
                # For a single span, the upper bound equals its cosine similarity.
                matches.add(
                    Match(
                        offsets[first_lo], offsets[last_hi + 1], license_id, -neg_bound
                    )
                )
                if license_id != RESERVED:
                    threshold = -neg_bound
            elif first_hi - first_lo >= last_hi - last_lo:
                mid = (first_lo + first_hi) // 2
                enqueue(first_lo, mid, last_lo, last_hi)
                enqueue(mid + 1, first_hi, last_lo, last_hi)
            else:
                mid = (last_lo + last_hi) // 2
                enqueue(first_lo, first_hi, last_lo, mid)
                enqueue(first_lo, first_hi, mid + 1, last_hi)
        return min(
            matches,
            key=lambda match: (match.license == RESERVED, -match.similarity, match),
            default=None,
        )
