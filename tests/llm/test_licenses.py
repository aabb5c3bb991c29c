"""Test license matching against reference TF-IDF cosine similarity, and inheritance on a synthetic file tree."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tickloom.llm import licenses
from tickloom.llm.licenses import (
    LICENSE_KEYWORDS,
    RESERVED,
    TEMPLATES,
    UNKNOWN,
    scan_licenses,
)

SCHEMA = "doc_id long, repo string, path string, text string"
MIT = f"Copyright (c) 2031 Nobody\n\n{licenses.MIT_GRANT}\n\n{licenses.MIT_TERMS}"


def reference_best_match(text: str) -> tuple[float, str]:
    def count_terms(content: str) -> Counter:
        words = re.findall(r"[^\W_]+", content.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def tfidf(content: str) -> dict:
        vector = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in count_terms(content).items()
        }
        norm = math.hypot(*vector.values())
        return {term: weight / norm for term, weight in vector.items()}

    query = tfidf(text)
    return max(
        (sum(w * query.get(t, 0) for t, w in tfidf(template).items()), name)
        for name, template in TEMPLATES
    )


def test_every_template_contains_keyword_and_matches_itself(spark):
    assert all(
        any(keyword in template.lower() for keyword in LICENSE_KEYWORDS)
        for _, template in TEMPLATES
    )
    rows = [
        (i, str(i), "LICENSE", template) for i, (_, template) in enumerate(TEMPLATES)
    ]
    actual = scan_licenses(spark.createDataFrame(rows, SCHEMA)).sort("doc_id").collect()
    assert [(row.license, row.similarity) for row in actual] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


def test_similarity_matches_reference_cosine(spark):
    texts = [
        "This code is released under the MIT License",
        "licensed under the Apache Apache License 2.0",
    ]
    texts += ["a dog license"]
    files = spark.createDataFrame(
        [(i, "r", f"{i}.txt", text) for i, text in enumerate(texts)], SCHEMA
    )
    for row, text in zip(
        scan_licenses(files, min_similarity=0).sort("doc_id").collect(),
        texts,
        strict=True,
    ):
        similarity, name = reference_best_match(text)
        assert (row.license, row.similarity) == (
            name,
            pytest.approx(similarity, abs=1e-6),
        )


@pytest.mark.parametrize("margin", ["", " * "])
def test_multi_paragraph_header_is_scored_as_single_notice(spark, margin):
    conditions = re.split(r"(?<=[:.]) (?=Redistributions)", licenses.BSD_CONDITIONS)
    code = "\n\n".join(f"int step_{n}(void) {{ return {n}; }}" for n in range(300))
    rows = [(0, "r", "LICENSE", MIT)]
    for doc_id, clauses in (
        (2, conditions),
        (3, [*conditions, licenses.BSD_ENDORSEMENT]),
    ):
        header = "\n\n".join(
            [
                "Copyright 2031 Nobody\nAll rights reserved.",
                *clauses,
                licenses.BSD_DISCLAIMER,
            ]
        )
        comment = "".join(f"{margin}{line}\n" for line in header.splitlines())
        rows.append((doc_id, "r", f"src/bsd{doc_id}.c", f"/*\n{comment} */\n{code}"))
    actual = scan_licenses(spark.createDataFrame(rows, SCHEMA)).sort("doc_id").collect()
    assert [(row.license, row.similarity, row.origin) for row in actual[1:]] == [
        ("BSD-2-Clause", 1.0, "notice"),
        ("BSD-3-Clause", 1.0, "notice"),
    ]


def test_detects_notice_without_specific_keyword(spark):
    (row,) = scan_licenses(
        spark.createDataFrame([(1, "r", "a.c", licenses.BSD_DISCLAIMER)], SCHEMA)
    ).collect()
    similarity, name = reference_best_match(licenses.BSD_DISCLAIMER)
    assert (row.license, row.similarity) == (name, pytest.approx(similarity, abs=1e-6))


def test_ignores_incidental_license_name_fragments(spark):
    texts = ["Mit.", "Changes\n\nVersion 2.0\n\nAsk for permission first."]
    files = spark.createDataFrame(
        [(i, "r", f"{i}.txt", text) for i, text in enumerate(texts)], SCHEMA
    )
    assert [row.license for row in scan_licenses(files).collect()] == [None, None]


def test_search_finds_highest_scoring_paragraph_span(spark):
    rng = random.Random(5)
    content = " ".join(
        [
            licenses.MIT_GRANT,
            licenses.BSD_CONDITIONS,
            licenses.BSD_DISCLAIMER,
            licenses.APACHE_HEADER,
        ]
    )
    lines = content.replace(".", " ").splitlines()
    texts = []
    for start in range(0, len(lines) - 4, 2):
        texts.append(lines[start : start + 5])
        texts[-1].insert(rng.randrange(6), "an unrelated line of the source code")
    files = spark.createDataFrame(
        [(n, "r", f"{n}.c", "\n\n".join(text)) for n, text in enumerate(texts)], SCHEMA
    )
    for row, text in zip(
        scan_licenses(files, min_similarity=0.3).sort("doc_id").collect(),
        texts,
        strict=True,
    ):
        similarity, name = max(
            reference_best_match(" ".join(text[i:j]))
            for i, j in combinations(range(len(text) + 1), 2)
        )
        assert (row.license, row.similarity) == (
            name,
            pytest.approx(similarity, abs=1e-6),
        )


def test_files_inherit_from_nearest_license_file(spark):
    header = "".join(
        f"# {line}\n"
        for line in ["Copyright 2031 Nobody", *licenses.APACHE_HEADER.splitlines()]
    )
    clauses = [
        licenses.BSD_CONDITIONS,
        licenses.BSD_ENDORSEMENT,
        licenses.BSD_DISCLAIMER,
    ]
    bsd = "\n\n".join(["All rights reserved.", *clauses])
    file_tree = [
        ("one", "LICENSE", MIT, "MIT", "LICENSE", "license_file"),
        ("one", "src/deep/main.py", "print()", "MIT", "LICENSE", "inherited"),
        (
            "one",
            "src/license_check.py",
            "check_license()",
            "MIT",
            "LICENSE",
            "inherited",
        ),
        (
            "one",
            "src/own.py",
            f"{header}\nprint()",
            "Apache-2.0",
            "src/own.py",
            "notice",
        ),
        (
            "one",
            "src/reserved.py",
            "# All rights reserved.",
            "MIT",
            "LICENSE",
            "inherited",
        ),
        (
            "one",
            "vendor/COPYING.txt",
            bsd,
            "BSD-3-Clause",
            "vendor/COPYING.txt",
            "license_file",
        ),
        (
            "one",
            "./vendor//a/b.c",
            "",
            "BSD-3-Clause",
            "vendor/COPYING.txt",
            "inherited",
        ),
        ("one", "vendored/b.c", "", "MIT", "LICENSE", "inherited"),
        (
            "one",
            "vendor/x/Licence.md",
            "Ask us first.",
            UNKNOWN,
            "vendor/x/Licence.md",
            "license_file",
        ),
        ("one", "vendor/x/y.c", "", UNKNOWN, "vendor/x/Licence.md", "inherited"),
        ("two", "src/main.py", "You need a license to fish here.", None, None, "none"),
        (
            "two",
            "src/tag.c",
            "// SPDX-License-Identifier: GPL-2.0-only",
            "GPL-2.0",
            "src/tag.c",
            "notice",
        ),
        (
            "two",
            "page.txt",
            "Text. All rights reserved. Text.",
            RESERVED,
            "page.txt",
            "notice",
        ),
    ]
    files = spark.createDataFrame(
        [(i, *row[:3]) for i, row in enumerate(file_tree)], SCHEMA
    )
    actual = scan_licenses(files).sort("doc_id").collect()
    assert [(row.license, row.license_path, row.origin) for row in actual] == [
        row[3:] for row in file_tree
    ]


def test_restricted_files_are_not_classified_as_permissive(spark):
    gpl = licenses.GNU_HEADER.format(name="GNU General Public License", version="3")
    code = "".join(f"x{n} = {n}\n" for n in range(500)) + 'NAMES = [\n"MIT License",\n]'
    expected_by_text = {
        "SPDX-License-Identifier: SSPL-1.0": ("SSPL-1.0", []),
        "Licensed under CC BY-NC-SA 4.0": ("CC-BY-NC-SA-4.0", []),
        "This work is licensed under CC BY-NC-ND 4.0.": ("CC-BY-NC-ND-4.0", []),
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": ("LGPL-2.0", []),
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": ("MPL-1.1", []),
        f"{gpl.replace('This program', 'Foo')}\n{code}": ("GPL-3.0", ["MIT"]),
        "SPDX-License-Identifier: Elastic-2.0": (UNKNOWN, []),
        f"SPDX-License-Identifier: LicenseRef-Private\n{code}": (UNKNOWN, ["MIT"]),
        "Licensed under the terms agreed with each customer.": (UNKNOWN, []),
        "Licensed under the Apache License, Version 1.1": (UNKNOWN, []),
        "This work is licensed under CC BY-NC 3.0": (UNKNOWN, []),
    }
    rows = [
        (-1, "r", "LICENSE", MIT),
        *((n, "r", f"src/{n}.py", text) for n, text in enumerate(expected_by_text)),
    ]
    actual = (
        scan_licenses(spark.createDataFrame(rows, SCHEMA)).sort("doc_id").collect()[1:]
    )
    assert [(row.license, row.other_licenses, row.origin) for row in actual] == [
        (*v, "notice") for v in expected_by_text.values()
    ]


def test_full_table_detects_notices_at_any_position(spark, shared_tables, corpus):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": RESERVED,
    }
    documents = spark.read.parquet(f"{shared_tables}/documents.parquet")
    files = documents.withColumns(
        {"repo": F.col("source"), "path": F.col("doc_id").cast("string")}
    )
    actual = {row.doc_id: row.license for row in scan_licenses(files).collect()}
    for doc_id, text in corpus.items():
        if declared_licenses := {
            name for notice, name in notices.items() if notice in (text or "")
        }:
            assert actual[doc_id] in declared_licenses
        elif not re.search("(?i)licen|reserved", text or ""):
            assert actual[doc_id] is None


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "LICENSE-B", "MIT License"),
        (2, None, "LICENSE-A", "MIT License"),
        (3, None, None, None),
        (3, None, None, None),
        (
            None,
            "r",
            "long.txt",
            "Some words. " * 100_000 + "Licensed under the ISC License.",
        ),
        (4, "r", "a/LICENSE", None),
    ]
    files = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{SCHEMA}, license int, own int"
    )
    assert [
        (row.doc_id, row.license, row.license_path)
        for row in scan_licenses(files).sort("doc_id").collect()
    ] == [
        (None, "ISC", "long.txt"),
        (1, "MIT", "LICENSE-B"),
        (2, "MIT", "LICENSE-A"),
        (3, "MIT", "LICENSE-A"),
        (3, "MIT", "LICENSE-A"),
        (4, UNKNOWN, "a/LICENSE"),
    ]
    assert scan_licenses(files.limit(0)).collect() == []
