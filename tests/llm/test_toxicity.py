"""Test lexicon matching against a reference edit distance, context scoring, and accuracy on held-out labels."""

from __future__ import annotations

import re
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import toxicity
from tickloom.llm.toxicity import (
    LexiconAutomaton,
    TermMatcher,
    ToxicityModel,
    allowed_edits,
    document_toxicity,
    score_toxicity,
    train_toxicity_model,
)

DOCUMENTS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    """Return the edit distance, counting insertions, deletions, substitutions and adjacent transpositions."""
    table = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source):
        row = [i + 1]
        for j, target_char in enumerate(target):
            costs = [
                table[i][j] + (source_char != target_char),
                table[i][j + 1] + 1,
                row[j] + 1,
            ]
            if i and j and (source[i - 1], source_char) == (target_char, target[j - 1]):
                costs.append(table[i - 1][j - 1] + 1)
            row.append(min(costs))
        table.append(row)
    return table[-1][-1]


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=3, max_size=12), max_size=12),
    st.lists(st.text("aabbz", max_size=13), max_size=30),
)
def test_automaton_finds_exactly_the_terms_within_allowed_edits(terms, words):
    automaton = LexiconAutomaton(dict.fromkeys(terms, 1.0))
    words = [*words, *(term[0] + term[2] + term[1] + term[3:] for term in terms)]
    for word in [
        *words,
        *(term[1:] + "z" for term in terms),
        *(term[:2] + "z" + term[2:] for term in terms),
    ]:
        distances = {term: edit_distance(word, term) for term in terms}
        assert sorted(automaton.matches(word)) == sorted(
            (t, d) for t, d in distances.items() if d <= allowed_edits(t)
        )


@settings(deadline=None, database=None)
@given(
    st.sets(st.from_regex(r"[ab]{3,11}-?", fullmatch=True), max_size=8),
    st.lists(st.text("aabbz", min_size=1, max_size=20), max_size=30),
)
def test_batch_matching_equals_per_word_matching(terms, words):
    automaton = LexiconAutomaton(terms)
    words = [*words, *(term.strip("-") + "z" * n for term in terms for n in (1, 30))]
    lengths = np.array([len(word) for word in words], np.int64)
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    ends = np.cumsum(lengths)
    actual = automaton.matching_words(code_points, ends - lengths, ends)
    assert sorted(actual) == [
        i for i, word in enumerate(words) if automaton.matches(word)
    ]


def test_context_does_not_leak_across_documents():
    # The insults are synthetic test data.
    texts = ['he said "not', "idiot", 'you" there', "", "...", "> quote", "moron"]
    model = ToxicityModel()
    batch_features = TermMatcher(model).measure(
        pa.array(texts), [model.terms] * len(texts)
    )
    assert batch_features.tolist() == [
        TermMatcher(model).measure(pa.array([text]), [model.terms])[0].tolist()
        for text in texts
    ]
    assert batch_features[:, :2].tolist() == [
        [0, 3],
        [1, 1],
        [0, 2],
        [0, 0],
        [0, 0],
        [0, 1],
        [1, 1],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            'idiot idiots mroon wortless whole mitch you not fine fine fine "'.split()
        ),
        max_size=25,
    )
)
def test_evidence_matches_per_word_reference(tokens):
    model = ToxicityModel()
    words = [(pos, token) for pos, token in enumerate(tokens) if token != '"']
    quoted_spans = [
        range(*match.span())
        for match in re.finditer('"[^"]*"', "".join(token[0] for token in tokens))
    ]
    evidence, has_confident_match = 0, False
    for i, (pos, word) in enumerate(words):
        distances = [
            d
            for term in model.terms
            if (d := edit_distance(word, term)) <= allowed_edits(term)
        ]
        if distances and word != "whole":
            before, after = (
                [w for _, w in window]
                for window in (words[max(i - 4, 0) : i], words[i:][:5])
            )
            context_weight = 0.1 ** any(pos in span for span in quoted_spans) * 0.2 ** (
                "not" in before
            )
            evidence += 0.7 ** min(distances) * (
                1.5
                if context_weight == 1 and "you" in before + after
                else context_weight
            )
            has_confident_match |= word in ("idiot", "mroon", "wortless")
    features = TermMatcher(model).measure(pa.array([" ".join(tokens)]), [model.terms])
    assert features[0, :2].tolist() == pytest.approx(
        [evidence * has_confident_match, len(words)]
    )


def test_stem_matches_any_suffix_but_requires_exact_prefix():
    automaton = LexiconAutomaton({"grob-": 1.0, "grobnik": 1.0})
    assert automaton.matches("grob") == automaton.matches("grobzzzz") == [("grob-", 0)]
    assert sorted(automaton.matches("grobink")) == [("grob-", 0), ("grobnik", 1)]
    assert automaton.matches("grabnik") == [("grobnik", 1)]
    assert (
        automaton.matches("gro")
        == automaton.matches("grab")
        == automaton.matches("agrob")
        == []
    )


def test_flags_misspelled_insults_but_not_quotations(spark):
    # The insults are synthetic test data.
    expected = {
        "You are a worthless idiot.": 1,
        "You are a wortless idiiot.": 1,
        "what a 5tup1d m0r0n": 1,
        "what a stuipd mroon": 1,
        "what a p@thetic id*ot": 1,
        "stupid!what a moron!really": 1,
        'The post said "you worthless idiot" and was taken down.': 0,
        "> you worthless idiot\nPlease keep this forum polite.": 0,
        "Asking for help is not stupid.": 0,
        "The weather is fine.": 0,
        "Where is the whole batch?": 0,
        "The lower shore is closer.": 0,
        "Thank you for your reward and regard.": 0,
        "We are discussing how to generate power.": 0,
        "You and Mitch met Morton.": 0,
    }
    scored_rows = score_toxicity(
        spark.createDataFrame([(text,) for text in expected], "text string")
    ).collect()
    assert {row.text: row.predicted for row in scored_rows} == expected
    assert [row.n_misspelled for row in scored_rows[:6]] == [0, 2, 2, 2, 2, 0]


def test_learns_new_terms_and_allowlists_benign_near_matches(spark):
    # "grobnik" is a synthetic insult.
    rows = [
        (
            n,
            f"note {n} on the closer {'grobnik grobnik' if n < 10 else 'grobnit'} matter",
        )
        for n in range(60)
    ]
    labels = [(n, int(n < 10)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (77, 1),
        (60, 1),
    ]
    documents_df = spark.createDataFrame([*rows, rows[0], (60, None)], DOCUMENTS)
    model = train_toxicity_model(documents_df, spark.createDataFrame(labels, LABELS))
    assert model.terms.keys() - ToxicityModel().terms.keys() == {"grobnik", "grobnik-"}
    assert model.ordinary_words == toxicity.FUZZY_MATCH_ALLOWLIST | {"grobnit"}
    unseen_df = spark.createDataFrame(
        [(1, "such a grobbnik, a real grobnk"), (2, "closer grobnit closer")], DOCUMENTS
    )
    assert [row.predicted for row in score_toxicity(unseen_df, model).collect()] == [
        1,
        0,
    ]


def test_learns_stem_from_word_forms_that_each_occur_once(spark):
    # The forms of "zarf" are synthetic insults.
    forms = [f"zarf{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnpr"]
    rows = [
        (n, f"note {n} {' '.join(forms[3 * n : 3 * n + 3])} on the matter")
        for n in range(60)
    ]
    labels_df = spark.createDataFrame([(n, int(n < 10)) for n in range(60)], LABELS)
    model = train_toxicity_model(spark.createDataFrame(rows, DOCUMENTS), labels_df)
    assert "zarf-" in model.terms and model.terms.keys().isdisjoint(forms)
    unseen_df = spark.createDataFrame(
        [(1, "zarfling and zarfster"), (2, "scarf and zarling")], DOCUMENTS
    )
    assert [row.predicted for row in score_toxicity(unseen_df, model).collect()] == [
        1,
        0,
    ]


def test_training_retains_all_qualifying_terms(spark):
    # Generate 1,331 synthetic insults.
    insults = ["zq" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    rows = [
        (n, f"note {n} {' '.join(insults) if n < 5 else 'on the matter'}")
        for n in range(30)
    ]
    labels_df = spark.createDataFrame([(n, int(n < 5)) for n in range(30)], LABELS)
    model = train_toxicity_model(spark.createDataFrame(rows, DOCUMENTS), labels_df)
    assert sum(insult in model.terms for insult in insults) == len(insults)


def test_held_out_accuracy(spark, shared_tables):
    largest_dataset_dir = f"{shared_tables}/../sf0.1"
    scored_pdf = document_toxicity(spark, largest_dataset_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    eval_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{largest_dataset_dir}/labels.parquet")
    )
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.9
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.01


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, shared_tables, tmp_path
):
    labels_pdf = pd.read_parquet(f"{shared_tables}/labels.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.assign(
        toxic=labels_pdf.toxic.mask(is_held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    documents_pdf = pd.read_parquet(f"{shared_tables}/documents.parquet")
    documents_pdf.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline, perturbed = (
        sorted(document_toxicity(spark, str(data_dir)).collect())
        for data_dir in (shared_tables, tmp_path)
    )
    assert baseline == perturbed


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "fine"),
        (3, "calm " * 200_000 + "idiot " * 5_000),
    ]
    documents_df = spark.createDataFrame(
        [(*row, "a", "b") for row in rows], f"{DOCUMENTS}, score string, verdict string"
    )
    model = train_toxicity_model(
        documents_df.limit(0), spark.createDataFrame([], LABELS)
    )
    assert model == ToxicityModel()
    scored_rows = score_toxicity(documents_df, model).collect()
    assert [(row.verdict, row.predicted, row.n_hits) for row in scored_rows] == [
        ("b", 0, 0)
    ] * 4 + [("b", 1, 5_000)]
    assert (
        len({row.score for row in scored_rows[:4]}) == 1
        and 0 < scored_rows[0].score < 0.05
    )
    assert score_toxicity(documents_df.limit(0)).collect() == []
