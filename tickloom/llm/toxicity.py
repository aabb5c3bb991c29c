"""Score documents for toxicity using fuzzy lexicon matching, down-weighting quoted text.

The lexicon is stored as a trie. Intersecting it with a word's Levenshtein automaton finds the terms within one or two
edits of that word in a single traversal. A term may also be a stem, which matches inflections and compounds by prefix.
Each hit is weighted by its term, edit distance and context (nearby words and quotation marks), and a logistic
regression converts the total and density of this evidence into a probability.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import starmap
from struct import calcsize, iter_unpack, pack, unpack_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import WorkerCache
from tickloom.runtime import get_shared_dir

# Common English insults that seed the lexicon before training.
SEED_TERMS = (
    "asshole bastard bitch cretin degenerate dickhead disgusting dumbass fuck fucker fucking idiot idiotic imbecile "
    "jackass loser moron moronic pathetic retard scum scumbag shithead slut stupid vermin whore worthless"
).split()
# Benign English words that fall within the allowed edit distance of a seed term.
FUZZY_MATCH_ALLOWLIST = frozenset(
    "apathetic batch birch boron botch bucking bustard butch chore closer cretan digesting discussing disguising "
    "disputing ditch ducking generate hitch idiom itch laser loner looser lose loses lover lower moon mormon morn "
    "mucking petard pitch poser pucker regard regenerate regenerated regenerates reward shore sucker sucking tucker "
    "tucking where whole whorl whose witch wore".split()
)
# Words that signal reported speech or negation when they appear shortly before an insult.
MITIGATING_WORDS = frozenset(
    "called calling calls insult never not quote quoted said says slur term word words wrote".split()
)
# Words that direct an insult at the reader.
SECOND_PERSON_WORDS = frozenset("you your yours yourself yourselves".split())
# Maps leetspeak digits and symbols back to letters.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
# Suffix that marks a term as a stem.
STEM_WILDCARD = "-"
STEM_LENGTHS = range(4, 11)
# Subtracted from a stem's toxic count, since a single document can contain several forms of the stem.
STEM_DISCOUNT = 2

CONTEXT_WORDS = 4
QUOTED, DISTANCED, ADDRESSED = 0.1, 0.2, 1.5
EDIT_WEIGHT_DECAY = 0.7
# Terms up to this length are one edit from many words, so their fuzzy hits only count alongside a confident match.
SHORT_TERM_LENGTH = 6
# Evidence per word at which the density feature equals 0.5, and the word pseudocount that smooths it for short texts.
HALF_DENSITY, PADDING_WORDS = 0.01, 20
# Default coefficients (intercept, log evidence, density) and the strength of regularization toward them in training.
PRIOR_COEFFICIENTS = (-5.0, 1.0, 7.0)
PRIOR_PRECISION = 0.25
FOLDS = 5
CACHED_WORDS = 400_000
SLICE_BYTES = 2 << 20
# A large lexicon produces many states, so each is packed into one byte string: the member count, the (node, edits)
# members, then the pending transpositions as (expected letter, node, edits).
COUNT, MEMBER, HALF_SWAP = "<I", "<IB", "<IIB"

CHARACTERS = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
IS_LETTER = np.strings.isalpha(CHARACTERS)
IS_LETTER_OR_DIGIT = np.strings.isalnum(CHARACTERS)
WORD = re.compile(r"[^\W_]+")
# Symbols between letters are treated as part of the word, since they may be obfuscation.
INNER_SYMBOLS = re.compile(r"[@$!*](?<=[^\W_].)[@$!*]*+(?=[^\W_])")
QUOTATION = re.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, an allowlist of similar but benign words, and the logistic regression coefficients."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    ordinary_words: frozenset[str] = FUZZY_MATCH_ALLOWLIST
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the ``held_out`` rows."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity_model(
        documents, labels.filter(~is_held_out(F.col("doc_id")))
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_misspelled",
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= ``threshold``), ``n_hits`` and ``n_misspelled`` columns.

    Only ``text`` is read, without truncation. Null and empty texts score as texts with no hits, duplicate rows get
    identical scores, and existing columns with these four names are replaced. Empty input returns no rows. No shuffle
    is required.
    """
    automaton = _get_worker_automaton(documents.sparkSession, tuple(model.terms))

    @F.arrow_udf(
        "struct<score: double, predicted: int, n_hits: int, n_misspelled: int>"
    )
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(model, automaton.get())
        for texts in batches:
            stats = matcher.measure(texts.fill_null(""), [model.terms] * len(texts))
            score = _sigmoid(
                _build_features(stats[:, 0], stats[:, 1]) @ model.coefficients
            )
            counts = [
                values.astype(np.int32)
                for values in (score >= threshold, stats[:, 2], stats[:, 3])
            ]
            yield pa.StructArray.from_arrays([score, *counts], output_cols)

    output_cols = ["score", "predicted", "n_hits", "n_misspelled"]
    scored = documents.select(
        F.struct("*").dropFields(*output_cols).alias("row"),
        score_texts("text").alias("verdict"),
    )
    return scored.select("row.*", "verdict.*")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> ToxicityModel:
    """Extend the seed lexicon and fit the logistic model on at most ``max_rows`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and texts are dropped, texts are deduplicated, and
    conflicting labels resolve to toxic. With no labels, the default model is returned.

    A word becomes a term if it occurs in several toxic documents and few clean ones. Stems are selected the same way
    from the combined counts of their forms, which generalizes to unseen forms. All qualifying terms are kept, and any
    fuzzy match of a term that occurs in a clean document is allowlisted. The coefficients are fitted on out-of-fold
    evidence, using terms learned from the other folds, so they do not overestimate the lexicon's accuracy on new text.
    """
    get_shared_dir(documents.sparkSession)
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        .checkpoint()
    )

    is_toxic = F.col("toxic") == 1
    fold = F.col("fold")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    # Entry k of each array is the document frequency excluding fold k; the last entry covers all folds.
    vocabulary = (
        sample.select("toxic", "fold", F.explode(words).alias("word"))
        .filter(F.length("word") >= 3)
        .groupBy("word")
        .agg(
            F.array(
                *(F.count_if(is_toxic & (fold != k)) for k in range(FOLDS + 1))
            ).alias("in_toxic"),
            F.array(
                *(F.count_if(~is_toxic & (fold != k)) for k in range(FOLDS + 1))
            ).alias("in_clean"),
        )
        .checkpoint()
    )
    word = F.col("word")
    prefixes = F.array(
        *(
            F.when(F.length(word) >= length, word.substr(1, length))
            for length in STEM_LENGTHS
        )
    )
    stems = (
        vocabulary.select(F.explode(prefixes).alias("stem"), "in_toxic", "in_clean")
        .filter(F.col("stem").isNotNull())
        .groupBy(F.concat("stem", F.lit(STEM_WILDCARD)).alias("word"))
        .agg(
            F.array(
                *(F.sum(F.col("in_toxic")[k]) - STEM_DISCOUNT for k in range(FOLDS + 1))
            ).alias("in_toxic"),
            F.array(*(F.sum(F.col("in_clean")[k]) for k in range(FOLDS + 1))).alias(
                "in_clean"
            ),
        )
    )
    weights = F.zip_with(
        "in_toxic",
        "in_clean",
        lambda pos, neg: F.when(pos >= 2 + 3 * neg, (pos - 1.5) / (pos + 2 * neg + 1)),
    )
    term_rows = (
        vocabulary.unionByName(stems)
        .select("word", weights.alias("weights"))
        .filter(F.col("weights")[FOLDS].isNotNull())
        .orderBy(F.col("weights")[FOLDS].desc(), "word")
        .collect()
    )
    *fold_terms, terms = (
        {word: weights[k] for word, weights in term_rows if weights[k]}
        | ToxicityModel().terms
        for k in range(FOLDS + 1)
    )
    automaton = _get_worker_automaton(documents.sparkSession, tuple(terms))

    @F.arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(ToxicityModel(terms), automaton.get())
        for batch in batches:
            yield pa.array(
                [
                    word not in terms and bool(matcher[word])
                    for word in batch.to_pylist()
                ],
                pa.bool_(),
            )

    clean_matches = vocabulary.filter(
        (F.col("in_clean")[FOLDS] > 0) & is_fuzzy_match("word")
    ).select("word")
    allowlist = FUZZY_MATCH_ALLOWLIST.union(
        clean_matches.toArrow()["word"].to_pylist()
    ).difference(terms)

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(ToxicityModel(terms, allowlist), automaton.get())
        for batch in batches:
            evidence, n_words = matcher.measure(
                batch["text"], [fold_terms[k] for k in batch["fold"].to_pylist()]
            ).T[:2]
            yield pa.record_batch(
                {"toxic": batch["toxic"], "evidence": evidence, "n_words": n_words}
            )

    evidence_rows = sample.mapInArrow(
        compute_evidence, "toxic int, evidence double, n_words double"
    ).collect()
    targets, evidence, n_words = np.array(evidence_rows, float).reshape(-1, 3).T
    return ToxicityModel(
        terms, allowlist, _fit_logistic(_build_features(evidence, n_words), targets)
    )


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = evidence / (evidence + HALF_DENSITY * (n_words + PADDING_WORDS))
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence), density])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit MAP coefficients with damped Newton steps, using a Gaussian prior centred on the defaults."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (targets - probs) - PRIOR_PRECISION * (
            coefficients - PRIOR_COEFFICIENTS
        )
        neg_hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_PRECISION * np.eye(len(coefficients))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / (1 + np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-10:
            break
    return tuple(coefficients.round(6).tolist())


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms and stems allow no edits, to avoid false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(STEM_WILDCARD)
        else 1 if len(term) < 10 else 2
    )


def is_confident_match(word: str, term: str, edits: int) -> bool:
    """Return whether a match is unlikely to be accidental: exact, on a long term, obfuscated, or a transposition."""
    return (
        not edits
        or len(term) > SHORT_TERM_LENGTH
        or not word.isalpha()
        or sorted(word) == sorted(term)
    )


class LexiconAutomaton:
    """A lazily built DFA that intersects a trie of terms with the Levenshtein automata of input words.

    An edit is an insertion, deletion, substitution or adjacent transposition. A state holds the trie nodes reachable
    from the input so far, each with its minimum edit count, and the transpositions the next letter could complete.
    States and transitions are cached, so after warm-up a word costs one lookup per letter, and most words reach the
    dead state within a few letters. The number of states depends only on the lexicon.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.budget, self.term_at = [0], {}
        for term in terms:
            path = [0]
            for letter in term:
                path.append(
                    self.children[path[-1]].setdefault(letter, len(self.children))
                )
                if path[-1] == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
            for node in path:
                self.budget[node] = max(self.budget[node], allowed_edits(term))
            self.term_at[path[-1]] = term, allowed_edits(term)
        self.alphabet = {letter for children in self.children for letter in children}
        self.longest_match = max(
            (len(term) + edits for term, edits in self.term_at.values()), default=0
        )
        self.endings = {
            node
            for node, (term, _) in self.term_at.items()
            if term.endswith(STEM_WILDCARD)
        }
        self.numbers = {}
        self.states = []
        self.moves = []
        self.accepted = {}
        self.dead, self.start = self._state([], []), self._state([(0, 0)], [])

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return (term, edit distance) for every term within its allowed distance of ``word``."""
        state = self.start
        for letter in word:
            if (state := self._read(state, letter)) == self.dead:
                break
        return self.accepted.get(state, [])

    def matching_words(
        self, codepoints: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words that match a term. ``starts`` and ``ends`` are word offsets in ``codepoints``.

        Matching is vectorized across words, so each distinct (state, letter) pair is looked up once per step.
        """
        word_ids, states, matched = (
            np.arange(len(starts)),
            np.full(len(starts), self.start),
            [],
        )
        for step in range(self.longest_match + 1):
            if not len(word_ids):
                break
            pairs = pa.array(
                states << 32 | codepoints.take(starts + step)
            ).dictionary_encode()
            targets = [
                self._read(pair >> 32, chr(pair & 0xFFFFFFFF))
                for pair in pairs.dictionary.to_numpy().tolist()
            ]
            pair_indices = pairs.indices.to_numpy()
            at_word_end = starts + (step + 1) == ends
            is_accepting = np.array(
                [target in self.accepted for target in targets], bool
            ).take(pair_indices)
            matched.append(word_ids[at_word_end & is_accepting])
            states = np.array(targets, np.int64).take(pair_indices)
            active = np.flatnonzero(~at_word_end & (states != self.dead))
            word_ids, states, starts, ends = (
                values.take(active) for values in (word_ids, states, starts, ends)
            )
        # Any word still active at this point must have matched a stem wildcard.
        return np.concatenate([*matched, word_ids])

    def _read(self, state: int, letter: str) -> int:
        letter, transitions = letter if letter in self.alphabet else "", self.moves[
            state
        ]
        # Most states have only one or two cached transitions, so store them as a flat tuple of letters and targets.
        if letter in transitions:
            return transitions[transitions.index(letter) + 1]
        packed = self.states[state]
        swaps_offset = calcsize(COUNT) + unpack_from(COUNT, packed)[0] * calcsize(
            MEMBER
        )
        pending_swaps = iter_unpack(HALF_SWAP, packed[swaps_offset:])
        reachable = [
            (node, edits)
            for expected, node, edits in pending_swaps
            if chr(expected) == letter
        ]
        swaps = []
        for node, edits in iter_unpack(MEMBER, packed[calcsize(COUNT) : swaps_offset]):
            children = self.children[node]
            if edits < self.budget[node]:
                reachable += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
                swaps += [
                    (ord(skipped), self.children[child][letter], edits + 1)
                    for skipped, child in children.items()
                    if letter in self.children[child]
                ]
            if letter in children:
                reachable.append((children[letter], edits))
            if node in self.endings:
                reachable.append((node, edits))
        self.moves[state] = (
            *transitions,
            letter,
            target := self._state(reachable, swaps),
        )
        return target

    def _state(
        self,
        reachable: list[tuple[int, int]],
        pending_swaps: list[tuple[int, int, int]],
    ) -> int:
        """Get or create the state ID for these (node, edits) pairs and their closure under letter deletion."""
        min_edits: dict[int, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, self.budget[node] + 1):
                min_edits[node] = edits
                if edits < self.budget[node]:
                    reachable += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
                if STEM_WILDCARD in self.children[node]:
                    reachable.append((self.children[node][STEM_WILDCARD], edits))
        members = starmap(partial(pack, MEMBER), sorted(min_edits.items()))
        state = b"".join(
            [
                pack(COUNT, len(min_edits)),
                *members,
                *starmap(partial(pack, HALF_SWAP), sorted(pending_swaps)),
            ]
        )
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append(())
            candidates = [
                (*self.term_at[node], edits)
                for node, edits in min_edits.items()
                if node in self.term_at
            ]
            if accepted := [
                (term, edits)
                for term, max_edits, edits in candidates
                if edits <= max_edits
            ]:
                self.accepted[self.numbers[state]] = accepted
        return self.numbers[state]


@lru_cache(maxsize=1)
def _get_worker_automaton(
    spark: SparkSession, terms: tuple[str, ...]
) -> WorkerCache[LexiconAutomaton]:
    """Return the automaton cache shared by training and scoring, so each Python worker computes its states once."""
    return WorkerCache(spark, LexiconAutomaton, terms)


class TermMatcher(dict):
    """A bounded cache that maps each word to its matching terms and their edit distances."""

    def __init__(
        self, model: ToxicityModel, automaton: LexiconAutomaton | None = None
    ) -> None:
        super().__init__()
        self.model = model
        self.automaton = automaton or LexiconAutomaton(model.terms)

    def __missing__(self, word: str) -> list[tuple[str, int]]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        is_plain = word.isalpha() or word.isdigit() or word in self.model.terms
        matches = self.automaton.matches(
            word if is_plain else word.translate(LEETSPEAK_MAP)
        )
        if not matches and not word.isalnum():
            matches = [match for part in WORD.findall(word) for match in self[part]]
        self[word] = matches = (
            [] if matches and word in self.model.ordinary_words else matches
        )
        return matches

    def measure(
        self, texts: pa.Array, weights: Sequence[Mapping[str, float]]
    ) -> np.ndarray:
        """Return (evidence, word count, hit count, misspelling count) per text, using that text's term weights."""
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
        )
        _, offsets, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        stats = np.zeros((len(texts), 4))
        for chunk in map(slice, offsets.tolist(), (offsets + sizes).tolist()):
            stats[chunk] = self._measure_slice(
                [text.lower() for text in texts[chunk].to_pylist()], weights[chunk]
            )
        return stats

    def _measure_slice(
        self, texts: list[str], weights: Sequence[Mapping[str, float]]
    ) -> np.ndarray:
        joined = "\n".join(["", *texts, ""])
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        in_word = IS_LETTER_OR_DIGIT.take(codepoints)
        for symbols in INNER_SYMBOLS.finditer(joined):
            in_word[symbols.start() : symbols.end()] = True
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )

        # Words with digits or symbols may be obfuscated, so check them individually along with the automaton's matches.
        obfuscated = (
            starts.searchsorted(
                np.flatnonzero(in_word & ~IS_LETTER.take(codepoints)), side="right"
            )
            - 1
        )
        candidates = np.union1d(
            self.automaton.matching_words(codepoints, starts, ends), obfuscated
        )
        text_ids = text_starts.searchsorted(starts[candidates], side="right") - 1
        context_starts = np.maximum(
            starts.take(candidates - CONTEXT_WORDS, mode="clip"), text_starts[text_ids]
        )
        context_ends = np.minimum(
            ends.take(candidates + CONTEXT_WORDS, mode="clip"),
            text_starts[text_ids + 1],
        )
        spans = np.column_stack(
            [
                text_ids,
                context_starts,
                starts[candidates],
                ends[candidates],
                context_ends,
            ]
        ).tolist()

        evidence, n_hits, n_misspelled, has_confident_hit = (
            [0] * len(texts) for _ in range(4)
        )
        line_end, quote_bounds = 0, []
        for text_id, context_start, start, end, context_end in spans:
            if not (matches := self[word := joined[start:end]]):
                continue
            if start > line_end:
                line_start = joined.rfind("\n", 0, start)
                line_end = joined.find("\n", start)
                quotes = QUOTATION.finditer(joined, line_start, line_end)
                quote_bounds = [offset for quote in quotes for offset in quote.span()]
            # Penalize edits more heavily for low-weight terms, which are weak evidence even when matched exactly.
            weight = max(
                weights[text_id].get(term, 0) ** (1 + edits) * EDIT_WEIGHT_DECAY**edits
                for term, edits in matches
            )
            before = WORD.findall(joined, context_start, start)
            after = WORD.findall(joined, end, context_end)
            is_quoted = bisect_right(quote_bounds, start) % 2 == 1
            is_mitigated = not MITIGATING_WORDS.isdisjoint(before)
            if is_quoted or is_mitigated:
                weight *= QUOTED**is_quoted * DISTANCED**is_mitigated
            elif not SECOND_PERSON_WORDS.isdisjoint(before + after):
                weight *= ADDRESSED
            evidence[text_id] += weight
            n_hits[text_id] += 1
            n_misspelled[text_id] += all(
                edits or term.removesuffix(STEM_WILDCARD) not in word
                for term, edits in matches
            )
            has_confident_hit[text_id] |= any(
                term in weights[text_id] and is_confident_match(word, term, n)
                for term, n in matches
            )
        n_words = np.diff(starts.searchsorted(text_starts))
        return np.column_stack(
            [np.multiply(evidence, has_confident_hit), n_words, n_hits, n_misspelled]
        )
