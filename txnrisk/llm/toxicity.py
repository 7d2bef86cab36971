"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

The lexicon holds words that mark toxic texts, learned from labelled ones.
Its trie is intersected with Levenshtein automata, so one walk over a word
finds every lexicon term within a few edits.  Words that are common in clean
texts are no misspellings, however near a term they are.  The words around a hit tell
abuse from quotation: quotation marks and words of reporting weaken it, words
that address someone strengthen it.  A logistic model turns a text's hits
into a score.

Null texts count as empty; a text without a hit gets the model's base score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import fold, plain_letters, read_table, slices, stored

#: Labelled texts of each class that the model is fitted on, chosen by a hash of the id.
SAMPLE_PER_CLASS = 10_000
#: Words looked at on either side of a hit.
WINDOW = 6
#: Words of reporting and of quotation, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calling quote quoted quotes wrote writes word term phrase means slur alleged "
    "sagte nannte zitat zitiert schrieb wort begriff dit appelle cite mot terme ecrit "
    "dijo llamo cita citado palabra termino escribio".split()
)
#: Words that address someone.
ADDRESS = frozenset("you your you're youre u ur du dich dir dein ihr euch tu toi te ton vous votre vos tus usted ustedes vosotros".split())
MARKS = ".,;:!?\"'()[]{}<>«»„“”‘’*_-…"
QUOTES = "\"'«»„“”‘’"
#: Words that a worker remembers before it starts anew.
WORD_CACHE = 1_000_000


def edits_allowed(term: str) -> int:
    """Short terms must match exactly, else they would match half the language."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """A trie of weighted terms, intersected with the Levenshtein automaton of each term.

    A state is the set of (trie node, edits made) that a prefix can reach.
    States and their transitions are made when a word first needs them.
    """

    def __init__(self, terms: dict[str, tuple[float, int]]):
        """``terms``: for each term its weight and the most edits with which it matches."""
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.budget = [0]  # most edits that any term below the node allows
        self.own = [0]  # edits that the term at the node allows
        for term, (_, most) in terms.items():
            node = 0
            self.budget[0] = max(self.budget[0], most)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.budget.append(0)
                    self.own.append(0)
                node = self.children[node][c]
                self.budget[node] = max(self.budget[node], most)
            self.term[node], self.own[node] = term, most
        self.states: dict[frozenset, dict] = {}
        self.start = self._state({(0, 0)})

    def _state(self, items: set[tuple[int, int]]) -> dict | None:
        """Add what deletions reach, drop what has no edits left to use, and keep one state for each set."""
        todo, best = list(items), {}
        while todo:
            node, edits = todo.pop()
            if edits <= self.budget[node] and edits < best.get(node, 99):
                best[node] = edits
                todo += [(child, edits + 1) for child in self.children[node].values()]
        if not best:
            return None
        key = frozenset(best.items())
        if key not in self.states:
            ends = [(e, self.term[n]) for n, e in best.items() if self.term[n] is not None and e <= self.own[n]]
            self.states[key] = {"items": best, "end": min(ends) if ends else None}
        return self.states[key]

    def _step(self, state: dict, c: str) -> dict | None:
        found = set()
        for node, edits in state["items"].items():
            found.add((node, edits + 1))  # an extra letter
            for letter, child in self.children[node].items():
                found.add((child, edits + (letter != c)))
        state[c] = self._state(found)
        return state[c]

    def match(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the nearest term, or None."""
        state = self.start
        for c in word:
            state = state[c] if c in state else self._step(state, c)
            if state is None:
                return None
        return state["end"]


@dataclass
class ToxicityModel:
    lexicon: dict[str, tuple[float, int]]
    ordinary: frozenset[str] = frozenset()  # words near a term that are no misspellings of it
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))


#: Features of a text: weight of its hits, of those that address someone, of quoted ones, and for each word.
FEATURES = 4
#: What a hit keeps of its weight for each edit.
MISSPELLED = 0.8


class _Scorer:
    def __init__(self, terms: dict[str, tuple[float, int]], ordinary: frozenset[str] = frozenset()):
        self.terms, self.lexicon, self.ordinary = terms, FuzzyLexicon(terms), ordinary
        self.known: set[str] = set()
        self.hits: dict[str, tuple[int, str]] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, after matching those not seen before."""
        words = text.lower().split()
        unseen = set(words) - self.known
        if len(self.known) > WORD_CACHE:
            self.known, self.hits = set(), {}
            unseen = set(words)
        for w in unseen:
            core = w.strip(MARKS)
            if core not in self.ordinary and (found := self.lexicon.match(core)):
                self.hits[w] = found
        self.known |= unseen
        return words

    def features(self, text: str) -> tuple[float, ...]:
        words = self.words(text)
        if self.hits.keys().isdisjoint(words):
            return (0.0,) * FEATURES
        total = aimed = quoted = 0.0
        for i, w in enumerate(words):
            if w in self.hits:
                edits, term = self.hits[w]
                abuse = self._abuse(words, i)
                weight = self.terms[term][0] * MISSPELLED**edits
                total += weight * abuse
                aimed += weight * (abuse > 1)
                quoted += weight * (abuse < 1)
        return math.log1p(total), math.log1p(aimed), math.log1p(quoted), math.log1p(100 * total / len(words))

    @staticmethod
    def _abuse(words: list[str], i: int) -> float:
        """Over 1 where the words around a hit address someone, under 1 where they quote."""
        near = [plain_letters(w.strip(MARKS)) for w in words[max(0, i - WINDOW) : i + WINDOW + 1]]
        marked = words[i][0] in QUOTES and words[i].rstrip(".,;:!?")[-1:] in QUOTES
        quoting = 2 * marked + any(w in REPORTING for w in near)
        return (1.5 if any(w in ADDRESS for w in near) else 1.0) * 0.4**quoting


def _per_text(docs: DataFrame, lexicon: dict[str, tuple[float, int]], ordinary: frozenset[str], finish, schema: str) -> DataFrame:
    """Run ``finish(batch, features)`` for the texts (second column) of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, ordinary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*shared.value)
        for part in slices(batches):
            yield finish(part, np.array([scorer.features(t or "") for t in part.column(1).to_pylist()]).reshape(-1, FEATURES))

    return docs.mapInArrow(run, schema)


def learn_lexicon(sample: DataFrame, min_share: float = 0.002, min_ratio: float = 20, min_surprise: float = 30) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds, from rows (text, toxic).

    A term occurs in at least ``min_share`` of the toxic texts, which bounds the
    lexicon's size; its share there is at least ``min_ratio`` times that in clean
    texts; and the log-likelihood ratio says that this is no accident.  What is
    counted are the different words before a term, so that the words of one
    passage do not become terms because the passage was copied.
    """
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(MARKS)))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before")))
    seen = sample.select("toxic", words.alias("words")).select("toxic", F.inline(pairs))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    found = (
        seen.where(F.length("word") >= 3)
        .groupBy("word", "before")
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(2, min_share * toxic))
        .where((F.col("toxic") + 0.5) / (toxic + 1) >= min_ratio * F.col("clean") / (clean + 1))
        .collect()
    )

    def surprise(a: int, b: int) -> float:
        share = (a + b) / (toxic + clean)
        return 2 * sum(n * math.log(n / (total * share)) for n, total in ((a, toxic), (b, clean)) if n)

    return {
        r["word"]: math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["clean"] + 0.5) / (clean + 1))
        for r in found
        if surprise(r["toxic"], r["clean"]) >= min_surprise
    }


def ordinary_words(sample: DataFrame, terms: dict[str, tuple[float, int]], max_clean: float = 0.0005) -> frozenset[str]:
    """Words within a term's edits that over ``max_clean`` of the clean texts hold, as "crash" is for "trash"."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, texts = _Scorer(terms), {}
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                words = scorer.words(text or "")
                for word in {w.strip(MARKS) for w in scorer.hits.keys() & set(words) if scorer.hits[w][0]}:
                    texts[word] = texts.get(word, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(texts.keys(), pa.string()), pa.array(texts.values(), pa.int64())], ["word", "n"])

    clean = sample.where("toxic = 0").select("text")
    near = clean.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in near.where(F.col("n") > max_clean * clean.count()).collect())


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (doc_id, text, toxic); rows whose label is neither 0 nor 1 are ignored."""
    sample = stored(labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "toxicity_sample")
    lexicon = {term: (weight, edits_allowed(term)) for term, weight in learn_lexicon(sample).items()}
    ordinary = ordinary_words(sample, lexicon)

    def finish(part: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column(2), pa.array(x.tolist(), pa.list_(pa.float64()))], ["toxic", "x"])

    rows = _per_text(sample.select("doc_id", "text", "toxic"), lexicon, ordinary, finish, "toxic int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist()).reshape(-1, FEATURES)
    return ToxicityModel(lexicon, ordinary, _logistic(x, rows["toxic"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.c_[np.ones(len(x)), x]
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id and score, the probability that the text is toxic."""
    weights = model.weights

    def finish(part: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        odds = np.clip(weights[0] + x @ weights[1:], -30, 30)
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return _per_text(docs.select("doc_id", "text"), model.lexicon, model.ordinary, finish, "doc_id long, score double")


def held_out() -> Column:
    """Rows that the model does not learn from: a fifth, by a hash of the id."""
    return fold("doc_id", 5) == 0


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """At most ``per_class`` labelled texts of each class: doc_id, text, toxic."""
    order = F.xxhash64("doc_id")
    known = labels.where(~held_out()).select("doc_id", "toxic")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionAll(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class)
    )
    # Two classes of per_class ids: small whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(training_sample(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
