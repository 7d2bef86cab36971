"""Personal data by weak supervision: labelers vote on spans, EM weighs them, a classifier decides.

Candidate spans come from loose patterns.  Three kinds of labelers vote on
each: checks of its form (regex), lists of names, places and announcing words
(gazetteer), and the shape of the text around it (context).  How often each combination of votes
occurs in the whole corpus is a table of bounded size; expectation-
maximisation on it estimates how reliable each labeler is and how likely each
combination is personal data.  A logistic classifier is then trained on these
likelihoods, and decides about every span that is not of a strictly defined
kind.  Spans of the strict kinds are always kept.

Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import plain_letters, read_table, slices

#: Strictly defined kinds; spans with equal starts are listed in this order.
STRICT = ("email", "ip", "card", "phone")
LOOSE = ("mail_words", "local_phone", "iban", "ssn", "handle", "address", "person")
KINDS = STRICT + LOOSE

# A match starts at the start of its run of digits or local-part characters,
# so a long run is read once and not once from each of its characters.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_AT_IN_BRACKETS = re.compile(r"[\[(] ?at ?[\])]", re.I)
_LOOSE = {
    "mail_words": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,64}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]{1,64}){1,4}", re.I),
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[0-9]{3})[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![\w-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "handle": re.compile(r"(?<![\w@.])@[A-Za-z_][A-Za-z0-9_]{3,30}\b(?!@)"),
    "address": re.compile(
        r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'-]{1,30} ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Square|Court)\b"
        r"|\b[A-ZÄÖÜ][a-zäöüß]{1,30}(?:straße|strasse|str\.|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?\b"
        r"|\b[0-9]{1,4},? (?:rue|avenue|boulevard|place|quai) (?:(?:de|du|des|la|le|les) |de l'|d'){0,2}[A-ZÀ-Þ][\w'-]{1,30}"
        r"|\b(?:[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo) (?:(?:de|del|la|las|los) ){0,2}[A-ZÀ-Þ][\w'-]{1,30},? [0-9]{1,4}\b"
    ),
}
# Words with a capital in a row; a person's name is sought among them.
_CAPITALS = re.compile(r"(?<![\w'’-])[A-ZÀ-Þ][\w'’-]{0,40}\.?(?: [A-ZÀ-Þ][\w'’-]{0,40}\.?)+")

#: Words that announce personal data, in English, German, French and Spanish.
CUES = frozenset(
    "account address call card cell contact e-mail email fax iban mail mobile my phone reach ssn tel telephone "
    "anrufen adresse karte konto mobil telefon adresse appeler compte courriel carte portable telephone "
    "correo cuenta llamar movil tarjeta telefono".split()
)
#: Words that announce other numbers.
OTHER = frozenset("build chapter id isbn isin issue model no number page part price ref section sku version".split())

#: Titles before a person's name.
TITLES = frozenset("mr mrs ms miss dr prof herr frau monsieur madame mme senor senora don dona".split())
#: Common given names in the four languages.
GIVEN_NAMES = frozenset(
    "alexander alice amelia andrew anna anne anthony barbara benjamin charles christopher daniel david deborah edward elizabeth emily emma "
    "george hannah helen henry jack james jennifer jessica john joseph karen katherine laura linda lisa margaret mark mary matthew michael "
    "nancy olivia patricia paul peter richard robert ruth samuel sarah sophie steven susan thomas william "
    "andreas birgit claudia dieter friedrich hans heike heinrich ingrid jurgen karl katrin klaus lukas markus monika petra sabine stefan ursula uwe wolfgang "
    "antoine camille celine chantal claire francois guillaume isabelle jacques jean julien louis marie nathalie nicolas philippe pierre sylvie therese "
    "alejandro ana antonio carlos carmen diego elena fernando francisco javier jorge jose juan lucia luis manuel maria miguel pablo pedro pilar rosa sofia".split()
)
#: Large cities, which are often named after a street.
PLACES = frozenset(
    "amsterdam barcelona berlin birmingham bogota bordeaux boston brussels bruxelles chicago dallas dublin edinburgh frankfurt geneva geneve glasgow hamburg "
    "houston koln leeds leipzig lille lima liverpool london lyon madrid malaga manchester marseille mexico montreal munchen munich nantes nice paris "
    "philadelphia seattle sevilla stuttgart sydney toronto toulouse valencia vienna wien york zurich".split()
)

#: What a labeler says about a span.
YES, NO, SILENT = 1, 0, 2
LABELERS = ("form", "form_strict", "cue_before", "cue_line", "other_before", "alone", "repeated_digit", "listed")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strictly defined kinds, leftmost first and without overlap within a kind."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        # Look back over the local part in steps, up to the end of the match before.
        start, step = at, 64
        while start > free:
            back = max(free, start - step)
            start -= len(_LOCAL_END.search(text[back:start])[0])
            if start > back:
                break
            step *= 2
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            out.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def persons(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of a title or given name with the one or two capitalised words after it."""
    for run in _CAPITALS.finditer(text):
        words = list(re.finditer(r"\S+", run[0]))
        i = 0
        while i < len(words) - 1:
            word = plain_letters(words[i][0].rstrip("."))
            if word in TITLES or word in GIVEN_NAMES:
                last = i + 1
                if last + 1 < len(words) and words[last][0][-1] == "." or word in TITLES and plain_letters(words[last][0]) in GIVEN_NAMES:
                    last = min(last + 1, len(words) - 1)  # an initial, or a given name after a title
                yield run.start() + words[i].start(), run.start() + words[last].start() + len(words[last][0].rstrip("."))
                i = last
            i += 1


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of the other kinds, apart from the strict spans."""
    digits = bool(_DIGIT.search(text))
    present = {"mail_words": bool(_AT_IN_BRACKETS.search(text)), "handle": "@" in text}
    out = [
        (m.start(), len(STRICT) + k, m.end())
        for k, name in enumerate(_LOOSE)
        if present.get(name, digits)
        for m in _LOOSE[name].finditer(text)
    ]
    out += [(start, KINDS.index("person"), end) for start, end in persons(text)]
    if not out:
        return out
    taken = [(s, e) for s, _, e in strict]
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
    # The last strict span that starts before a candidate ends must end before the candidate starts.
    last = np.searchsorted(starts, [e for _, _, e in out]) - 1
    return sorted(c for c, i in zip(out, last) if i < 0 or ends[i] <= c[0])


def votes(text: str, kind: int, start: int, end: int) -> tuple[int, ...]:
    """What each of LABELERS says about a span."""
    span, before, after = text[start:end], text[max(0, start - 60) : start], text[end : end + 60]
    near = set(re.findall(r"[a-z][a-z-]+", plain_letters(before))[-3:])
    following = re.findall(r"[a-z][a-z-]+", plain_letters(after.partition("\n")[0]))
    line = {*re.findall(r"[a-z][a-z-]+", plain_letters(before.rpartition("\n")[2])), *following}
    digits = [c for c in span if c.isdigit()]
    form = {
        "mail_words": True,
        "local_phone": 7 <= len(digits) <= 12,
        "iban": 15 <= len(span.replace(" ", "")) <= 34,
        "ssn": span[:3] not in ("000", "666") and span[0] != "9",
        "handle": not span[1:].isupper(),
        "person": not span.isupper(),
    }.get(KINDS[kind], True)
    strict = {"iban": _iban_ok, "mail_words": lambda s: True, "address": lambda s: True, "person": lambda s: len(s.split()[-1]) > 1}.get(KINDS[kind], lambda s: SILENT)(span) if kind >= len(STRICT) else True
    return (
        int(form),
        int(strict),
        YES if near & CUES else SILENT,
        YES if line & CUES else SILENT,
        NO if near & OTHER else SILENT,
        YES if not before.strip() or not after.strip() else SILENT,
        NO if len(set(digits)) == 1 and len(digits) > 3 else SILENT,
        YES if KINDS[kind] == "person" or KINDS[kind] == "address" and PLACES.intersection(following[:4]) else SILENT,
    )


def _iban_ok(span: str) -> bool:
    plain = span.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@dataclass
class SpanModel:
    """Classifier of spans: a weight for each kind and for each vote of each labeler."""

    weights: np.ndarray
    reliability: dict[str, float]  # how often a labeler that speaks agrees with the estimated truth

    def probability(self, kind: int, cast: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-_features(np.array([kind]), np.array([cast])) @ self.weights))[0])


def _features(kinds: np.ndarray, cast: np.ndarray) -> np.ndarray:
    spoken = np.concatenate([(cast == YES), (cast == NO)], axis=1)
    return np.concatenate([np.eye(len(KINDS))[kinds], spoken], axis=1).astype(float)


def estimate(kinds: np.ndarray, cast: np.ndarray, counts: np.ndarray, rounds: int = 50) -> SpanModel:
    """EM over vote combinations and their counts, then a logistic fit to the likelihoods it finds.

    Both start from the belief that a labeler is right more often than not, and
    give it up only for evidence: a corpus may hold few spans of some kinds.
    """
    truth = ((cast == YES).sum(1) + 0.5) / ((cast != SILENT).sum(1) + 1)
    belief = {True: np.array([0.05, 0.45, 0.5]) * 100, False: np.array([0.45, 0.05, 0.5]) * 100}
    hot = np.eye(3)[cast]  # combination, labeler, vote
    for _ in range(rounds):
        rates = []
        for real, weight in ((True, counts * truth), (False, counts * (1 - truth))):
            seen = np.einsum("c,clv->lv", weight, hot) + belief[real]
            rates.append(np.log(seen / seen.sum(1, keepdims=True)))
        n = np.bincount(kinds, counts, len(KINDS))
        prior = (np.bincount(kinds, counts * truth, len(KINDS)) + 1) / (n + 2)
        odds = np.log(prior / (1 - prior))[kinds] + np.einsum("clv,lv->c", hot, rates[0] - rates[1])
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    agree = {
        name: float((counts * np.where(cast[:, i] == YES, truth, 1 - truth) * (cast[:, i] != SILENT)).sum() / max(1, (counts * (cast[:, i] != SILENT)).sum()))
        for i, name in enumerate(LABELERS)
    }
    x = _features(kinds, cast)
    start = np.concatenate([np.full(len(KINDS), -4.5), np.full(len(LABELERS), 1.5), np.full(len(LABELERS), -2.0)])
    w = start.copy()
    for _ in range(30):  # Newton steps; 100 spans' worth of trust in the start
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (counts * (truth - p)) - 100 * (w - start)
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 100 * np.eye(len(w)), slope)
    return SpanModel(w, agree)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Count the vote combinations of all spans of all texts, and fit on the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, ...], int] = {}
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                strict = strict_spans(text or "")
                for start, kind, end in strict + loose_spans(text or "", strict):
                    key = (kind, *votes(text, kind, start, end))
                    seen[key] = seen.get(key, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["votes", "n"])

    found = docs.select("text").mapInArrow(run, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas()
    table = np.array(found["votes"].tolist(), dtype=int).reshape(-1, 1 + len(LABELERS))
    return estimate(table[:, 0], table[:, 1:], found["n"].to_numpy(float))


def personal_spans(text: str, model: SpanModel) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all strict spans and of the others that the classifier accepts."""
    strict = strict_spans(text)
    found, end = [], 0
    for s in sorted(loose_spans(text, strict), key=lambda s: (s[0], -s[2])):
        if s[2] > end and model.probability(s[1], votes(text, s[1], s[0], s[2])) >= 0.5:
            found.append(s)  # one that lies within another is part of it
            end = s[2]
    return sorted(strict + found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per row doc_id, a count for each strict kind, a digest of the strict spans, and all spans as text."""
    names = ["doc_id", *(f"n_{k}" for k in STRICT), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column(1).to_pylist():
                spans = personal_spans(text or "", model)
                strict = [s for s in spans if s[1] < len(STRICT)]
                counts = [sum(s[1] == k for s in strict) for k in range(len(STRICT))]
                rows.append((*counts, hashlib.sha256(_listed(strict).encode()).hexdigest(), _listed(spans)))
            types = [pa.int64()] * len(STRICT) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in STRICT) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in brackets; other columns stay.  Null stays null."""
    schema, names = docs.schema, docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [text and _redacted(text, personal_spans(text, model)) for text in part.column(names.index("text")).to_pylist()]
            yield part.set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, schema)


def _redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document, with labeler weights estimated from all documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs))
