"""Language, toxicity, personal data, secrets, likelihoods and decontamination on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, language, pii, secrets, suffix_tree, toxicity

ENGLISH = "the of and that this with from which have been would there their about other some".split()
GERMAN = "der die und nicht eine werden über auch nach wird sich sind noch bei schon können".split()


def _text(rng, words, n=60):
    return " ".join(rng.choices(words, k=n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, (ENGLISH, GERMAN)[i % 2], rng.choice([8, 60, 900])), ("en", "de")[i % 2], "x") for i in range(80)]
    rows += [(100, None, "en", "x"), (101, "", None, "x"), (102, "12 34 !!", "en", "x"), (103, "und nicht", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit_languages(docs.where("doc_id < 60 or doc_id >= 100"), centroids=3)
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] and not got[i].rejected for i in range(80))
    assert [got[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "de"]
    assert got[100].rejected and got[100].score == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_no_language_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert [r.lang_pred for r in language.identify_language(docs, model).collect()] == ["und"]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("seed", range(5))
def test_fuzzy_lexicon_equals_edit_distance(seed):
    rng = random.Random(seed)
    terms = {"".join(rng.choices("ab", k=rng.randint(3, 10))): (1.0, rng.randint(0, 2)) for _ in range(12)}
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(2000):
        word = "".join(rng.choices("abc", k=rng.randint(0, 12)))
        best = min((_distance(word, t) for t, (_, most) in terms.items() if _distance(word, t) <= most), default=None)
        found = lexicon.match(word)
        assert (found and found[0]) == best


def test_toxicity_of_held_out_texts(spark):
    """The words that mark a text here are made up."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = rng.choices([a + b for a in ENGLISH for b in ENGLISH], k=50)
        if i % 4 == 0:
            words[10], words[30] = rng.choice(["grumblefot", "snorkwit"]), "snorkwit,"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "you are a grumblefott", None), (1003, 'he said "grumblefot" was the word', None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300 or doc_id >= 1000"))
    assert set(model.lexicon) == {"grumblefot", "snorkwit"}
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert score[1000] == score[1001] < 0.5 <= score[1002] and score[1003] < score[1002]


def test_reporting_words_with_accents_mark_a_quotation():
    assert toxicity._Scorer._abuse("lo llamó tonto ayer".split(), 2) < 1 == toxicity._Scorer._abuse("es muy tonto hoy".split(), 2)


def test_a_common_neighbour_leaves_a_term_its_misspellings(spark):
    """The words that mark a text here are made up; "snorkwin" is an ordinary word of clean texts."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        words = rng.choices([a + b for a in ENGLISH for b in ENGLISH], k=50)
        words[20] = "snorkwit" if i % 4 == 0 else "snorkwin"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = [(1, "what a snorkwit"), (2, "what a snorkwitt"), (3, "what a snorkwin,"), (4, "what a day")]
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert score[1] >= score[2] >= 0.5 > score[3] == score[4]


def _plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and pii.luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out)


@pytest.mark.parametrize("alphabet", ["a.@-1 ", "1.+ -()", "a@.b%+é@", "0.25 1.9"])
def test_strict_spans_equal_plain_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 90)))
        assert pii.strict_spans(text) == _plain_spans(text)


def test_personal_data_and_redaction(spark):
    """All persons, numbers and addresses are made up."""
    rows = [
        (1, "write to ann.b@mail.example.org or call +1 (555) 010-2030", 7),
        (2, "my phone 555-010-2030, or joe (at) example (dot) com", 7),
        (3, "part 555-010-2030 of 10 apples", 7),
        (4, None, 7),
        (5, "", 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    model = pii.fit_span_model(docs)
    got = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    assert got[1].spans == "email:9:31,phone:40:57" and (got[1].n_email, got[1].n_phone) == (1, 1)
    assert got[2].spans.count(":") == 4 and got[2].n_phone == 0 and got[3].spans == ""
    assert got[4].base_sha256 == got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r for r in pii.redact(docs, model).collect()}
    assert clean[1].text == "write to [EMAIL] or call [PHONE]" and clean[1].spans == 7 and clean[4].text is None


def test_persons_streets_and_accents(spark):
    """All persons, numbers and addresses are made up."""
    texts = [
        "Yesterday Anna Example met Dr. José Muster at 12 Sample Hill Road, London",
        "Frau Muster wohnt in der Beispielstraße 7b, Berlin. Le 12 rue de la Paix, Paris",
        "Su móvil: 555-010-2030", "The Old Town Hall of New York has 12 Long Corridors", "A-" * 50_000 + "John " * 20_000, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in pii.find_personal_data(docs, pii.fit_span_model(docs)).collect()}
    assert [(k, texts[0][int(a) : int(b)]) for k, a, b in found[0]] == [("person", "Anna Example"), ("person", "Dr. José Muster"), ("address", "12 Sample Hill Road")]
    assert [(k, texts[1][int(a) : int(b)]) for k, a, b in found[1]] == [("person", "Frau Muster"), ("address", "Beispielstraße 7b"), ("address", "12 rue de la Paix")]
    assert [k for k, _, _ in found[2]] == ["local_phone"] and found[3] == found[5] == []
    cue = pii.LABELERS.index("cue_before")
    assert pii.votes(texts[2], pii.KINDS.index("local_phone"), 10, 22)[cue] == pii.YES


def test_secrets_and_their_owners(spark):
    """All credentials are made up."""
    shared, own = "AKIA" + "QWERTYUIOPASDF12", "AKIA" + "ZXCVBNMLKJHGFD98"
    rows = [(i, f"key {shared} here", f"repo{i}", f"owner{i}") for i in range(4)]
    rows += [(10, f'é "password": "{own}" token=ab secret=token:abcdefg', "repo", "me"), (11, None, None, None), (12, "", "r", "o"), (10, "twice", "repo", "me")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, start string").withColumn("text", F.coalesce("text", F.lit("")))
    spans = secrets.scan_secrets(docs, "value", "start").collect()
    assert {(s.doc_id, s.verdict) for s in spans} == {(0, "example"), (1, "example"), (2, "example"), (3, "example"), (10, "live")}
    assert sorted((s.order, s.start, s.end) for s in spans if s.doc_id == 10) == [(0, 3, 35), (1, 15, 35)]


def _plain_tree(texts):
    """The tree's next-byte distributions, one context at a time."""
    rows = {}
    for text in texts:
        data = b"\n" * 5 + b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\n"
        for i in range(5, len(data)):
            for length in range(6):
                rows.setdefault(data[i - length : i], np.zeros(256))[data[i]] += 1
    smooth, stays = {}, {b""}
    for context in sorted(rows, key=len):
        row, shorter = rows[context], smooth[context[1:]] if context else np.full(256, 1 / 256)
        if context and row.sum() < suffix_tree.MIN_COUNT:
            smooth[context] = shorter
            continue
        kinds = np.count_nonzero(row)
        smooth[context] = (row + kinds * shorter) / (row.sum() + kinds)
        gain = (row * np.log(smooth[context] / shorter)).sum()
        if len(context) <= 2 or gain >= max(suffix_tree.MIN_TOTAL_GAIN, suffix_tree.MIN_GAIN * row.sum()):
            stays |= {context[i:] for i in range(len(context))}
    return {context: smooth[context] for context in stays}


@pytest.mark.parametrize("frequent", [0, 40, suffix_tree.FREQUENT])
def test_suffix_tree_is_a_distribution_and_learns(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    rng = random.Random(4)
    rows = [(i, _text(rng, ENGLISH).title(), i < 50) for i in range(60)]
    rows += [(100, None, False), (101, "", False), (102, "zebra ü", False), (103, " The\tof ", False), (104, rows[55][1][::-1], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    tree = _plain_tree([text for _, text, learn in rows if learn])
    assert max(map(len, tree)) == 5 and all(abs(follow.sum() - 1) < 1e-9 for follow in tree.values())
    for parts in (1, 7):
        got = {r.doc_id: r.score for r in suffix_tree.text_scores(docs.repartition(parts)).collect()}
        assert len(got) == len(rows)
        for doc_id, text, _ in rows:
            data = b"\n" * 5 + b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\n"
            longest = [next(data[i - n : i] for n in range(5, -1, -1) if data[i - n : i] in tree) for i in range(5, len(data))]
            assert abs(got[doc_id] - sum(math.log10(tree[c][data[i]]) for i, c in enumerate(longest, 5))) < 1e-3
        assert got[55] > got[104] and got[100] == got[101] < 0


def test_suffix_tree_keeps_contexts_that_are_rare_in_a_large_corpus(spark):
    """A word that makes up a millionth of the corpus is learned as soon as it occurs often enough."""
    rng = random.Random(5)
    common = [" ".join(rng.choices(ENGLISH, k=200_000)) for _ in range(24)]
    rows = [(i, text, True) for i, text in enumerate(common)] + [(50, "qzxjvk " * 30, True), (60, "qzxjvk", False), (61, "qzxjvq", False)]
    got = {r.doc_id: r.score for r in suffix_tree.text_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert got[60] > -6 and got[61] < got[60] - 1


def test_likelihoods_of_repeated_missing_and_no_documents(spark, table_dir):
    rows = [(1, "one two"), (1, "three"), (1, "one two"), (None, "one two"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{table_dir}/documents.parquet")
    got = suffix_tree.document_likelihoods(spark, table_dir).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 3), (1, 2), (1, 3), (1, 3)]
    assert len({r.score for r in got}) == 3
    docs.limit(0).write.parquet(f"{table_dir}/none/documents.parquet")
    assert suffix_tree.document_likelihoods(spark, f"{table_dir}/none").collect() == []


def test_word_scores_equal_their_formula(spark):
    rows = [(1, "The cat the DOG", True), (2, "a cat\n\nÉ", True), (3, "the É é bird", False), (4, None, False), (5, "", True)]

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]

    count = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total = sum(count.values())
    got = suffix_tree.text_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    assert len(got) == 5
    for r in got:
        words = tokens(rows[r.doc_id - 1][1])
        expected = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert abs(r.base_score - expected) < 1e-9


def test_reparameterised_questions_are_found(spark):
    docs = [
        (1, "More. Alice has 5 apples and gives 2 apples to Bob before lunch at noon, how many remain?", 1.0),
        (2, "So Carol has 9 apples and gives 4 apples to Dan before lunch at noon, how many remain?", 1.0),
        (3, "Alice has no apples, and nobody gives any of them to her before lunch.", 1.0),
        (4, None, 1.0),
        (5, "", 1.0),
        (6, "see the short item here", 1.0),
    ]
    items = [(10, "Alice has 5 apples and gives 2 apples to Bob before lunch at noon, how many remain?"), (11, None), (12, "short item here"), (13, "")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, coverage double"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found.collect()) == [(1, 10, True), (2, 10, False), (6, 12, True)]


def test_names_that_start_sentences_and_very_short_items(spark):
    """Made-up questions whose sentences start with names, and items of one and two words."""
    question = "{} has {} red apples. {} takes {} of them home. {} eats {} on the way. {} counts what is left. How many apples does {} have then?"
    item = question.format("Alice", 31, "Bob", 4, "Bob", 2, "Alice", "Alice")
    renamed = question.format("Carol", 57, "Dan", 9, "Dan", 3, "Carol", "Carol")
    mixed = question.format("Carol", 57, "Dan", 9, "Erin", 3, "Frank", "Gina")
    docs = [(1, item), (2, renamed), (3, mixed), (4, "Well, zygote it is."), (5, "An odd Quokka ran"), (6, "odd and quokka"), (7, ""), (8, item.lower()), (9, item.upper())]
    items = [(10, item), (11, "Zygote"), (12, "odd quokka")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id): r.same_values for r in found.collect()}
    assert got[1, 10] and got[8, 10] and got[9, 10] and got[2, 10] is False and (3, 10) not in got
    assert (4, 11) in got and (6, 12) not in got and not {d for d, _ in got} & {7}


def test_variants_of_a_question_in_one_document_are_found(spark):
    question = (
        "On monday {} buys {} red apples at the market and then {} gives away {} of the green pears "
        "before they both walk {} miles to the old school and share {} small cakes with everyone there"
    )
    item = question.format("Alice", 5, "Bob", 2, 7, 31)
    one, two = question.format("Carol", 9, "Dan", 4, 8, 12), question.format("Erin", 6, "Frank", 3, 11, 40)
    between = " and this is what comes between the two of them "
    docs = [(1, f"{one}{between}{two}"), (2, f"{two}. {item}"), (3, ". ".join([one, two] * 3)), (4, one), (5, between * 9)]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, item)], "item_id long, text string")
    )
    assert {r.doc_id: (r.coverage, r.same_values) for r in found.collect()} == {1: (1, False), 2: (1, True), 3: (1, False), 4: (1, False)}


def test_a_long_passage_of_a_longer_item_is_found(spark):
    rng = random.Random(8)
    words = [a + b for a, b in zip(rng.choices(ENGLISH, k=200), rng.choices(GERMAN, k=200))]
    words[60:160:20] = ["17", "23", "31", "44", "58"]
    docs = [(1, " ".join(words[50:150])), (2, " ".join(words[50:90])), (3, " ".join(words[50:150]).replace("31", "99")), (4, " ".join(words))]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, " ".join(words))], "item_id long, text string")
    )
    got = {r.doc_id: (round(r.coverage, 3), r.same_values) for r in found.collect()}
    assert got == {1: (round(93 / 193, 3), True), 3: (round(93 / 193, 3), False), 4: (1, True)}
