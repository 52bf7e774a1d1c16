"""Ranked search, the quality classifier and spelling variants against plain versions on
small texts.  All texts in this file are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from attrhouse.llm import classifier, search, spelling
from attrhouse.sources.sinks import work_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, rows):
    """Rows (doc_id, text) with an extra column whose name clashes with output columns."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, Score string")


def ranked(docs, items, top):
    """Scores of every document for every query."""
    found = [(k, Counter(TERM.findall((t or "").translate(SMALL)))) for k, t in docs if k is not None]
    found = [(k, c) for k, c in found if c]
    total = sum(sum(c.values()) for _, c in found)
    df = Counter(w for _, c in found for w in c)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        terms = {w for i, t in items if i == item for w in TERM.findall((t or "").translate(SMALL))}
        scores = []
        for k, c in found:
            m = 50 + 50 * sum(c.values()) * len(found) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[w] + 1))) * (
                10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms), k))
        out += [(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [search.SEGMENT_BYTES, 500])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, segment):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(search, "QUERY_BLOCK", 2)
    pick = random.Random(11)
    words = ["the", "The", "of", "É", "é", "漢字", "x1", "1", "rare", *(f"w{k}" for k in range(40))]
    docs = [(k, pick.choice([" ", "\n", "-", "_"]).join(pick.choices(words, k=pick.choice([1, 5, 30, 200])))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, " ... "), (None, "rare w1"), (7, docs[7][1]), (303, docs[7][1]), (304, "long " * 30000)]
    items = [(1, "the RARE w1 w1"), (2, None), (3, "unseen words"), (4, "É 漢字 of w3 w4 w5"), (4, "w6"), (5, "long"), (None, "w2")]
    index = search.write_index(table(spark, docs), f"{work_root(spark, 'test-search')}/index")
    got = search.search(index, spark.createDataFrame(items, "item_id bigint, text string"), top=12).collect()
    assert sorted((tuple(r) for r in got), key=str) == ranked(docs, items, 12)


def test_terms_are_counted_in_text_batches_as_the_pattern_finds_them(spark):
    texts = [None, "", " ... ", "The the É-é", "漢字 x1_1", "\x00a\x7fb\n", "w " * 3000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [len(TERM.findall(t or "")) for t in texts]
    assert search.count_terms(docs) == (sum(n > 0 for n in found), sum(found))
    assert search.count_terms(docs.limit(0)) == (0, 0)


def test_search_without_documents_or_queries(spark):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    empty = search.write_index(table(spark, []).limit(0), f"{work_root(spark, 'test-search')}/index")
    assert search.search(empty, items).count() == 0 and search.search(empty, items.limit(0)).count() == 0


def near(a, b):
    """Whether one edit turns one word into the other, by trying every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    pick = random.Random(13)
    roots = ["".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(60)]
    texts = [" ".join(pick.choices(roots, weights=[1 + k ** 2 for k in range(60)], k=90)) for _ in range(20)]
    texts += ["Écolé École école schoool SCHOOL school School " * 3, None, "", "12 !?", "a" * 50000]
    counts = Counter(w.translate(SMALL) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    partners = {w: [v for v in kept if near(v, w)] for w in kept}
    form = {w: best for w, v in partners.items() if v and kept[best := min(v, key=lambda x: (-kept[x], x))] >= 2 * kept[w]}
    got = spelling.variant_groups(spelling.count_words(table(spark, enumerate(texts)))).collect()
    assert len(got) == len(kept) > 50 and any(r.root != r.form for r in got if r.form)
    for r in got:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form.get(r.word), root, kept[r.word], len(partners[r.word]), kept.get(form.get(r.word)))
    assert spelling.variant_groups(spelling.count_words(table(spark, []).limit(0))).count() == 0


def test_classifier_is_right_on_texts_it_has_not_seen(spark):
    pick = random.Random(17)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 7)))
    spoil = [lambda w: w.upper() + "!!", lambda w: w + pick.choice(["###", "&&&"]), lambda w: "same"]

    def text(good):
        change = str if good else pick.choice(spoil)
        return " ".join(change(word()) for _ in range(pick.randint(20, 120)))

    good = [pick.random() < 0.8 for _ in range(900)]
    docs = [(k, text(g)) for k, g in enumerate(good)]
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good[:600])] + [(None, 1), (601, None)], "doc_id bigint, quality int")
    model = classifier.fit(table(spark, docs), labels)
    got = {r.doc_id: r.score for r in classifier.score(table(spark, docs + [(900, None), (901, ""), (902, "x" * 10 ** 6)]), model).collect()}
    right = [(got[k] >= 0.7) == good[k] for k in range(600, 900)]
    assert sum(right) >= 0.97 * len(right) and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())


def test_without_labels_of_both_kinds_every_score_is_zero(spark):
    docs = table(spark, [(k, "some text") for k in range(20)])
    one_kind = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id bigint, quality int")
    for labels in (one_kind, one_kind.limit(0)):
        assert {round(r.score, 6) for r in classifier.score(docs, classifier.fit(docs, labels)).collect()} == {0.0}
    assert classifier.score(docs.limit(0), classifier.fit(docs, one_kind)).count() == 0
