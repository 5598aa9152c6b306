"""Languages on made-up texts, and the joint paths against plain dynamic programming."""

import random

import numpy as np

from marquee.llm import language_spans as spans

# Made-up texts of words that are common in each language.
WORDS = {"en": "the and with house water night through which".split(),
         "de": "der und mit haus wasser nacht durch welche".split(),
         "ru": "дом вода ночь через который".split(), "bg": "къща вода нощ през който".split()}


def text(rnd, lang, n=30):
    return " ".join(rnd.choices(WORDS[lang], k=n))


def test_paths_match_plain_viterbi():
    rng = np.random.default_rng(5)
    for words in (1, 2, 7, 60):
        scores = rng.normal(size=(words, 3)) * 2
        number = np.sort(rng.integers(0, 3, words))
        found = spans.best_languages(scores, number, 1.5)
        expected = []
        for t in np.unique(number):
            own, best, back = scores[number == t], np.zeros(3), []
            for s in own:
                change = best.argmax()
                back.append(np.where(best >= best[change] - 1.5, np.arange(3), change))
                best = np.maximum(best, best[change] - 1.5) + s
            path = [int(best.argmax())]
            for step in back[:0:-1]:
                path.append(int(step[path[-1]]))
            expected += path[::-1]
        assert found.tolist() == expected


def test_held_out_texts_and_spans(spark):
    rnd = random.Random(1)
    known = [(i, text(rnd, lang), lang, 0) for i, lang in enumerate(list(WORDS) * 30)]
    table = spark.createDataFrame(known, "doc_id long, text string, lang string, n int")
    model = spans.train(table.unionByName(table.limit(3).selectExpr("doc_id", "text", "cast(null as string) lang", "n")))
    assert model.languages == sorted(WORDS)
    new = [(i, text(rnd, lang, 1 + i % 9), lang, 0) for i, lang in enumerate(list(WORDS) * 20)]
    found = {r.doc_id: r for r in spans.label_languages(
        spark.createDataFrame(new, table.schema).repartition(3), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in new if i % 9 > 1]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())

    english, german = text(rnd, "en", 40), text(rnd, "de", 20)
    odd = [(0, f"{english} {german}!"), (1, None), (2, ""), (3, "12 + 3 = ?"), (4, "日本"), (5, "the " * 50_000), (5, "the " * 50_000)]
    rows = spans.label_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 7 and [(s.lang, s.start, s.end) for s in found[0].spans] == \
        [("en", 0, len(english)), ("de", len(english) + 1, len(english) + 1 + len(german))]
    assert found[0].lang_pred == found[5].lang_pred == "en"
    assert [(found[i].lang_pred, found[i].score) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4].lang_pred in WORDS


def test_without_known_texts_all_are_undetermined(spark):
    table = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = spans.train(table)
    assert spans.label_languages(table, model).first().lang_pred == "und"
    assert spans.label_languages(table.limit(0), model).count() == 0
