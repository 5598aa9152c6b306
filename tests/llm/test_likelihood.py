"""Scores of whole texts against the same model written out plainly, with exact large numbers."""

import os
from collections import Counter
from decimal import Decimal, getcontext

import numpy as np
import pytest

from marquee.llm import lattice_likelihood as model
from marquee.llm.words import words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SENTENCE = "这是一个没有空格的句子而且它相当长所以每个字都要单独计算概率"


def word_probability(word, vocabulary, scores):
    """Over all segmentations; a Decimal holds any exponent."""
    reached = [Decimal(1)] + [Decimal(0)] * len(word)
    for start in range(len(word)):
        for end in range(start + 1, min(len(word), start + vocabulary.longest) + 1):
            code = vocabulary._code(word[start:end], end == len(word))
            piece = int(vocabulary.find(np.array([code], np.uint64))[0])
            if piece >= 0:
                reached[end] += reached[start] * Decimal(scores[piece + (0 if start else vocabulary.size)]).exp()
    return reached[-1]


def text_score(text, training, vocabulary, scores):
    kinds = sorted({k for _, k in training}, key=lambda k: (-sum(k == o for _, o in training), k))
    own = Counter(words(text))
    found = Decimal(0)
    for kind in kinds:
        texts = [t for t, k in training if k == kind]
        counts = Counter(w for t in texts for w in words(t))
        size = sum(counts.values()) + len(texts)
        left = Decimal(model.DISCOUNT) * len(counts) / size
        prior = Decimal(model.PRIOR_WORDS)
        chance, seen = Decimal(len(texts) + 1) / (len(training) + len(kinds)), 0
        for word, times in own.items():
            held = Decimal(max(counts[word] - model.DISCOUNT, 0)) / size + left * word_probability(word, vocabulary, scores)
            for i in range(times):
                chance *= (prior * held + i) / (prior + seen)
                seen += 1
        found += chance * (prior * len(texts) / size) / (prior + seen)
    return float(found.log10())


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_scores_are_the_probabilities_of_whole_texts(spark, monkeypatch, frequent):
    getcontext().prec = 40
    learned = []
    learn = model.learn_scores
    monkeypatch.setattr(model, "learn_scores", lambda *args: learned.append((args[1], learn(*args))) or learned[-1][1])
    monkeypatch.setattr(model, "FREQUENT_WORDS", frequent)
    # Made up: two kinds of texts, and texts whose probability no double can hold.
    training = [("the cat sat on the mat", "en"), ("a cat and the other cat", "en"), ("der Hund und die Katze", "de")]
    texts = ["the cat", "cat cat cat cat dog dog", "", SENTENCE, SENTENCE * 3, f"{SENTENCE} {SENTENCE}", "x" * 300,
             "Katze " * 40]
    found = model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame(training, "text string, kind string"), TOKENIZER).collect()
    scores = [r.score for r in sorted(found)]
    assert scores == pytest.approx([text_score(t, training, *learned[0]) for t in texts], rel=1e-9)
    assert scores[4] < scores[3] < 0 and len(set(scores)) == len(texts)


def test_subwords_are_found_and_most_other_strings_ruled_out_at_once():
    rnd = np.random.default_rng(4)
    # Made-up subwords, so many that several share a slot.
    pieces = list(dict.fromkeys((rnd.bytes(4), bool(i % 2)) for i in range(40_000)))
    vocabulary = model.Vocabulary(pieces)
    codes = np.array([vocabulary._code(*p) for p in pieces], np.uint64)
    assert vocabulary.find(codes).tolist() == list(range(512, 512 + len(pieces)))
    others = np.array([vocabulary._code(rnd.bytes(5), False) for _ in range(20_000)], np.uint64)
    assert (vocabulary.find(others) == -1).all()
    assert vocabulary.possible(codes).all() and vocabulary.possible(others).mean() < 0.1
