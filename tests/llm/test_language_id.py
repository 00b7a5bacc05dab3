"""Languages of held-out texts are recognised, also where a text changes its language."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import language_id

SYLLABLES = {"aa": ["the", "er", "ing", "and", "wh"], "bb": ["ción", "ado", "os", "que", "ll"], "cc": ["sch", "ung", "ein", "ver", "ü"]}


def sentence(generator, lang, count):
    return " ".join("".join(generator.choices(SYLLABLES[lang], k=generator.randrange(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def model():
    generator = random.Random(1)
    return language_id.fit_language_model({lang: [sentence(generator, lang, 80).encode() for _ in range(40)] for lang in SYLLABLES})


def test_forward_backward_against_all_paths(monkeypatch):
    monkeypatch.setattr(language_id, "SEGMENT", 2)
    random_numbers = np.random.default_rng(0)
    emit, change, begin = random_numbers.random((5, 2)) + 0.1, random_numbers.random((2, 2)) + 0.1, np.array([0.3, 0.7])
    starts = np.array([True, False, False, True, False])
    found = language_id.word_probabilities(emit, starts, change, begin)
    expected = np.zeros((5, 2))
    for first, last in ((0, 3), (3, 5)):
        for path in np.ndindex(*[2] * (last - first)):
            weight = begin[path[0]] * np.prod([emit[first + t, label] for t, label in enumerate(path)])
            weight *= np.prod([change[a, b] for a, b in zip(path, path[1:])])
            for t, label in enumerate(path):
                expected[first + t, label] += weight
    assert found == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_words_of_mixed_text(model):
    generator = random.Random(2)
    words = [*sentence(generator, "aa", 30).split(), *sentence(generator, "cc", 30).split()]
    emit = model.emissions([w.encode() for w in words])[:, :-1]
    labels = language_id.word_probabilities(emit, np.arange(60) == 0, model.change, model.begin).argmax(axis=1)
    assert (labels == np.repeat([0, 2], 30)).mean() > 0.95


def test_held_out_documents(spark):
    generator = random.Random(3)
    langs = [generator.choice(sorted(SYLLABLES)) for _ in range(300)]
    docs = documents(spark, [(i, sentence(generator, lang, 30), lang, None) for i, lang in enumerate(langs)])
    found = language_id.label_documents(docs, F.col("doc_id") % 3 == 0).where("held_out").collect()
    assert np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_sample_of_copies_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_BYTES", 200)
    generator = random.Random(4)
    few = [sentence(generator, "aa", 10) for _ in range(5)]
    rows = [(i, few[i % 5], "aa", None) for i in range(400)] + [(i, f"{i} " + sentence(generator, "bb", 100), "bb", None) for i in range(30)]
    sample = language_id.training_sample(documents(spark, rows).selectExpr("lang", "cast(text as binary) as text"), 20)
    assert sample["aa"] == sorted(t.encode()[:200] for t in few)
    assert len(set(sample["bb"])) == len(sample["bb"]) == 20 and {len(t) for t in sample["bb"]} == {200}
    # Pieces come from anywhere in long texts, and do not depend on how rows are spread.
    assert sum(t[:1].isdigit() for t in sample["bb"]) < 10
    spread = documents(spark, rows).repartition(16).selectExpr("lang", "cast(text as binary) as text")
    assert language_id.training_sample(spread, 20) == sample


def test_odd_rows_and_missing_labels(spark):
    docs = with_clashing_columns(documents(spark, ODD_ROWS + [(30, "123 456 ..."), (31, "é")])).drop("held_out")
    found = language_id.label_documents(docs, F.lit(False)).collect()
    assert len(found) == len(ODD_ROWS) + 2
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {2, 3, 4, 8, 30}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.label_documents(unlabelled, F.lit(False)).collect()} == {"und"}
    assert language_id.label_documents(docs.limit(0), F.lit(False)).count() == 0
