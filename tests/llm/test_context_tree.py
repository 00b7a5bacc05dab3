"""The byte model is a probability distribution that equals context-tree weighting worked out plainly."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import context_tree


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


def plain_log10(train, text):
    """log10 probability of ``text``: weighted probability with its next bit over the one without, at every bit."""
    depth, counts = context_tree.DEPTH, Counter()
    for t in train:
        data = context_tree.END * depth + t + context_tree.END
        for i in range(depth, len(data)):
            for bit in range(8):
                for d in range(depth + 1):
                    counts[d, data[i - d:i], data[i] >> (8 - bit), bit, data[i] >> (7 - bit) & 1] += 1
    contexts = {(d, c) for d, c, *_ in counts}

    def predict(d, history, prefix, bit):
        """Chance of a one after the context of d bytes, and log of its weighted probability."""
        context = history[len(history) - d:]
        zeros, ones = (counts[d, context, prefix, bit, x] for x in (0, 1))
        own, chance = kt(zeros, ones), (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return chance, own
        children = [c for n, c in contexts if n == d + 1 and c[1:] == context]
        longer = sum(predict(d + 1, c, prefix, bit)[1] for c in children)
        weighted = np.logaddexp(own, longer) - math.log(2)
        stop = math.exp(own - math.log(2) - weighted)
        further = history[len(history) - d - 1:]
        deeper = predict(d + 1, history, prefix, bit)[0] if further in children else 0.5
        return stop * chance + (1 - stop) * deeper, weighted

    data, total = context_tree.END * depth + text + context_tree.END, 0.0
    for i in range(depth, len(data)):
        for bit in range(8):
            one = predict(0, data[i - depth:i], data[i] >> (8 - bit), bit)[0]
            total += math.log10(one if data[i] >> (7 - bit) & 1 else 1 - one)
    return total


def test_scores_equal_plain_weighting(monkeypatch):
    monkeypatch.setattr(context_tree, "DEPTH", 2)
    train = [b"abab", b"abba", b"b"]
    grams, numbers = context_tree.count_grams(train)
    counts = Counter()
    for gram, n in zip(grams.tolist(), numbers.tolist()):
        for d in range(3):
            counts[d << 56 | gram & (1 << 8 * (d + 1)) - 1] += n
    keys = np.array(sorted(counts), dtype=np.int64)
    model = context_tree.ByteModel.build(keys, np.array([counts[k] for k in keys.tolist()]))
    assert np.allclose((10.0 ** model.log10.astype(float)).sum(axis=1), 1, atol=1e-4)
    texts = [b"abab", b"ba", b"", b"xyz"]
    assert model.scores(texts) == pytest.approx([plain_log10(train, t) for t in texts], rel=1e-4)


def test_held_out_text_and_base_score(spark):
    generator = random.Random(5)
    syllables = ["the", "er", "tion", "ing", "and", "ha", "ou", "st", "re", "ly"]
    rows = [(i, " ".join("".join(generator.choices(syllables, k=generator.randrange(1, 6))) for _ in range(150))) for i in range(200)]
    docs = documents(spark, rows)
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    scored = context_tree.score_documents(docs, held_out).collect()
    words = Counter(w for i, t in rows if i % 5 for w in [*t.split(), ""])
    for r in scored:
        tokens = [*rows[r["doc_id"]][1].split(), ""]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in words for t in tokens), words.total())
        assert r["base_score"] == pytest.approx(sum(math.log10((words[t] + 1) / (words.total() + len(words) + 1)) for t in tokens))
    length = sum(len(rows[r["doc_id"]][1]) for r in scored if r["held_out"])
    bits = -sum(r["score"] for r in scored if r["held_out"]) / math.log10(2) / length
    assert bits < 1.9


@pytest.mark.parametrize("common, partitions", [(40, 1), (1 << 20, 5)])
def test_every_context_counts_however_rare(spark, monkeypatch, common, partitions):
    """Scores are those of one tree with all contexts, for any partitioning and whatever the tasks hold of it."""
    monkeypatch.setattr(context_tree, "COMMON_GRAMS", common)
    generator = random.Random(3)
    texts = ["".join(generator.choices("abcde é", k=60)) for _ in range(40)] + ["", None]
    train = [(t or "").encode() for i, t in enumerate(texts) if i % 4]
    counts = Counter()
    for gram, n in zip(*[x.tolist() for x in context_tree.count_grams(train)]):
        for d in range(context_tree.DEPTH + 1):
            counts[d << 56 | gram & (1 << 8 * (d + 1)) - 1] += n
    keys = np.array(sorted(counts), dtype=np.int64)
    model = context_tree.ByteModel.build(keys, np.array([counts[k] for k in keys.tolist()]))
    docs = documents(spark, list(enumerate(texts))).repartition(partitions)
    found = {r["doc_id"]: r["score"] for r in context_tree.score_documents(docs, F.col("doc_id") % 4 == 0).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(model.scores([(t or "").encode() for t in texts]).tolist(), rel=1e-4)


def test_odd_rows_and_empty_table(spark):
    docs = with_clashing_columns(documents(spark, ODD_ROWS))
    held_out = F.coalesce(F.col("doc_id") == 1, F.lit(False))
    scored = context_tree.score_documents(docs.drop("held_out"), held_out).collect()
    assert len(scored) == len(ODD_ROWS)
    assert all(r["score"] < 0 for r in scored)
    assert context_tree.score_documents(docs.limit(0), held_out).count() == 0
