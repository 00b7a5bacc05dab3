"""Ranked documents equal those of scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in held.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


@pytest.mark.parametrize("k, bucket", [(1, 4), (5, 16), (50, 1024)])
def test_against_every_score(spark, monkeypatch, k, bucket):
    monkeypatch.setattr(ranked_search, "FIRST_BUCKET", min(bucket, 8))
    monkeypatch.setattr(ranked_search, "LARGEST_BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", 3000)
    generator = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "东京", "Don't", "x_y", "Ab"]
    text = lambda n: " ".join(words[int(generator.paretovariate(0.7)) % len(words)] for _ in range(n))
    docs = [(i, text(generator.choice([0, 1, 5, 40, 400]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [r[:2] for r in ODD_ROWS]  # many equal scores
    items = [(i, text(generator.choice([1, 3, 30]))) for i in range(25)] + [(100, docs[3][1]), (101, ""), (102, None), (103, "nowhere"), (None, "w1 w2")]
    queries = with_clashing_columns(spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))).drop("item_id")
    queries = spark.createDataFrame(items, "item_id long, text string").select("*", *[F.lit("other").alias(c) for c in queries.columns if c != "text"])
    found = ranked_search.search(with_clashing_columns(documents(spark, docs)).repartition(3), queries, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(every_score(docs, items, k), key=key)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    items = spark.createDataFrame([(1, "a"), (1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranked_search.search(docs, items).collect()] == [(1, 1, 1)] * 2
    assert ranked_search.search(docs.limit(0), items).count() == 0 == ranked_search.search(docs, items.limit(0)).count()
