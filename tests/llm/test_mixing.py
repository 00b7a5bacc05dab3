"""Targets follow the weights and the largest number of copies, and the mix comes near them."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import mixing


def reshared(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    total, full, targets = sum(sizes), set(), [0.0] * len(sizes)
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and targets[i] > most * s}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [1000, 10, 5, 400], [5, 5000, 1, 2, 3], [0, 10, 0]])
def test_targets(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    expected = reshared(sizes, [i % 3 + 1 for i in range(len(sizes))], 3)
    assert [found[n] for n in names] == pytest.approx(expected)


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, [(i, "word " * (5 + i % 30), "en", f"s{i % 4}" if i % 3 else "s0") for i in range(3000)])
    first = mixing.mix_documents(docs).collect()
    assert sorted(first) == sorted(mixing.mix_documents(docs.repartition(7)).collect())
    taken, target = {}, {}
    for r in first:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    for source, words in taken.items():
        assert abs(words - target[source]) <= 35


def test_choice_against_ranking_every_document(spark):
    """Each source's documents sorted by their odds over those of their inclusion, and taken until the words are used up."""
    generator = random.Random(9)
    docs = documents(spark, [(i, "word " * int(generator.paretovariate(0.9)) if i % 50 else None, "en", f"s{i % 7 % 4}") for i in range(2000)])
    drawn = {r["doc_id"]: r["u"] for r in mixing.document_sizes(docs, 17).collect()}
    found = {r["doc_id"]: r for r in mixing.mix_documents(docs).collect()}
    for source in {r["source"] for r in found.values()}:
        own = [r for r in found.values() if r["source"] == source]
        total, target = own[0]["source_size"], own[0]["target"]
        certain, chance = divmod(target / total, 1)
        included = {r["doc_id"]: 1 - (1 - chance) ** (r["size"] * len(own) / total) for r in own}
        odds = lambda p: p / (1 - p)
        order = sorted((r for r in own if r["size"]), key=lambda r: odds(drawn[r["doc_id"]]) / odds(min(included[r["doc_id"]], 1 - 1e-15)))
        left, expected = target - certain * total, {}
        for r in order:
            expected[r["doc_id"]] = certain + (left >= r["size"] / 2)
            left -= r["size"]
        assert {r["doc_id"]: r["copies"] for r in own if r["size"]} == expected


def test_rows_without_ids_meet_the_targets(spark):
    rows = [(i if i % 2 else None, f"{i} " + "word " * (i % 40), "en", f"s{i % 3}") for i in range(3000)]
    docs = documents(spark, rows)
    words = lambda df: {r["source"]: r["words"] for r in df.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect()}
    targets = {r["source"]: r["target"] for r in mixing.mix_documents(docs).select("source", "target").distinct().collect()}
    assert words(mixing.repeat_documents(docs)) == pytest.approx(targets, abs=25)


def test_odd_rows_and_empty_table(spark):
    docs = with_clashing_columns(documents(spark, ODD_ROWS))
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == len(ODD_ROWS)
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.repeat_documents(docs.limit(0)).count() == 0
