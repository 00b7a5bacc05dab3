"""Benchmark items are found in documents with up to a fifth of their words edited, and nowhere else."""

import random

import numpy as np

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import decontaminate


def edited(words, edits, generator):
    words = list(words)
    for _ in range(edits):
        place = generator.randrange(len(words))
        change = generator.choice(["replace", "delete", "insert"])
        words[place:place + (change != "insert")] = [] if change == "delete" else ["new"]
    return words


def make_cases():
    generator = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: generator.choices(vocabulary, k=n)
    items = [text(generator.randrange(12, 60)) for _ in range(60)]
    leaks = [text(100) + edited(item, int(len(item) * share), generator) + text(100) for share in (0, 0.1, 0.2) for item in items]
    # A fragment of an item is no leak.
    clean = [text(50) + item[:len(item) // 3] + text(50) for item in items]
    return items, leaks, clean


def test_recall_and_clean_documents(spark):
    items, leaks, clean = make_cases()
    docs = documents(spark, [(i, " ".join(w).capitalize() + ".") for i, w in enumerate(leaks + clean)])
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)] + [(None, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, benchmark).collect()}
    expected = {(i, i % len(items)) for i in range(len(leaks))}
    assert len(found & expected) >= 0.98 * len(expected)
    assert not {d for d, _ in found} & set(range(len(leaks), len(leaks) + len(clean)))
    kept = decontaminate.drop_contaminated(with_clashing_columns(docs), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(leaks + clean))) - {d for d, _ in found}


def test_recall_on_long_items():
    generator = random.Random(9)
    vocabulary = [f"w{i}" for i in range(2000)]
    text = lambda n: generator.choices(vocabulary, k=n)
    items = [text(n) for n in (400, 1000) for _ in range(40)]
    leaks = []
    for item in items:
        places = set(generator.sample(range(len(item)), len(item) // 5))
        leaks.append(text(80) + [generator.choice(vocabulary) if i in places else w for i, w in enumerate(item)] + text(80))
    join = lambda texts: [" ".join(t).encode() for t in texts]
    found = decontaminate.ItemIndex.build(join(items), 0.2).matches(join(leaks))
    assert len(found) >= 0.98 * len(items)
    assert all(d == i and n <= len(items[i]) // 5 for d, i, n in found)


def test_part_edits_against_plain_distance():
    generator = random.Random(1)
    for _ in range(50):
        item, region = ([generator.randrange(4) for _ in range(n)] for n in (6, 12))
        costs = [0] * (len(region) + 1)
        for i, word in enumerate(item):
            row = [i + 1]
            for j, other in enumerate(region):
                row.append(min(costs[j] + (word != other), costs[j + 1] + 1, row[j] + 1))
            costs = row
        assert decontaminate.part_edits(np.array([item]), np.array([6]), np.array([region]))[0] == min(costs)


def test_blocks_of_items_and_odd_rows(spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, f"item number {i} with some words of its own x{i} y{i} z{i}") for i in range(7)], "item_id long, text string")
    docs = documents(spark, ODD_ROWS + [(50, "before item number 3 with some words of its own x3 y3 z3 after")])
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", 2)
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_items(docs, benchmark).collect()] == [(50, 3, 0)]
    assert decontaminate.find_items(docs.limit(0), benchmark).count() == decontaminate.find_items(docs, benchmark.limit(0)).count() == 0
