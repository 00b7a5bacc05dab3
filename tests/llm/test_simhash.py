"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import simhash


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Component of each position under links of at most two bits."""
    component = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    return component


def test_documents_against_all_pairs(spark):
    generator = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(60):
        text = generator.choices(words, k=generator.choice([1, 2, 5, 80]))
        rows += [(10 * i + j, " ".join(text[:-1] + [generator.choice(words)] if j else text)) for j in range(3)]
    rows += [r[:2] for r in ODD_ROWS if len(r[1] or "") < 1000]
    prints = [fingerprint(t) for _, t in rows]
    first = {}
    for (doc_id, _), c in zip(rows, groups(prints)):
        first[c] = min((x for x in (first.get(c), doc_id) if x is not None), default=None)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    expected = [(i, p if p < 1 << 63 else p - (1 << 64), first[c]) for (i, _), p, c in zip(rows, prints, groups(prints))]
    found = simhash.near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_links_of_crowded_fingerprints(spark):
    generator = random.Random(8)
    prints = set()
    for _ in range(4):
        centre = generator.getrandbits(63)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in generator.sample(range(63), generator.randrange(5))))
    prints = sorted(prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert sorted(map(tuple, links.collect())) == [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if (a ^ b).bit_count() <= 2]
    component = {r["node"]: r["component"] for r in simhash.connected_components(links, "a", "b").collect()}
    by_pairs = groups(prints)
    for i, p in enumerate(prints):
        assert component.get(p, p) == min(q for q, c in zip(prints, by_pairs) if c == by_pairs[i])


def test_one_document_of_each_group_stays(spark):
    docs = with_clashing_columns(documents(spark, [(3, "a b c d"), (2, "A b c d"), (2, "A b c d"), (5, "another text of words"), (None, "a b c d"),
                                             (5, "one id but other words"), (None, "no id and no copy either"), (None, "no id and no copy either")]))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, "no id and no copy either"), (2, "A b c d"), (5, "another text of words"), (5, "one id but other words")]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in simhash.connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}


def test_no_join_gathers_a_side_on_the_driver(spark, capsys):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    simhash.fingerprint_links(prints).explain()
    simhash.near_duplicate_groups(documents(spark, [(1, "a b c d"), (2, "a b c d")])).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
