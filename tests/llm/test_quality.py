"""Measures equal a plain count; text that does not look like its language is rejected."""

import random
import re
from collections import Counter

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def test_measures_of_odd_texts():
    generator = random.Random(2)
    texts = [r[1] for r in ODD_ROWS] + ["\n".join(" ".join(generator.choices("abc#", k=4)) for _ in range(n)) for n in range(1, 30)]
    for text in texts:
        assert quality.text_measures((text or "").encode()) == measures(text)


def sentences(generator, words, count):
    return " ".join(generator.choices(words, [1 / (i + 1) for i in range(len(words))], k=count))


def test_odd_text_is_rejected(spark):
    generator = random.Random(3)
    languages = {lang: [f"{start}{x}{y}" for x in "aeiou" for y in "rnstl"] + [start] for lang, start in (("xx", "th"), ("yy", "qu"))}
    good = [(i, sentences(generator, languages[lang], 300), lang, "s") for i, lang in enumerate(["xx", "yy"] * 40)]
    # Made up for the test: symbols glued to words, and words of no language.
    bad = [(100, " ".join(w + "***&&&" for w in good[0][1].split()), "xx", "s"), (101, " ".join(f"zz{i}" for i in range(300)), "yy", "s"),
           (102, "too short", "xx", "s"), (103, "the same five words again " * 30, "xx", "s")]
    docs = with_clashing_columns(documents(spark, good + bad))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(80))


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, [(*r[:2], None, None) for r in ODD_ROWS])
    judged = quality.judge_documents(docs, quality.language_references(docs))
    assert judged.count() == len(ODD_ROWS)
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_references_are_exact_totals(spark, monkeypatch):
    """Words that are common in all documents together, though rare in each part of them."""
    monkeypatch.setattr(quality, "HELD_WORDS", 100)
    rows = [(i, " ".join([f"w{i}x{j}" for j in range(60)] + [f"c{j}" for j in range(12) if i % (j + 1) == 0]), f"l{i % 2}", "web") for i in range(200)]
    expected = {}
    for lang in ("l0", "l1"):
        words = Counter(w for r in rows if r[2] == lang for w in r[1].split())
        expected[lang] = sorted(words, key=lambda w: (-words[w], w))[:5], words.total()
    for parts in (1, 16):
        found = quality.language_references(documents(spark, rows).repartition(parts), 5)
        assert {lang: ([w.decode() for w in common], spread.sum()) for lang, (_, common, spread) in found.items()} == expected
