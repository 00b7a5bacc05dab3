"""The corpus pipeline keeps good documents once, drops copies and leaks, and stores what is left."""

import random

import corpus_pipeline
from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import decontaminate, quality
from urbanflow.sources.tables import read_table


def test_stages_on_given_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = read_table(spark, data_dir, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir)
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert corpus_pipeline.run(spark, data_dir).count() > 0


def test_stages_on_odd_and_empty_documents(spark, data_root):
    for rows in (ODD_ROWS, []):
        for name, stage in corpus_pipeline.STAGES:
            docs = with_clashing_columns(documents(spark, rows)) if rows else documents(spark, ODD_ROWS).limit(0)
            assert stage(spark, docs, f"{data_root}/sf0.001").count() <= 3 * len(rows), name


def test_rows_with_repeated_or_missing_ids_are_judged_alone(spark):
    generator = random.Random(3)
    good = [" ".join(generator.choices([f"w{i}" for i in range(300)], k=40)) for _ in range(4)]
    leak = "what is the name of the longest river that runs through seven different countries"
    docs = documents(spark, [(1, good[0]), (1, "too short"), (None, good[1]), (None, "short too"), (2, good[2]), (2, good[3] + " " + leak), (None, leak)])
    kept = quality.keep_good_documents(docs)
    assert {r["text"] for r in kept.collect()} == {*good[:3], good[3] + " " + leak, leak}
    clean = decontaminate.drop_contaminated(kept, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert {r["text"] for r in clean.collect()} == set(good[:3])
