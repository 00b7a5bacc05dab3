"""A line stays in the first document that holds it, whatever the number of batches."""

import pytest

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    first = {}
    order = lambda i: (i is None, i or 0)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), (True, 0)), order(doc_id))
    stays = lambda i, line: len(key(line)) < 10 or first[key(line)] == order(i)
    return [(i, "\n".join(x for x in (t or "").split("\n") if stays(i, x))) for i, t in rows]


ROWS = [(i, "\n".join([f"line that is only in {i}", "A line that MANY share ", "short", f"a line for group {i % 5}", "É accented line kept apart"][i % 2:])) for i in range(40)]
ROWS += [(41, "é accented line kept apart\na line that many share\n\n a line that many share"), (41, "another row of this id\na line for group 1")]


@pytest.mark.parametrize("batches", [2, 7])
def test_lines_against_brute_force(spark, batches):
    found = line_dedup.drop_repeated_lines(documents(spark, ROWS), batches=batches).collect()
    assert sorted((r["doc_id"], r["kept_text"]) for r in found) == sorted(expected(ROWS))
    assert all(r["n_lines"] - r["n_dropped"] == (len(r["kept_text"].split("\n")) if r["kept_text"] or r["n_lines"] > r["n_dropped"] else 0) for r in found)


def test_odd_rows_and_empty_table(spark):
    rows = [r[:2] for r in ODD_ROWS]
    docs = with_clashing_columns(documents(spark, ODD_ROWS))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = [(r["doc_id"], r["kept_text"]) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(found, key=key) == sorted(expected(rows), key=key)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_compacted_and_dropped(spark):
    runs = line_dedup.LineRuns(spark, buckets=2, fanout=2)
    for n in range(5):
        keys = spark.createDataFrame([(k, 0, n) for k in range(n, n + 3)], "key_a long, key_b int, first_doc long")
        assert {r["key_a"] for r in runs.add_unseen(keys).collect()} == ({0, 1, 2} if n == 0 else {n + 2})
        runs.compact()
    assert sum(map(len, runs.levels)) <= 3
    runs.drop()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(runs.name)]


def test_runs_have_one_sorted_file_per_bucket(spark):
    keys = lambda n: spark.range(1000 * n, 1000 * n + 1000, 1, 20).selectExpr("xxhash64(id) key_a", "hash(id) key_b", "id first_doc")
    with line_dedup.session_settings(spark, line_dedup.RUN_SETTINGS):
        runs = line_dedup.LineRuns(spark, buckets=7)
        for n in range(4):
            runs.add_unseen(keys(n))
            runs.compact()
        tables = [t for level in runs.levels for t in level]
        assert [len(spark.table(t).inputFiles()) for t in tables] == [7, 7]
        assert runs.unseen(keys(3)).count() == 0
        plan = runs.unseen(keys(5))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 2 and plan.count("- Sort [") == 1  # only the new keys are sorted
        runs.drop()
    assert spark.conf.get("spark.sql.legacy.bucketedTableScan.outputOrdering", None) in (None, "false")
