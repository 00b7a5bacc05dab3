"""Small document tables that the tests build."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return spark.createDataFrame([(r[0], r[1], *(r[2:] or ("en", "web")), None if r[1] is None else len(r[1])) for r in rows], SCHEMA)


def with_clashing_columns(docs):
    """The same documents with further columns whose names the operators use themselves."""
    names = ["row", "size", "copies", "rank", "bin", "kind", "start", "end", "kept", "fingerprint", "component_id", "item_id",
             "pos", "batch", "ids", "n_tokens", "count", "n", "word", "label", "held_out", "score", "n_lines", "tie", "taken_id"]
    return docs.select("*", *[F.lit("other").alias(n) for n in names])


# Made up for the tests: texts at the edges of what operators meet.
ODD_ROWS = [(1, "same text here"), (1, "same text here"), (2, None), (None, "a text without an id"), (3, ""), (4, " \n\t "),
            (5, "É ümlaut ñandú 😀 don't"), (6, "word " * 40_000), (7, "x" * 100_000), (8, None, None, None)]
