"""Finding secrets in texts: known forms, and strings that pass for random.

Three known forms are found by pattern: an assignment to a name such as
``password`` or ``api_key``, cloud access key ids, and long hexadecimal
strings.  Further long strings are judged by a battery of randomness tests.
A string's encoding (hexadecimal, base 32, base 36 or base 64) is inferred
from its characters; then three tests ask whether it could be a random key in
that encoding: chi-squared uniformity over the alphabet, the number of runs
above and below the alphabet's middle, and the correlation of neighbouring
characters.  Strings for which randomness is rejected are ordinary text.  How
strong a rejection must be is set for each class of lengths by the
Benjamini-Hochberg procedure over all strings of the corpus, so that at most
the stated share of those set aside are real keys.

Spans count code points; the end is exclusive.  A NULL or empty text has no
spans.  Rows that repeat a document id are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.llm.batches import cut_lineage
from urbanflow.operators.lookups import broadcast_if_small
from urbanflow.sources.tables import read_table

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans with the same start are listed, with the pattern of each.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED = 6
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings with the pattern that a string must match whole, tried in this order, and their alphabets.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    (r"", UPPER + LOWER + DIGITS + "+/"),
)


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(
        found, lambda match, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), F.get(gaps, i).alias("gap"), match.alias("match"))))


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match of any pattern, and one row without a kind for a document without matches.

    ``row`` tells the input's rows apart.  Only the matches leave the task that reads a text.
    """
    nothing = F.array().cast("array<struct<kind:int,number:int,gap:int,match:string>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), k, p), nothing) for k, p in enumerate(PATTERNS.values())])
    before = Window.partitionBy("row", "kind").orderBy("number")
    length = F.char_length("match")
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .select("row", "doc_id", F.explode_outer(found).alias("found")).select("row", "doc_id", "found.*")
            .withColumn("end", F.sum(F.col("gap") + length).over(before))
            .withColumn("start", F.col("end") - length).drop("number", "gap"))


def _occurrences(text: Column, part: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, part, F.lit("")))) / F.char_length(part)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal number exceeds z (logistic approximation, absolute error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(text: Column) -> Column:
    """p-value of the claim that ``text`` is a random key in its encoding: three tests, the strictest counts."""
    body = F.translate(F.rtrim(text, F.lit("=")), "-_", "+/")
    result = None
    for pattern, alphabet in reversed(ENCODINGS):
        size, n = float(len(alphabet)), F.char_length(body).cast("double")
        letters = F.array(*[F.lit(c) for c in alphabet])
        squares = F.aggregate(F.transform(letters, lambda c: F.pow(_occurrences(body, c), 2)), F.lit(0.0), lambda a, b: a + b)
        uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        half = len(alphabet) // 2
        bits = F.translate(body, alphabet, "0" * half + "1" * (len(alphabet) - half))
        ones = _occurrences(bits, F.lit("1"))
        runs = 1 + _occurrences(bits, F.lit("01")) + _occurrences(bits, F.lit("10"))
        expected = 2 * ones * (n - ones) / n + 1
        spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
        run_score = F.when(spread > 0, F.abs(runs - expected) / spread).otherwise(F.sqrt(n))
        codes = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        count, total = F.char_length(body), add(codes)
        # Sums of squares and of neighbours' products around the mean, from plain sums, so that the work is linear.
        variance = add(F.transform(codes, lambda c: c * c)) - total * total / n
        products = add(F.zip_with(F.slice(codes, F.lit(1), count - 1), F.slice(codes, F.lit(2), count - 1), lambda a, b: a * b))
        ends = F.element_at(codes, 1) + F.element_at(codes, -1)
        together = products - total / n * (2 * total - ends) + (n - 1) * total * total / (n * n)
        serial = F.when(variance > 1e-6, F.abs(together / variance + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n))
        p = F.least(F.lit(1.0), 3 * F.least(_upper_tail(uniform), 2 * _upper_tail(run_score), 2 * _upper_tail(serial)))
        result = p if result is None else F.when(F.regexp_like(body, F.lit(pattern)), p).otherwise(result)
    return result


def find_secrets(docs: DataFrame, false_rejections: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per span: row, doc_id, kind, start, end; a document without any has one row with a NULL kind.

    Random-looking strings inside a span of a known form are not listed again.
    """
    kinds = list(PATTERNS)
    spans = candidate_spans(docs, id_col, text_col)
    value = F.regexp_extract("match", ASSIGNED, 1)
    tested = F.col("kind") == kinds.index("random")
    spans = cut_lineage(
        spans.withColumn("short", (F.col("kind") == 0) & (F.char_length(value) < MIN_ASSIGNED))
        .withColumn("p", F.when(tested, randomness(F.col("match"))))
        .withColumn("length_class", F.when(tested, F.floor(F.log2(F.char_length("match"))))).drop("match"))
    # Benjamini-Hochberg on binned p-values: the largest bin edge e for which the number of p-values up to e is at least tests * e / level.
    edge = F.pow(F.lit(10.0), -F.floor(-20 * F.log10(F.greatest(F.col("p"), F.lit(1e-12)))) / 20)
    upto = Window.partitionBy("length_class").orderBy("edge")
    limits = (spans.where("p is not null").groupBy("length_class", edge.alias("edge")).count()
              .withColumn("found", F.sum("count").over(upto))
              .withColumn("tests", F.sum("count").over(Window.partitionBy("length_class")))
              .where(F.col("found") >= F.col("tests") * F.col("edge") / false_rejections)
              .groupBy("length_class").agg(F.max("edge").alias("limit")))
    judged = spans.join(broadcast_if_small(limits), "length_class", "left")
    ordinary = F.coalesce(F.col("p") <= F.col("limit"), F.lit(False))
    known_end = F.max(F.when((F.col("kind") < kinds.index("random")) & ~F.col("short"), F.col("end"))).over(
        Window.partitionBy("row").orderBy("start", "kind"))
    inside = F.coalesce((F.col("kind") == kinds.index("random")) & (known_end >= F.col("end")), F.lit(False))
    name = F.element_at(F.array(*[F.lit(k) for k in kinds]), F.col("kind") + 1)
    dropped = F.col("kind").isNull() | F.coalesce(F.col("short"), F.lit(False)) | ordinary | inside
    return judged.select("row", "doc_id", F.when(~dropped, F.col("kind")).alias("kind_order"), F.when(~dropped, name).alias("kind"), "start", "end")


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: the counts of the known forms, a digest of their spans and the list of all spans."""
    spans = find_secrets(docs, **options)
    listed = F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", "kind_order", "end", "kind"))))
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return (spans.groupBy("row", "doc_id").agg(count("assign").alias("n_assign"), count("access").alias("n_access"),
                                               count("hex").alias("n_hex"), listed.alias("found"))
            .select("doc_id", "n_assign", "n_access", "n_hex",
                    F.sha2(text(F.filter("found", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
                    text(F.col("found")).alias("spans")))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))
