"""Quality rules: repetition and length limits, and likeness to trusted text.

The likeness of a document is the mean log-likelihood ratio of its hashed word
n-grams between two multinomials: trusted texts and the raw corpus. Dividing
by the number of n-grams makes long and short documents comparable, and one
threshold decides every document alike, without drawing lots.

All of it is DataFrame and SQL functions. The multinomials are a table of
BUCKETS rows whatever the size of the corpus, so each document is scored where
it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.llm.text import WHITE_SPACE, let, words

BUCKETS = 1 << 15
MAX_TRUSTED = 200_000
MIN_RATIO = -0.12
MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8
SMOOTHING = 5.0


def gram_buckets(hashes: Column) -> Column:
    """Buckets of all single words and word pairs, from the words' hashes."""
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS))), pairs)


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def ratio_table(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> Column:
    """A constant array with the log ratio of trusted to raw share for each bucket.

    The ratio is that of a bucket's trusted count to the count expected from
    its raw share, both smoothed, so rare words say little either way. Raw
    counts cover all documents. Trusted counts cover the documents of at
    most MAX_TRUSTED trusted ids, chosen by hash.
    """
    chosen = (trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(MAX_TRUSTED))
    grams = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["trusted_id"], "left")
             .select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                     F.explode(let(word_hashes(F.col(text_col)), gram_buckets)).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
    sums = counts.withColumns({"all_raw": F.sum("raw").over(Window.partitionBy()),
                               "all_trusted": F.sum("trusted").over(Window.partitionBy())})
    expected = F.col("raw") * F.col("all_trusted") / F.col("all_raw")
    ratio = F.log((F.col("trusted") + SMOOTHING) / (expected + SMOOTHING))
    ratios = ["0"] * BUCKETS
    for bucket, ratio in sums.select("bucket", F.round(ratio, 5)).collect():
        ratios[bucket] = str(ratio)
    return F.split(F.lit(",".join(ratios)), ",").cast("array<double>")


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in the text."""
    windows = F.when(F.size(hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>"))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, j: (
            (x["h"] == F.get(o, j + 1)["h"]) | (j > 0) & (x["h"] == F.get(o, F.greatest(j - 1, F.lit(0)))["h"]))))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
        return F.aggregate(places, start, lambda done, i: F.struct(
            (done["n"] + i + WINDOW - F.greatest(i, done["upto"])).alias("n"), (i + WINDOW).alias("upto")),
            lambda done: done["n"])

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the counts behind the rules, ``likeness`` and ``kept``.

    ``trusted`` holds ids of trusted documents in ``id_col``. A null text has
    no words. Documents that fail a base rule (too few words, too many
    repeated ones) are rejected; the others are kept if their likeness is at
    least MIN_RATIO. Repeated rows are judged each. Without trusted ids the
    likeness compares the corpus with an even distribution.
    """
    ratios = ratio_table(docs, trusted, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col), let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.transform(w, lambda x: F.xxhash64(x)).alias("hashes"))).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"))
    likeness = let(F.struct(ratios.alias("ratios"), let(F.col("w")["hashes"], gram_buckets).alias("grams")), lambda p: (
        F.aggregate(p["grams"], F.lit(0.0), lambda total, g: total + F.get(p["ratios"], g.cast("int")))
        / F.greatest(F.size(p["grams"]), F.lit(1))))
    scored = found.select(id_col, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines",
                          let(F.col("w")["hashes"], repeated_words).cast("long").alias("n_repeat_words"),
                          likeness.alias("likeness"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= MIN_RATIO))
