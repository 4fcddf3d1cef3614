"""Drop lines that many documents share, such as licences, menus and footers.

Lines are exploded and normalised, hashed to 128 bits, and counted over
distinct documents. A line over the threshold stays only in the document with
the largest id that holds it. Texts are put together again from the positions
that remain. Only hashes and ids are shuffled to find the lines; texts move
once, and only to meet the positions that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.text import WHITE_SPACE, ascii_lower, let

MIN_CHARS = 40
MIN_DOCS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _marked(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Id, text hash, position and key hash of each line that is long enough to count."""
    key = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.posexplode(_lines(F.col(text_col))).alias("place", "line"))
            .where(F.length("line") >= min_chars)
            .select("id", "version", "place", ascii_lower(key).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("id", "version", "place", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of the text, and ``_n_lines``, ``_n_dropped``.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of ``min_chars`` or more found in ``min_docs`` or more
    distinct ids lose their lines in all documents but the one with the
    largest id. A null text counts as one empty line and comes back empty.
    Rows that repeat an id count as one document and each keep or lose a line
    alike; rows with a null id aren't counted and always lose a shared line.
    All other columns stay as they are.
    """
    lines = _marked(docs, id_col, text_col, min_chars)
    # A line's documents are told apart by (line, id) first and counted within tasks, so that no task gets all rows of a
    # common line. The grouping key is a struct, which makes the join deal out both sides itself and split such lines.
    shared = (lines.select("h1", "h2", "id").distinct().groupBy(F.struct("h1", "h2").alias("line"))
              .agg(F.count("id").alias("n"), F.max("id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("line.h1", "line.h2", "keeper"))
    lost = (lines.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy("id", "version").agg(F.collect_set("place").alias("_lost")))
    rows = docs.join(lost.hint("shuffle_hash"),
                     docs[id_col].eqNullSafe(lost["id"]) & (F.xxhash64(docs[text_col]) == lost["version"]), "left")
    places_lost, text = lost["_lost"], docs[text_col]

    def kept(line: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), places_lost)
        return F.array_join(F.transform(places, lambda i: F.get(line, i)), "\n")

    return rows.select(
        *[F.when(places_lost.isNull(), F.coalesce(text, F.lit(""))).otherwise(let(_lines(text), kept)).alias(c)
          if c == text_col else docs[c] for c in docs.columns],
        F.size(_lines(text)).cast("long").alias("_n_lines"),
        F.coalesce(F.size(places_lost), F.lit(0)).cast("long").alias("_n_dropped"))
