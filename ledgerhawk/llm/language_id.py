"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For each bit a binary classifier over
character n-grams tells the languages with a 1 from those with a 0. A text's
margins are decoded to the codeword with the least loss, weighted by how well
each classifier does on the training texts; a near tie is flagged.

Training gathers n-gram counts per language over all labelled texts, in
tables of a fixed size that tasks sum up before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
EXTRA_BITS = 24
MAX_LANGUAGES = 1024
AMBIGUOUS = 0.1
UNKNOWN = "und"
PREDICTION = "struct<lang_pred:string,score:double,ambiguous:boolean>"


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte n-grams of 2 to 4, ASCII letters lower-cased."""
    raw = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8).astype(np.uint32)
    pairs = raw[:-1] << 8 | raw[1:]
    triples = pairs[:-1] << 8 | raw[2:]
    fours = triples[:-1] << 8 | raw[3:]
    hashed = np.concatenate([(g * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(18)
                             for n, g in enumerate((pairs, triples, fours))])
    return np.bincount(hashed, minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """A row of 0 and 1 for each of n languages: one language against the rest, each pair
    against the rest while they are few, then seeded halves."""
    alone = [np.isin(np.arange(n), [i]) for i in range(n if n > 2 else 1)]
    pairs = [np.isin(np.arange(n), p) for p in combinations(range(n), 2) if n > 3 and (n > 4 or 0 in p)] if n <= 8 else []
    rng = np.random.default_rng(n)
    halves = [rng.permutation(n) < n // 2 for _ in range(EXTRA_BITS)] if n > 8 else []
    return np.array(alone + pairs + halves, dtype=np.int8).reshape(-1, n).T


class LanguageModel:
    """Languages, their codewords and one linear classifier for each bit."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        if not languages:
            return
        self.codes = codewords(len(languages)) * 2 - 1
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [np.stack([shares[self.codes[:, b] == s].mean(axis=0) if (self.codes[:, b] == s).any()
                           else np.full(BUCKETS, 1 / BUCKETS) for b in range(self.codes.shape[1])], axis=1)
                 for s in (1, -1)]
        self.weights = np.log(sides[0]) - np.log(sides[1])
        margins = (shares @ self.weights) * self.codes  # of each language's own mean text
        self.trust = np.maximum(margins.min(axis=0), 1e-3)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = gram_counts(text)
        margins = counts @ self.weights / counts.sum() / self.trust
        loss = (np.logaddexp(0, -2 * margins * self.codes) * self.trust).sum(axis=1) / self.trust.sum()
        order = np.argsort(loss, kind="stable")
        odds = np.exp(4 * (loss[order[0]] - loss))
        close = len(order) > 1 and loss[order[1]] - loss[order[0]] < AMBIGUOUS
        return self.languages[order[0]], float(1 / odds.sum()), bool(close)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(*batch.columns):
            known = sums.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
            known += gram_counts(text.as_py())
    for lang, known in sums.items():
        at = np.flatnonzero(known)
        yield pa.record_batch({"lang": [lang] * len(at), "bucket": at, "n": known[at]})


def train(rows: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on all rows with a text and a language.

    What reaches the driver has at most one row per language and bucket. More
    than MAX_LANGUAGES languages raise an error. Without rows the model answers
    ``und`` for every text.
    """
    known = rows.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    n = known.select(lang_col).distinct().count()
    if n > MAX_LANGUAGES:
        raise ValueError(f"{n} languages; at most {MAX_LANGUAGES} are supported")
    table = (known.mapInArrow(_count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    sums = np.zeros((len(languages), BUCKETS))
    sums[np.searchsorted(languages, table["lang"]), table["bucket"]] = table["n"]
    return LanguageModel(languages, sums)


def identify(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.udf(lambda t: shared.value.predict(t), PREDICTION, useArrow=True)(text)
