"""Small column helpers shared by the text operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where lambdas in ``body`` use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII takes the quick built-in path, with the same result."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def joined_digests(rows: DataFrame, value: str, separator: str) -> DataFrame:
    """For each key the ``digest`` (SHA-256, lower-case hex) of its values, joined in their order.

    All columns but ``value`` are the key. Rows of a key must follow each other
    in one partition. Only one hash state is held, so a key may have any number of rows.
    """
    keys = [c for c in rows.columns if c != value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, types = None, None, None

        def made(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*keys, "digest"])

        for batch in batches:
            types, done = [*batch.schema.types[:-1], pa.string()], []
            *parts, values = (c.to_pylist() for c in batch.columns)
            for own, text in zip(zip(*parts), values):
                if state is not None and own == key:
                    state.update((separator + text).encode())
                    continue
                if state is not None:
                    done.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256(text.encode())
            if done:
                yield made(done)
        if state is not None:
            yield made([(*key, state.hexdigest())])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keys)
    return rows.select(*keys, value).mapInArrow(run, f"{schema}, digest string")
