"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CLASHING_NAMES = (
    "block chance copies count digest document fingerprint hits host ids key load mask node piece place position "
    "queue rank region row rows scope score size slice spans stays target toxic trained unit weight words"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "ÄRGER ärger\u00a0\u2003x 🥟\x1f\x85y",
    "\x00 nul \x00",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def random_text(rng: random.Random, num_words, vocab_size=5_000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns that clash with internal names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(partitions, "doc_id", "text")
    )


def make_vectors(spark, rows, vector_col, element_type):
    """Build a DataFrame from (vec_id, vector[, label]) rows, plus columns that clash with internal names."""
    schema = pa.schema(
        {"vec_id": pa.int64(), vector_col: pa.list_(element_type), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def with_task_failures(df):
    """Make each task that reads the DataFrame fail once, then return its rows in a different order on retry."""

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("executor lost")
        for batch in batches:
            yield batch[::-1]

    return df.mapInArrow(fail_once, df.schema)


def brute_force_components(ids, is_linked):
    """Return each row's degree and the smallest id in its connected component, computed by brute force."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    components = {}
    for node in nodes:
        if node not in components:
            visited, stack = {node}, [node]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            components |= dict.fromkeys(visited, min(ids[member] for member in visited))
    return [(len(neighbours[node]), components[node]) for node in nodes]
