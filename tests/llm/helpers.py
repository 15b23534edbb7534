"""Synthetic texts and small DataFrames for the corpus tests."""

import random
import re
import zlib
from collections import Counter

import duckdb

from staycourse.operators.frames import create_literal_df
from staycourse.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def make_random_words(count, seed, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df, *names):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in names])


def collect_row_counts(df):
    """Collect a DataFrame's rows into a multiset."""
    return Counter(map(tuple, df.collect()))


def lower_words(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def query_corpus(query, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda t: zlib.crc32(t.encode()), ["TEXT"], "BIGINT"
        )
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()
