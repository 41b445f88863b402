"""Data builders and brute-force references for the corpus tests. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from zoneflow.session import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
# Names that collide with the operators' intermediate or output columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "chunk",
    "pool",
    "shard",
    "size",
    "digest",
    "original",
    "stream",
    "name",
    "amount",
    "end",
    "slot",
    "block",
    "host",
    "domain",
    "verdict",
    "score",
    "vector",
    "position",
    "version",
    "payload",
    "a.b",
    "odd `name`",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Été ΟΔΟΣ İstanbul é ́x a b c\x1cd\x85e \x00 😀😀 日本語",
    "it's we'll 's 12345 !!?? <|endoftext|> a<|startoftext|>b",
    "x" * 5000,
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ra",
        "tu",
        "ne",
        "so",
        "vi",
        "an",
        "el",
        "pé",
        "qua",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def make_prose(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
