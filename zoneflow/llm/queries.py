"""Queries that run each corpus operator on its full input table, as functions of ``(spark, corpus_dir)``.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Output files are written to the session's
scratch space, and the query results summarise them with counts and checksums.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, inline, length

from zoneflow.llm import (
    embedding_dedup,
    jaccard,
    mixing,
    neighbours,
    packing,
    quality,
    url_filter,
    warc,
)
from zoneflow.llm.archive import WebArchive
from zoneflow.llm.sharding import ShardedCorpus
from zoneflow.llm.token_store import TokenStore
from zoneflow.llm.tokenizing import Vocabulary
from zoneflow.scratch import scratch_folder
from zoneflow.session import tune
from zoneflow.sources.paths import LakePath

# Documents scoring below this threshold are rejected.
LEAST_QUALITY = 0.3

URL_VERDICTS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (LakePath(tune(spark), corpus_dir) / f"{name}.parquet").literal
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercasing word BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return Vocabulary.from_file(path, end_id=2, by_word=True)


def is_held_out() -> Column:
    """Return whether a row's id is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's slice of the sequence's token ids."""
    pieces = sequences.select(
        "sequence_id", "tier", "step_id", "device", "ids", inline("pieces")
    )
    return pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
        "ids",
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group vectors within each label by cosine similarity of at least 0.93, and keep the first of each group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, corpus_dir, "embeddings"), 0.93
    ).vectors


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens and return the location of each piece."""
    return explode_pieces(
        packing.pack(read_table(spark, corpus_dir, "documents"), load_word_vocabulary())
    ).drop("ids")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document using only its text."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = quality.train(documents, read_training_labels(spark, corpus_dir)).score(
        documents
    )
    predicted = (col("score") >= LEAST_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify each page by the longest matching rule in ``URL_VERDICTS``, falling back to the blocklist."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.build_rules(spark, URL_VERDICTS), blocklist
    ).drop("url")


URL_VERDICTS_SQL = """
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), urls AS (
    SELECT page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS host
    FROM rests
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict, false AS is_listed
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, token counts and checksums."""
    store = TokenStore(scratch_folder(spark, "tokens").path)
    store.write(read_table(spark, corpus_dir, "documents"), load_word_vocabulary())
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to 16 shards of nearly equal byte size and return each document's shard and slot."""
    corpus = ShardedCorpus(scratch_folder(spark, "shards").path)
    slot_map = corpus.write(read_table(spark, corpus_dir, "documents"), n_shards=16)
    return corpus.read().selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def text_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), words=5, percent=75
    )


TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents
), placed AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM overlapping o JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * o.n >= 75 * (a.n + b.n - o.n)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the records back, and return their metadata."""
    archive = WebArchive(scratch_folder(spark, "archive").path)
    # The pages table has no fetch timestamp, so use the Unix epoch.
    archive.add_pages(
        read_table(spark, corpus_dir, "pages"), "pages", datetime.fromtimestamp(0, UTC)
    )
    header = col("header")
    return (
        archive.records()
        .withColumn("header", warc.warc_header(col("record")))
        .select(
            warc.header_field(header, warc.PAGE_ID).cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            col("digest").alias("payload_digest"),
            warc.header_field(header, "WARC-Type").alias("record_type"),
            warc.header_field(header, warc.REFERS_TO_PAGE_ID)
            .cast("long")
            .alias("refers_to"),
        )
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first < page_id, 'revisit', 'response') AS record_type, nullif(first, page_id) AS refers_to
FROM (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size and return each document's position in the mix."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "source")
    return mixing.mix(documents, mixing.compute_temperature_targets(documents))
