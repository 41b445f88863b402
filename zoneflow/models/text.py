"""Text mining: topic clustering for posts and template extraction for logs."""

from collections.abc import Iterable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    ifnull,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
)

from zoneflow.functions import log_lines
from zoneflow.operators.joins import lookup_join, union_by_name
from zoneflow.operators.ranking import ranking_order, top
from zoneflow.scratch import checkpoint, store

# All words are hashed into this many dimensions, which bounds the size of each centroid.
DIMENSIONS = 1 << 13
TERMS_PER_TOPIC = 6
# Over-cluster, then merge: with one cluster per topic, k-means tends to split one topic and combine two others.
CLUSTERS_PER_TOPIC = 4

# (pattern, placeholder) pairs that mask the variable parts of a log line, applied in order.
MASKS = (
    (r'"(?:[^"\\]++|\\.)*+"', '"<text>"'),
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "<uuid>"),
    (r"\d++(?:\.\d++)?+", "<num>"),
)
# These rules only normalise formatting, so they run once per distinct template instead of once per line.
NORMALIZATION_RULES = (
    ("<num>-<num>-<num>", "<date>"),
    ("<num>:<num>:<num>", "<time>"),
    (r"\s++", " "),
    (r"( \S++(?: \S++)?)\1{2,}+", "$1 ..."),
    (r"\A | \z", ""),
)
# A token is a parameter if its slot has at least this many distinct values and the token is rare in that slot.
MIN_VARIANTS = 20
MAX_PARAMETER_SHARE = 0.05


def assign_post_topics(
    posts: DataFrame, k: int = 12, language: str = "french", seed: int = 7
) -> DataFrame:
    """Assign each cleansed post a topic and that topic's top terms, as ``(post_id, date, topic, terms)``.

    Posts are short and usually cover one topic, so they are clustered by their words rather than modelled as
    topic mixtures. Words are weighted, not pruned. The topic is null only if no words remain after stop word removal.
    """
    words = regexp_extract_all(
        lower(ifnull("content", lit(""))), lit(r"[\p{L}\p{M}]{3,}"), 0
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords(language))), " "
    )
    tokenised = store(
        posts.select("post_id", "date", array_except(words, stop_words).alias("words")),
        "words",
    )
    assigned = _cluster_posts(tokenised.filter("size(words) > 0"), k, seed)
    assigned = store(assigned.select(*tokenised.columns, "topic"), "topics")
    return union_by_name(
        [
            lookup_join(assigned, _top_terms_per_topic(assigned), "topic"),
            tokenised.filter("size(words) = 0"),
        ]
    ).select("post_id", "date", "topic", "terms")


def _cluster_posts(posts: DataFrame, k: int, seed: int) -> DataFrame:
    if posts.isEmpty():
        return posts.withColumn("topic", lit(0))
    hashed = HashingTF(
        inputCol="words", outputCol="present", numFeatures=DIMENSIONS, binary=True
    ).transform(posts)
    idf_model = IDF(inputCol="present").fit(hashed)
    doc_freq = np.array(idf_model.docFreq) + 1.0
    # IDF favours rare words; downweight those that are too rare to link posts together.
    weights = (
        np.log((idf_model.numDocs + 2) / doc_freq) ** 2
        * (doc_freq / (doc_freq + np.sqrt(idf_model.numDocs))) ** 2
    )
    vectors = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    ).transform(hashed)
    model = KMeans(
        k=k * CLUSTERS_PER_TOPIC, distanceMeasure="cosine", maxIter=10, seed=seed
    ).fit(vectors)
    cluster_to_topic = _merge_similar_clusters(np.array(model.clusterCenters()), k)
    return model.transform(vectors).withColumn(
        "topic", get(lit(cluster_to_topic.tolist()), "prediction")
    )


def _top_terms_per_topic(assigned: DataFrame) -> DataFrame:
    """Return each topic's top terms, ranked by their share of the topic's posts minus their share of all posts."""
    term_counts = (
        assigned.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    overall_freq = term_counts.groupBy("word").agg(
        (F.sum("count") / assigned.count()).alias("overall")
    )
    term_stats = lookup_join(
        term_counts.join(overall_freq, "word"),
        assigned.groupBy("topic").agg(count("*").alias("size")),
        "topic",
    )
    scored = term_stats.withColumn("excess", expr("count / size - overall"))
    ranked = top(
        scored, ranking_order("excess", "word"), TERMS_PER_TOPIC, per=["topic"]
    )
    return ranked.groupBy("topic").agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("terms")
    )


def _merge_similar_clusters(centroids: np.ndarray, k: int) -> np.ndarray:
    """Merge the most similar pair of clusters until ``k`` remain. Return each cluster's label, from 0 to ``k - 1``."""
    labels = np.arange(len(centroids))
    while labels.max() >= k:
        # Take square roots so that a cluster's dominant term does not outweigh the terms it shares with others.
        merged = np.sqrt(
            [
                centroids[labels == label].sum(axis=0)
                for label in range(labels.max() + 1)
            ]
        )
        merged /= np.linalg.norm(merged, axis=1, keepdims=True)
        similarity = merged @ merged.T - 2 * np.eye(len(merged))
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        labels = np.unique(
            np.where(labels == source, target, labels), return_inverse=True
        )[1]
    return labels


def extract_log_templates(raw_logs: DataFrame) -> DataFrame:
    """Extract log templates, with their time ranges and counts of lines, parsed user IDs and parsed response times.

    Numbers, dates and quoted text are masked first, which leaves few distinct lines. Remaining parameters are
    then inferred from the token distribution at each position and replaced with ``<*>``.
    """
    content = col("content")
    request_time = log_lines.parse_request_time(content)
    lines = raw_logs.filter(content.isNotNull()).select(
        _apply_rewrite_rules(content, MASKS).alias("template"),
        lit(1).alias("n_lines"),
        log_lines.user_id(content).isNotNull().cast("int").alias("n_with_user"),
        log_lines.response_time(content)
        .isNotNull()
        .cast("int")
        .alias("n_with_response_time"),
        request_time.alias("first_seen"),
        request_time.alias("last_seen"),
    )
    normalised = _aggregate_by_template(lines).withColumn(
        "template", _apply_rewrite_rules(col("template"), NORMALIZATION_RULES)
    )
    templates = checkpoint(
        _aggregate_by_template(normalised).withColumn("shape", md5("template"))
    )
    return _aggregate_by_template(
        templates.drop("template").join(_mask_template_parameters(templates), "shape")
    )


def _apply_rewrite_rules(line: Column, rules: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        line = regexp_replace(line, pattern, replacement)
    return line


def _aggregate_by_template(lines: DataFrame) -> DataFrame:
    return lines.groupBy("template").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "n_with_user", "n_with_response_time")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _mask_template_parameters(templates: DataFrame) -> DataFrame:
    """Return ``(shape, template)`` with parameters masked per slot (token count, position and any ``key=`` prefix)."""
    token_array = split("template", " ")
    exploded_tokens = posexplode(token_array).alias("position", "word")
    tokens = templates.select(
        "shape", "n_lines", size(token_array).alias("length"), exploded_tokens
    )
    tokens = tokens.withColumn("key", regexp_extract("word", r"\A\w+=", 0))
    slot_cols = ["length", "position", "key"]

    token_counts = tokens.groupBy(*slot_cols, "word").agg(
        F.sum("n_lines").alias("n_uses")
    )
    slot_stats = token_counts.groupBy(*slot_cols).agg(
        count("*").alias("n_variants"), F.sum("n_uses").alias("n_all")
    )
    parameters = (
        lookup_join(
            token_counts,
            slot_stats.filter(col("n_variants") >= MIN_VARIANTS),
            slot_cols,
        )
        .filter(col("n_uses") <= col("n_all") * MAX_PARAMETER_SHARE)
        .select(*slot_cols, "word", concat("key", lit("<*>")).alias("hidden"))
    )
    output_token = struct("position", coalesce("hidden", "word").alias("word"))
    return (
        lookup_join(tokens, parameters, [*slot_cols, "word"], "left")
        .groupBy("shape")
        .agg(
            array_join(sort_array(collect_list(output_token))["word"], " ").alias(
                "template"
            )
        )
    )
