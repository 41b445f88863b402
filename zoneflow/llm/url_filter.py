"""URL classification against a blocklist and a rule set of any size, using only DataFrame operations.

The blocklist contains individual pages and is compared in canonical form, so URL variants cannot bypass it.
A rule consists of a host and a path prefix. It matches paths with that prefix on the host and all its subdomains.
Both lookups are prefiltered with a blocked Bloom filter, so only candidate matches reach the exact hash join.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from zoneflow.functions.values import pushdown_barrier, null_if_empty
from zoneflow.llm.bloom import BlockedBloom
from zoneflow.llm.frames import row_as_struct
from zoneflow.operators.joins import union_by_name
from zoneflow.scratch import store

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Query parameters used only to track traffic sources.
_TRACKING_PARAM = r"\A(?:utm_[^=]*|fbclid|gclid|msclkid)(?:=|\z)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "is_listed")


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract a URL's ASCII-lowercased host and its path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def canonical(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, empty and ``.`` segments, index page, trailing slash,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host, path = parse_host_and_path(url)
    host = regexp_replace(host, r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", "")
    path = regexp_replace(path, r"/\.?(?=/)|/(?:index\.html?)?\z", "")
    params = split(regexp_extract(url, r"(?s)\A(?>.*?://)[^?#]*+\?([^#]*)", 1), "&")
    query = array_join(
        sort_array(
            F.filter(
                params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
            )
        ),
        "&",
    )
    return concat(null_if_empty(host), concat_ws("?", path, null_if_empty(query)))


def build_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build rules for ``classify_urls`` from a small mapping such as ``{"example.org/ads/": "block"}``."""
    entries = create_map(*(lit(part) for entry in verdicts.items() for part in entry))
    return spark.range(1, numPartitions=1).select(
        explode(entries.cast("map<string,string>")).alias("url", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for every ``url`` in ``pages``.

    ``rules`` has ``(url, verdict)`` and ``blocklist`` has ``url``, with or without a scheme. The longest matching rule
    takes precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null, and the page is blocked
    if blocklisted and allowed otherwise. ``bits_per_key`` sizes the Bloom filters: it affects cost, never the result.

    All rows, including duplicates, are preserved with their other columns. Null or malformed URLs are allowed.
    Entries without a host, and rules with a verdict other than allow or block, are ignored. A rule listed with both
    verdicts resolves to block. Any of the three inputs may be empty.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        row_as_struct(pages, _OUTPUT_COLUMNS),
        url.alias("url"),
        *parse_host_and_path(url)
    )
    urls = parsed.drop("row")
    matches = [
        _match_rules(urls, rules, bits_per_key).withColumn("is_listed", lit(False))
    ]
    if blocklist is not None:
        matches.append(
            _find_blocklisted_urls(urls, blocklist, bits_per_key).withColumn(
                "is_listed", lit(True)
            )
        )
    verdicts = (
        union_by_name(matches)
        .groupBy("url")
        .agg(F.max("fit").alias("fit"), F.max("is_listed").alias("is_listed"))
    )
    # Materialize the verdicts so Spark knows their size and, if they are small, can avoid shuffling the pages.
    verdicts = store(
        verdicts.select("url", "fit.rule", "fit.verdict", "is_listed"), "url-verdicts"
    )
    return parsed.join(verdicts, "url", "left").selectExpr(
        "row.*",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(is_listed, 'block', 'allow')) AS verdict",
        "is_listed IS TRUE AS is_listed",
    )


def _find_blocklisted_urls(
    urls: DataFrame, blocklist: DataFrame, bits_per_key: float
) -> DataFrame:
    """Return each ``url`` whose canonical form is on the blocklist."""
    keys = store(
        blocklist.select(canonical(_with_scheme()).alias("key")).dropna().distinct(),
        "blocklist",
    )
    bloom = BlockedBloom.of(keys, keys.count(), bits_per_key)
    candidates = bloom.possible(
        urls.select("url", pushdown_barrier(canonical(col("url"))).alias("key")),
        col("key"),
    )
    return candidates.join(keys.hint("shuffle_hash"), "key").select("url")


def _match_rules(urls: DataFrame, rules: DataFrame, bits_per_key: float) -> DataFrame:
    """Return ``(url, fit)`` for each matching rule, where the greatest ``fit`` takes precedence.

    A rule can match any domain suffix and any path prefix of a URL. The Bloom filter first prunes the domains and
    then the path prefixes that appear in no rule.
    """
    rules = rules.select(*parse_host_and_path(_with_scheme()), "verdict").toDF(
        "domain", "prefix", "verdict"
    )
    valid_rules = rules.filter("domain <> '' AND verdict IN ('allow', 'block')")
    rules = store(
        valid_rules.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict")),
        "url-rules",
    )
    # Safe to collect: the number of distinct path lengths is bounded by the length of the longest rule.
    n_rules, max_labels, path_lengths = rules.agg(
        count("*"), F.max(size(split("domain", r"\."))), collect_set(length("prefix"))
    ).first()
    rule = concat("domain", "prefix")
    bloom = BlockedBloom.of(
        rules.select(explode(array("domain", rule))), 2 * n_rules, bits_per_key
    )

    domains = urls.withColumn(
        "domain", explode(_domain_suffixes(col("host"), max_labels or 1))
    )
    prefixes = (
        bloom.possible(domains, col("domain"))
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter("length <= length(path)")
        .withColumn("prefix", left("path", "length"))
    )
    matches = bloom.possible(prefixes, rule).join(
        rules.hint("shuffle_hash"), ["domain", "prefix"]
    )
    return matches.select(
        "url",
        struct(length(rule), length("domain"), rule.alias("rule"), "verdict").alias(
            "fit"
        ),
    )


def _with_scheme() -> Column:
    return when(col("url").rlike(r"\A[^/?#]*://"), col("url")).otherwise(
        concat(lit("://"), "url")
    )


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes: its last label, its last two labels and so on, up to ``max_labels``."""
    depths = sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels)))
    return transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
