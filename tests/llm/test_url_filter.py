import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.helpers import apply_column_function, row_counts, collect_rows
from tests.llm.corpus import with_conflicting_columns
from zoneflow.llm import bloom
from zoneflow.llm.queries import URL_VERDICTS
from zoneflow.llm.url_filter import canonical, classify_urls, build_rules
from zoneflow.session import create_small_dataframe


def make_pages(spark, urls):
    return create_small_dataframe(spark, zip(urls), "url string")


def brute_force_verdict(
    url: str, verdicts: dict[str, str], default_verdict: str
) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule), rule.index("/"), rule, verdict)
        for rule, verdict in verdicts.items()
        if f".{host.lower()}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return url, *max(matching_rules, default=(0, 0, None, default_verdict))[2:]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "ftp://É.example.com/de/é\n": ("É.example.com", "/de/é\n", "com/de/", "block"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.net/to/http://example.com/de/": (
            "example.net",
            "/to/http://example.com/de/",
            None,
            "allow",
        ),
        f"http://{'a.' * 9000}com/fr/{'b' * 9000}": (
            "a." * 9000 + "com",
            "/fr/" + "b" * 9000,
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(make_pages(spark, list(expected) * 2)),
        build_rules(spark, URL_VERDICTS),
    )
    actual = row_counts(
        classified_df, "url", "host", "path", "rule", "verdict", "domain", "`a.b`"
    )
    assert actual == {
        (url, *result, "theirs", "theirs"): 2 for url, result in expected.items()
    }


@pytest.mark.parametrize(("bits_per_key", "broadcast_bytes"), [(16, 1 << 20), (0.1, 0)])
def test_verdicts_are_exact_for_any_bloom_filter_accuracy_or_size(
    spark, monkeypatch, bits_per_key, broadcast_bytes
):
    monkeypatch.setattr(bloom, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def random_host_and_path() -> str:
        host = ".".join([*rng.choices("abcd", k=rng.randint(1, 3)), "test"])
        return f"{host}/{''.join(rng.choices('xy/', k=rng.randint(1, 4)))}"

    verdicts = {
        random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [
        f"https://{re.sub('/+', '/', random_host_and_path())}page" for _ in range(1500)
    ]
    listed_urls = set(urls[:300])
    blocklist_df = make_pages(
        spark,
        [
            *(
                url.replace("https://", "WWW.") + "/?utm_source=x"
                for url in listed_urls
            ),
            None,
            "",
        ],
    )
    rules_df = create_small_dataframe(
        spark, verdicts.items(), "url string, verdict string"
    )
    classified_df = classify_urls(
        make_pages(spark, urls), rules_df, blocklist_df, bits_per_key
    )
    expected = [
        (
            *brute_force_verdict(
                url, verdicts, "block" if url in listed_urls else "allow"
            ),
            url in listed_urls,
        )
        for url in urls
    ]
    assert row_counts(classified_df, "url", "rule", "verdict", "is_listed") == Counter(
        expected
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    expected_by_url = {
        "HTTPS://someone@WWW.Example.org.:443//a/./b/index.html?z=1&utm_medium=m&&a=2#top": "example.org/a/b?a=2&z=1",
        "http://example.org/a/b/?a=2&z=1&gclid": "example.org/a/b?a=2&z=1",
        "http://example.org/?utm_source=feed": "example.org",
        "http://example.org:8080/A#http://other.example?q": "example.org:8080/A",
        "http:///a": None,
        None: None,
    }
    assert apply_column_function(spark, canonical, expected_by_url) == list(
        expected_by_url.values()
    )


def test_rules_accept_full_urls_and_invalid_rules_are_ignored(spark):
    entries = [
        ("HTTPS://A.test/x?q", "allow"),
        ("a.test/x#f", "block"),
        ("b.test", "allow"),
        ("c.test/", "maybe"),
    ]
    entries += [(None, "block"), ("", "block"), ("d.test", None)]
    rules_df = create_small_dataframe(spark, entries, "url string, verdict string")
    pages_df = make_pages(
        spark,
        [
            "http://a.test/xy",
            "http://b.test",
            "http://c.test/",
            "http://d.test/",
            "none",
        ],
    )
    assert collect_rows(
        classify_urls(pages_df, rules_df).orderBy("url"), "rule", "verdict"
    ) == [
        ("a.test/x", "block"),
        ("b.test", "allow"),
        *[(None, "allow")] * 3,
    ]
    assert set(
        collect_rows(classify_urls(pages_df, build_rules(spark, {})), "rule", "verdict")
    ) == {(None, "allow")}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(col("id").cast("string"))
    candidates_df = bloom.BlockedBloom.of(
        keys_df.filter("id < 20000"), 20_000
    ).possible(keys_df, col("id"))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0 < candidates_df.filter("id >= 20000").count() < 0.002 * 180_000
