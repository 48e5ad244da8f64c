import itertools
import re

import pytest
from pyspark.sql import functions as F

from marketloom.llm.bloom import BlockedBloomFilter
from marketloom.llm.queries import URL_RULES, url_verdicts
from marketloom.llm.url_filter import apply_url_rules
from tests.brute_force.basics import read
from tests.llm.corpus import create_df
from tests.support import assert_rows, rows

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "options", [{}, {"bits_per_entry": 0.1, "max_broadcast_bytes": 0}]
)
def test_matches_brute_force_even_with_saturated_bloom_filter(spark, options):
    # All URLs are synthetic.
    hosts = [
        "org",
        "example.org",
        "A.EXAMPLE.org",
        "badexample.org",
        "x.com",
        "x.com:80",
        "É.com",
        ".org",
        "org.",
        "",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/en/12?a#b",
        "/EN/1",
        "/de/\nx",
        "?/de/",
        "#/fr/",
        "/fr/http://a.org/",
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://org/",
        f"a://{'x.' * 5000}com/de/{'y' * 100_000}",
    ]
    urls += [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    rules = [
        *URL_RULES,
        ("com", "/fr/", "block"),
        ("x.com", "/d", "allow"),
        ("x.com", "", "block"),
    ]
    rules += [(f"h{i}.net", "/", "block") for i in range(600)]
    pages = [*enumerate(urls), *enumerate(urls), (None, urls[-1])]
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGES), create_df(spark, rules * 2, RULES), **options
    )
    assert_rows(
        verdicts_df,
        [(page_id, url, *brute_force(url, rules)) for page_id, url in pages],
    )


def test_blocklist_matches_normalized_urls_and_rules_take_precedence(spark):
    blocklist_df = create_df(
        spark,
        zip(["https://bad.net/a?x=1&y=2", "http://ok.org/a", "no address", None]),
        "url string",
    )
    urls = [
        "HTTP://me@WWW.Bad.net:80/a/?y=2&utm_source=z&x=1#top",
        "https://bad.net/a?x=2",
        "http://ok.org/a",
        None,
    ]
    rules_df = create_df(
        spark,
        [("ORG", None, "allow"), (None, "/", "block"), ("net", "/", "maybe")],
        RULES,
    )
    verdicts = rows(
        apply_url_rules(
            create_df(spark, enumerate(urls), PAGES), rules_df, blocklist_df
        ),
        "page_id",
        "rule",
        "verdict",
    )
    assert set(verdicts) == {
        (0, None, "block"),
        (1, None, "allow"),
        (2, "org", "allow"),
        (3, None, "allow"),
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(
        F.col("id"), F.col("id").cast("string").alias("key")
    )
    bloom = BlockedBloomFilter(keys_df.where("id < 10000"), "key", 10_000)
    true_positives, false_positives = (
        bloom.possible_hits(keys_df)
        .selectExpr("count_if(id < 10000)", "count_if(id >= 10000)")
        .first()
    )
    assert true_positives == 10_000 and false_positives < 150
    assert bloom.certain_misses(keys_df).count() == 50_000 - false_positives


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        create_df(spark, [], PAGES), create_df(spark, URL_RULES, RULES)
    ).isEmpty()
    assert rows(
        apply_url_rules(
            create_df(spark, [(1, "a://b")], PAGES), create_df(spark, [], RULES)
        ),
        "verdict",
    ) == [("allow",)]


def test_sample_verdicts_match_brute_force_without_python_udfs_or_html_scan(
    spark, data_root
):
    verdicts_df = url_verdicts(spark, str(data_root / "sf0.01"))
    pages = read(data_root / "sf0.01", "pages")
    assert_rows(
        verdicts_df,
        [(page["page_id"], *brute_force(page["url"], URL_RULES)) for page in pages],
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|html",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
