# All URLs in this file are synthetic test data.
import random

import numpy as np
from pyspark.sql import functions as F

from lodeworks.llm.boosting import BoostedTrees
from lodeworks.llm.queries import URL_RULES
from lodeworks.llm.url_filter import (
    apply_rules,
    filter_urls,
    fit_url_model,
    derive_weak_labels,
)
from lodeworks.sources.tables import create_local_table
from tests.llm.corpus import generate_text
from tests.support import rows


def make_pages(spark, urls):
    return create_local_table(spark, enumerate(urls), "page_id bigint, url string")


def make_rules(spark, rules=URL_RULES):
    return create_local_table(spark, rules, "host string, path string, verdict string")


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name = generate_text(rng, 1)
        tld = rng.choice(["test", "example"])
        yield f"https://{name}.{tld}/{generate_text(rng, rng.randint(1, 4)).replace(' ', '/')}", "allow"
        suffix = rng.choice(
            [f"{rng.getrandbits(64)}", f"{name}?a=b&c=d&e=f", f"{name}.exe"]
        )
        yield f"https://{name}.{tld}/{suffix}", "block"


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    trees = BoostedTrees.fit(features[:3000], labels[:3000])
    assert np.mean((trees.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://É.org/fr/http://net/#?": (
            "É.org",
            "/fr/http://net/",
            "org/fr/",
            "allow",
        ),
        "://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    edge_case_rules = make_rules(
        spark, [*URL_RULES, URL_RULES[0], ("NET", "/", "allow"), (None, "/", "block")]
    )
    annotated_df = apply_rules(make_pages(spark, expected), edge_case_rules)
    assert {url: tuple(rest) for _, url, *rest in annotated_df.collect()} == expected


def test_model_trained_on_bounded_sample_classifies_unseen_urls(spark):
    model = fit_url_model(
        create_local_table(
            spark, generate_labelled_urls(0, 1500), "url string, verdict string"
        ),
        max_rows=1000,
    )
    urls, labels = zip(
        *generate_labelled_urls(1, 200), ("https://a.net/about", "block")
    )
    predictions = rows(
        filter_urls(make_pages(spark, urls), make_rules(spark), model),
        "page_id",
        "verdict",
    )
    assert (
        np.mean([verdict == labels[page_id] for page_id, verdict in predictions]) > 0.97
    )
    assert predictions[-1][1] == "block"


def test_weak_labels_prefer_rules_and_match_keywords_as_whole_words_in_host(spark):
    expected = {
        "http://Big-Casino7.test/": "block",
        "http://casino.org/fr/": "allow",
        "http://roads.test/casino": "allow",
        "http://garden.net/": "block",
        None: "allow",
    }
    annotated_df = apply_rules(make_pages(spark, expected), make_rules(spark))
    assert dict(derive_weak_labels(annotated_df).collect()) == expected
    assert rows(
        derive_weak_labels(annotated_df, []).filter("verdict = 'block'"), "url"
    ) == [("http://garden.net/",)]


def test_model_generalizes_from_suspicious_hosts_but_not_from_blocked_path_to_domain(
    spark,
):
    rng = random.Random(2)

    def generate_urls(count, host_template, path_prefix="en"):
        return [
            f"https://{host_template.format(generate_text(rng, 1))}/{path_prefix}/{rng.randrange(999)}"
            for _ in range(count)
        ]

    benign_urls = generate_urls(600, "{}.example.com")
    suspicious_urls = generate_urls(60, "top-casino-{}-77.com")
    pages_df = make_pages(
        spark, benign_urls + suspicious_urls + generate_urls(60, "{}.example.com", "de")
    )
    verdicts = dict(
        filter_urls(pages_df, make_rules(spark)).select("url", "verdict").collect()
    )
    assert np.mean([verdicts[url] == "allow" for url in benign_urls]) > 0.98
    assert {verdicts[url] for url in suspicious_urls} == {"block"}

    model = fit_url_model(derive_weak_labels(apply_rules(pages_df, make_rules(spark))))
    lookalikes_df = make_pages(spark, generate_urls(5, "best-roulette-{}-24.com"))
    assert (
        rows(filter_urls(lookalikes_df, make_rules(spark), model), "verdict")
        == [("block",)] * 5
    )


def test_allows_all_urls_without_labels_and_preserves_edge_case_rows_and_columns(spark):
    urls = [None, "", "x://a/b", "x://a/b", "x://a/" + "9é" * 100_000]
    pages_df = make_pages(spark, urls).withColumns(
        {name: F.lit(1) for name in ("key", "value", "features", "verdict")}
    )
    result_df = filter_urls(pages_df, make_rules(spark))
    assert rows(result_df, "page_id", "key", "value", "features", "verdict") == [
        (page_id, 1, 1, 1, "allow") for page_id in range(len(urls))
    ]


def test_empty_pages_and_rules_return_no_verdicts(spark):
    assert rows(filter_urls(make_pages(spark, []), make_rules(spark, []))) == []
