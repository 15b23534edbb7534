from itertools import product

import pytest

from staycourse.llm.urls import UrlRule, classify_urls, train_url_model
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import make_random_words, with_clashing_columns

# All URLs in this module are synthetic.
LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "tie.test"),
    UrlRule("block", "tie.test"),
]


def make_labelled_urls(spark, seed):
    templates = (
        "https://{topic}-{name}.test/",
        "http://www.{name}.test/{topic}/{name}.html",
    )
    blocked_by_topic = {
        "casino": True,
        "pills": True,
        "garden": False,
        "physics": False,
    }
    rows = [
        (template.format(topic=topic, name=name), blocked_by_topic[topic])
        for template, topic, name in product(
            templates, blocked_by_topic, make_random_words(30, seed)
        )
    ]
    return create_literal_df(
        spark, [*rows, (None, True), ("http://a.test", None)], LABELLED_URL_SCHEMA
    )


def test_classifies_unseen_urls_by_topic_in_host_or_path(spark):
    model = train_url_model(make_labelled_urls(spark, 1), max_examples=150)
    classified_rows = classify_urls(
        make_labelled_urls(spark, 2).dropna(), model
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in classified_rows)


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    expected = {
        "http://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://b.org/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://tie.test#/x": ("tie.test", "", "tie.test", "block"),
        "x://É.org/\n" + "y" * 10**6: ("É.org", "/\n" + "y" * 10**6, "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = create_literal_df(spark, [[url] for url in expected] * 2, "url string")
    untrained_model = train_url_model(create_literal_df(spark, [], LABELLED_URL_SCHEMA))
    classified_rows = classify_urls(
        with_clashing_columns(urls_df, "host", "verdict"), untrained_model, RULES
    ).collect()
    assert len(classified_rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert classify_urls(urls_df.limit(0), untrained_model).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allows or blocks"):
        UrlRule("deny", "test")
