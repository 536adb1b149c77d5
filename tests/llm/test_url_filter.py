"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tapehouse.llm.boosting import fit_trees
from tapehouse.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm.samples import random_text, table

RULES = [
    UrlRule("allow", "test", "/"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
    UrlRule("block", "www.shop.test", "/en/"),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def made_up_url(seed: int) -> tuple[str, bool]:
    """Return a synthetic ``(url, blocked)`` pair.

    Blocked URLs have an auto-generated host, a bad TLD, or many query parameters on a shallow path.
    """
    rng = random.Random(seed)
    name = random_text(seed, 1)
    query_string = "?" + "&".join(f"{word}=1" for word in random_text(seed, 6).split())
    return [
        (f"http://{name}{rng.randrange(10**4, 10**7)}.test/{name}", True),
        (f"https://www.{name}.invalid/{rng.randrange(999)}", True),
        (f"https://{name}.test/go{query_string}", True),
        (f"https://{name}.test/a/b/c{query_string}", False),
        (f"https://www.{name}.example/{rng.randrange(999)}", False),
        (f"http://{name}.test/{name}{rng.randrange(10**7)}", False),
    ][seed % 6]


def test_trees_learn_feature_interaction(spark):
    features = dict(zip("ab", np.random.default_rng(0).random((2, 2000))))
    targets = (features["a"] > 0.3) ^ (features["b"] > 0.6)
    scored_df = spark.createDataFrame(pa.table(features)).select(
        fit_trees(features, targets).probability()
    )
    assert ((scored_df.toArrow()[0].to_numpy() > 0.5) == targets).mean() > 0.97


def test_model_generalizes_to_unseen_urls(any_session):
    training_rows = [
        *map(made_up_url, range(600)),
        (None, True),
        ("http://a.test/", None),
    ]
    urls, blocked = zip(*map(made_up_url, range(600, 900)))
    model = train_url_model(
        make_labelled_urls_df(any_session, training_rows), max_examples=400
    )
    predictions = classify_urls(
        make_pages_df(any_session, enumerate(urls)), model
    ).collect()
    assert (
        np.mean(
            [(row.verdict == "block") == blocked[row.page_id] for row in predictions]
        )
        > 0.97
    )
    assert len(predictions) == 300


def test_url_parsing_and_rule_matching(spark):
    long_path = "/" + "é/" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "shop.test/en/": ("", "", None, "allow"),
        "HTTP://M.Shop.TEST/en/A?x=/y#z": (
            "m.shop.test",
            "/en/A",
            "shop.test/en/",
            "block",
        ),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", "allow"),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", "allow"),
        "http://www.shop.test/en/": (
            "www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        "http://shop.test?to=http://b.test/en/": ("shop.test", "", None, "allow"),
        "http://shop.test:80/en/": ("shop.test:80", "/en/", None, "allow"),
        "://Ä.test/a\nb#c": ("Ä.test", "/a\nb", "test/", "allow"),
        f"x://test{long_path}": ("test", long_path, "test/", "allow"),
    }
    untrained_model = train_url_model(make_labelled_urls_df(spark, []))
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url) for url in cases] * 2), untrained_model, RULES
    )
    assert [row[1:5] for row in classified_df.collect()] == [*cases.values()] * 2
    assert (
        classify_urls(make_pages_df(spark, []), untrained_model, RULES).collect() == []
    )
