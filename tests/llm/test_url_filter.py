"""Test rule-based and model-based URL classification. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.llm.text_arrays import span_hashes
from reelkin.llm.url_filter import (
    UrlRule,
    classify_urls,
    starter_labels,
    train_url_model,
)
from tests.llm.made_up import with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(starter_labels(spark))


def run_url_filter(spark, model, urls, rules=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )
    return classify_urls(pages_df, model, rules).orderBy("page_id").collect()


def test_model_generalizes_to_unseen_hosts(spark, model):
    blocked = [
        "grand-casino",
        "top-bets",
        "adult-chat",
        "miracle-pills",
        "spam-hub",
        "ads-network",
        "xxx-porn",
    ]
    allowed = [
        "astronomy",
        "riverside-school",
        "knitting",
        "tidal-data",
        "jazz-archive",
        "bird-atlas",
        "oldmaps",
    ]
    allowed += ["adult-education", "essex-library", "country-roads"]
    rows = run_url_filter(
        spark,
        model,
        [f"https://www.{name}.example.com/en/12" for name in blocked + allowed],
    )
    assert [row.verdict for row in rows] == ["block"] * len(blocked) + ["allow"] * len(
        allowed
    )


def test_benign_path_does_not_override_blocked_host(spark, model):
    assert (
        run_url_filter(spark, model, ["http://royal-casino.test/education/history"])[
            0
        ].verdict
        == "block"
    )


def test_model_learns_path_features(spark):
    pages_df = spark.range(400).selectExpr(
        "id",
        "id % 3 = 0 AS blocked",
        "concat('http://', md5(string(id)), '.example/', if(id % 3 = 0, 'promo/', 'story/'), id) AS url",
    )
    held_out_df = classify_urls(
        pages_df.filter("id >= 200"), train_url_model(pages_df.filter("id < 200"))
    )
    assert held_out_df.filter(
        F.col("blocked") != (F.col("verdict") == "block")
    ).isEmpty()


def test_rules_use_longest_match_on_whole_domain_labels(spark, model):
    rules = [
        UrlRule("block", "b.test"),
        UrlRule("allow", "b.test", "/ok"),
        UrlRule("block", "aa.b.test"),
    ]
    urls = [
        "http://B.TEST",
        "http://casino.b.test/okay",
        "http://aa.b.test/ok",
        "http://club.test/ok",
    ]
    assert [
        (row.rule, row.verdict) for row in run_url_filter(spark, model, urls, rules)
    ] == [
        ("b.test", "block"),
        ("b.test/ok", "allow"),
        ("b.test/ok", "allow"),
        (None, "allow"),
    ]


def test_large_rule_table_matches_list_of_applicable_rules(spark, model):
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(
            f"/{segment}" for segment in rng.choices("xy", k=rng.randint(0, 2))
        )

    rules = [(rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(30)]
    rules.sort(key=lambda rule: (rule[0], rule[1] + rule[2]), reverse=True)
    filler_df = spark.range(300_000).selectExpr(
        "'block'", "if(id % 2 = 0, 'a', id || '.test')", "'/page' || id"
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "")], "verdict string, host string, path string"
    ).union(filler_df)
    urls = [None, *("http://" + "".join(make_host_and_path()) for _ in range(300))]
    assert run_url_filter(spark, model, urls, rules_df) == run_url_filter(
        spark, model, urls, [UrlRule(*rule) for rule in rules]
    )
    assert (
        run_url_filter(spark, model, ["http://www.77.test/page777"], rules_df)[0].rule
        == "77.test/page77"
    )


def reference_score(model, host, path):
    logit = model.bias
    for field, min_weight in ((host, -np.inf), (path, 0)):
        words = [
            f" {word} ".encode()
            for word in re.findall(r"[^\W_]+", re.sub("[0-9]+", "0", field.lower()))
        ]
        ngrams = {
            word[i : i + n]
            for word in words
            for n in (3, 4, 5)
            for i in range(len(word) - n + 1)
        }
        for ngram in ngrams:
            [hashed] = span_hashes(
                np.frombuffer(ngram, np.uint8), np.array([0]), np.array([len(ngram)])
            )
            logit += (
                max(model.weights[int(hashed) * len(model.weights) >> 64], min_weight)
                / len(ngrams) ** 0.5
            )
    return 1 / (1 + np.exp(-logit))


def test_score_matches_reference_weighted_ngram_sum(spark, model):
    urls = [
        "https://top-bets24.example/Casino_Été/7",
        "http://a.test",
        "http://x.test/" + "story/" * 2000 + "porn",
    ]
    for row in run_url_filter(spark, model, urls):
        assert row.score == pytest.approx(
            reference_score(model, row.host, row.path), rel=1e-3
        )


def test_untrained_model_allows_invalid_and_duplicate_urls(spark):
    incomplete_labels = [(None, True), ("http://a.test", None)]
    untrained_model = train_url_model(
        spark.createDataFrame(incomplete_labels, "url string, blocked boolean")
    )
    rows = run_url_filter(
        spark, untrained_model, [None, None, "", "a.test/path", "http://"]
    )
    assert [(row.host, row.path, row.score, row.verdict) for row in rows] == [
        ("", "", 0.5, "allow")
    ] * 5
