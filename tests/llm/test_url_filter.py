"""All URLs in this file are synthetic test data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from caseflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.corpus import collect_sorted_by_id, with_extra_columns

RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "b.org/": ALLOW, "org/ab": BLOCK}


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs.

    Blocked URLs either have a random hex host and several query parameters, or differ from allowed ones only by TLD.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        domain, path = (
            "".join(rng.choices(["ka", "lo", "mi", "ne", "tu"], k=rng.randint(2, 5)))
            for _ in range(2)
        )
        suspicious_url = f"http://{rng.getrandbits(48):x}.example/{path}?a={rng.getrandbits(30)}&b=1&c=2"
        template = f"https://{domain}.%s/{path}"
        rows.append(
            rng.choice(
                [
                    (suspicious_url, True),
                    (template % "invalid", True),
                    *[(template % "example", False)] * 2,
                ]
            )
        )
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, None),
        "http://Ébonnet/\nx": ("Ébonnet", "/\nx", None, None),
        "x?to=ftp://b.org/abc://d": ("b.org", "/abc://d", "org/ab", BLOCK),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        row.url: row[2:]
        for row in apply_rules(create_pages_df(spark, cases), RULES).collect()
    } == cases


def test_lexical_features_for_single_url(spark):
    url = "http://a-1.a-1.bb/x/y2?p=1&q#z?r&s"
    features = (
        create_pages_df(spark, [url]).withColumns(lexical_features(col("url"))).first()
    )
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (34, 3, 2, 2)
    assert (features.digit_ratio, features.host_entropy) == pytest.approx(
        (4 / 34, 2.321928)
    )


@pytest.mark.parametrize("huge", [False, True])
def test_model_classifies_unseen_urls_and_rules_override_predictions(
    spark, as_if_huge, huge
):
    session = as_if_huge if huge else spark
    training_df = session.createDataFrame(
        [*generate_labelled_urls(1, 900), (None, False), ("x", None)],
        "url string, blocked boolean",
    )
    model = train_url_model(training_df, max_training_rows=300, trees=5)
    holdout = generate_labelled_urls(2, 300)
    edge_case_urls = [
        "https://ok.invalid/kalo",
        None,
        "",
        "http://a.example/" + "é9" * 100_000,
    ]
    extra_columns = ["features", "probability", "prediction", "page", "label"]
    pages_df = with_extra_columns(
        create_pages_df(session, [url for url, _ in holdout] + edge_case_urls),
        [*extra_columns, "rule", "block_score"],
    )
    rows = collect_sorted_by_id(
        classify_urls(pages_df, {"ok.invalid/": ALLOW}, model), "page_id"
    )
    assert (
        sum(
            (row.verdict == BLOCK) == blocked
            for row, (_, blocked) in zip(rows, holdout)
        )
        >= 294
    )
    assert (rows[300].verdict, rows[300].block_score > 0.5) == (ALLOW, True)
    assert len(rows) == 304 and all(row.verdict in (ALLOW, BLOCK) for row in rows)
    assert [rows[0][name] for name in extra_columns] == extra_columns


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True, True], BLOCK)]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    model = train_url_model(
        spark.createDataFrame(
            [("http://a/", label) for label in labels], "url string, blocked boolean"
        )
    )
    assert [
        row.verdict
        for row in classify_urls(
            create_pages_df(spark, ["http://b/"] * 2), {}, model
        ).collect()
    ] == [verdict] * 2
