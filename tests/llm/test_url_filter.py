"""URL rules and the spelling model, on URLs made up for the tests."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm.url_filter import Rule, judge_urls, train

RULES = (Rule("block", "net"), Rule("allow", "good.net", "/en/"), Rule("block", "good.net", "/en/ads/"))
CLEAN, UNWANTED = ("garden", "library", "harbour", "museum", "school"), ("casino", "poker", "jackpot", "betting", "slots")


def urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        kind = i % 2
        name = "-".join((rng.choice((CLEAN, UNWANTED)[kind]), rng.choice(("city", "north", "blue", "old", "web"))))
        yield f"https://{rng.choice(('www.', '', 'm.'))}{name}.example/{rng.choice(('en', 'fr'))}/{rng.randrange(1000)}", kind


def reference(url):
    """Host, path and the longest rule that fits, in plain Python."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url[url.index("://") + 3:]
    end = lambda text, marks: min([text.find(m) for m in marks if m in text] or [len(text)])
    host, rest = rest[:end(rest, "/?#")], rest[end(rest, "/?#"):]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = rest[:end(rest, "?#")]
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fitting, key=lambda r: len(r.host + r.path), default=None)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark.createDataFrame([*urls(1, 120), (None, 1), ("https://x.example/", None), ("y", 7)], "url string, blocked int"))


def test_parts_and_rules(spark, model):
    odd = [None, "", "no scheme", "http://", "http://NET", "http://net/", "ftp://a.GOOD.net/en/x?y=/de/", "http://good.net/en/ads/1",
           "http://notgood.net#/en/", "//good.net/en/", "http://ÄÖ.net/ä b#c", "x://y://z/q", "http://good.net?x/en/", "http://a.net/" + "lang/" * 50_000]
    pages = spark.createDataFrame([(i, u, "x", 0.5, "y") for i, u in enumerate(odd * 2)], "page_id int, url string, host string, score double, grams string")
    rows = judge_urls(pages, model, RULES, ["page_id", "host", "grams"]).collect()
    assert rows[0].asDict().keys() == {"page_id", "grams", "host", "path", "rule", "verdict", "score"} and len(rows) == 2 * len(odd)
    for row in rows:
        host, path, rule = reference(odd[row.page_id % len(odd)])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.host + rule.path), row
        assert row.verdict == (rule.verdict if rule else "block" if row.score >= 0.7 else "allow")
    assert judge_urls(pages.limit(0), model, RULES, ["page_id"]).count() == 0


def test_model_judges_unseen_urls(spark, model):
    unseen = [*urls(2, 400)]
    rows = judge_urls(spark.createDataFrame(unseen, "url string, blocked int"), model, (), ["url", "blocked"], least_score=0.5).collect()
    assert sum((r.verdict == "block") == bool(r.blocked) for r in rows) >= 0.97 * len(unseen)


@pytest.mark.parametrize("labels, verdict", [([], "allow"), ([("https://a.example/", 0)], "allow"), ([("https://a.example/", 1)], "block")])
def test_labels_of_one_kind(spark, labels, verdict):
    one = train(spark.createDataFrame(labels, "url string, blocked int"))
    page = spark.createDataFrame([("https://b.example/",)], "url string")
    assert judge_urls(page, one, (), []).first().verdict == verdict


def test_no_python_in_the_plan(spark, model):
    plan = judge_urls(spark.createDataFrame([("a",)], "url string"), model, RULES, [])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
