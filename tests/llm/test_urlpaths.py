from fencewatch.llm import urlpaths
from fencewatch.llm.urlpaths import ALLOW, BLOCK, Rule


def verdicts(spark, urls, rules=urlpaths.RULES):
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in urlpaths.filter_urls(frame.repartition(3), rules).collect()}


def test_rules_and_parts_of_urls(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "no scheme/en/": ("", "", None, ALLOW),
        "http://": ("", "", None, ALLOW),
        "http://COM/x": ("com", "/x", "com/", ALLOW),
        "http://com": ("com", "", None, ALLOW),
        "http://notcom/x": ("notcom", "/x", None, ALLOW),
        "https://a.b.Example.com/en/1?x=/fr/#y": ("a.b.example.com", "/en/1", "example.com/en/", BLOCK),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", ALLOW),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", ALLOW),
        "https://x.net/es": ("x.net", "/es", None, ALLOW),
        "https://x.net/es/a#/b": ("x.net", "/es/a", "net/es/", BLOCK),
        "https://x.net?u=http://y.net/fr/": ("x.net", "", None, ALLOW),
        "ftp://x.org//fr/É\n2://z": ("x.org", "//fr/É\n2://z", None, ALLOW),
    }
    assert verdicts(spark, list(expected)) == expected


def test_templates_carry_verdicts_to_unjudged_pages(spark):
    """Made-up shop: almost all numbered pages under two sections are blocked by rules, a third section is not judged."""
    rules = [Rule(BLOCK, "shop.org", f"/{part}/{i}") for part in ("pills", "casino") for i in range(1, 10)]
    rules += [Rule(ALLOW, "shop.org", "/help/")]
    pages = [f"http://shop.org/{part}/{i}" for part in ("pills", "casino") for i in range(10, 100)]
    open_pages = ["http://shop.org/pills/x7", "http://shop.org/casino/x8"]
    clean = [f"http://shop.org/news/{i}" for i in range(60)] + ["http://shop.org/", "http://shop.org/news/a/b/c/d/e/f/g/h"]
    helpful = [f"http://shop.org/help/{i}" for i in range(30)]
    got = verdicts(spark, pages + open_pages + clean + helpful, rules)
    assert all(got[u][2] is None and got[u][3] == BLOCK for u in open_pages)
    assert {got[u][3] for u in clean + helpful} == {ALLOW}
    # Another host with the same sections has its own tree.
    assert verdicts(spark, pages + ["http://fair.org/pills/x7"], rules)["http://fair.org/pills/x7"][3] == ALLOW


def test_branches_merge_only_where_judged_alike():
    merged = urlpaths.merge_alike([("de", [0, 0, 40]), ("en", [0, 1, 90]), ("es", [0, 30, 0]), ("fr", [0, 12, 1])])
    assert merged == {"de": "{de|en}", "en": "{de|en}", "es": "{es|fr}", "fr": "{es|fr}"}


def test_no_pages_and_repeated_rows(spark):
    assert verdicts(spark, []) == {}
    twice = spark.createDataFrame([(1, "http://a.net/fr/1")] * 2 + [(None, None)], "page_id long, url string")
    assert urlpaths.filter_urls(twice).count() == 3
