from glint.llm.url_rules import judge_urls, mine_url_rules

EXPECTED = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://A.Example.ORG/es/1?x=://b/": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.com?/fr/": ("x.com", "", None, "allow"),
    "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
    "http://spam.net/win/77": ("spam.net", "/win/77", None, "block"),
    "http://spam.net/news/77": ("spam.net", "/news/77", None, "allow"),
    "http://É.net://x": ("É.net:", "//x", None, "allow"),
}


def test_written_rules_decide_before_learned_ones(spark):
    urls = [("http://spam.net/win/1", True)] * 9 + [("http://spam.net/news/1", False)] * 9 + [("http://a.net/win/2", False)] * 9 + [(None, True)]
    rules = mine_url_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    assert {tuple(r.tokens) for r in rules.collect()} >= {("host:spam", "path:win")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(EXPECTED)] * 2, "page_id long, url string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(EXPECTED)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == EXPECTED


def test_no_labels_and_no_pages(spark):
    rules = mine_url_rules(spark.createDataFrame([], "url string, bad boolean"))
    pages = spark.createDataFrame([(1, "http://spam.net/win/77")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), rules).count() == 0
