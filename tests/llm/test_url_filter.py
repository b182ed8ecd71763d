from repopulse.llm import url_filter

RULES = [url_filter.UrlRule("org/", "allow"), url_filter.UrlRule("a.org/x/", "block"), url_filter.UrlRule("bad.com/", "block")]


def test_rules_and_parts(spark, clashing):
    urls = {
        1: ("http://A.org/x/1?q=/", "a.org", "/x/1", "a.org/x/", "block"), 2: ("s://www.a.org/X/1", "www.a.org", "/X/1", "org/", "allow"),
        3: ("http://bada.org#/x", "bada.org", "", None, None), 4: ("http://org/x://y", "org", "/x://y", "org/", "allow"),
        5: (None, "", "", None, None), 6: ("no scheme/x", "", "", None, None), 7: ("x://notbad.com/", "notbad.com", "/", None, None),
    }
    pages = clashing(spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string"))
    for r in url_filter.judge_beyond_rules(pages, RULES).collect():
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert url_filter.judge_beyond_rules(pages.where("false"), RULES).count() == 0


def test_model_judges_urls_it_has_not_seen(spark):
    # made-up hosts: those named casino are blocked
    rows = [(f"{'casino' if i % 2 else 'library'}{i * 37 % 101}.net", f"/{i}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows[:300], "host string, path string, label int")
    model = url_filter.train(labelled)
    held_out = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p, _) in enumerate(rows[300:])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(held_out, [], model).collect()}
    right = sum(got[i] == ("block" if label else "allow") for i, (_, _, label) in enumerate(rows[300:]))
    assert right >= 95
    assert url_filter.train(labelled.where("label = 1")) == 1.0
    assert url_filter.train(labelled.where("false")) == 0.0
