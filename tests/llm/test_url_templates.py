"""Templates of paths with many segments, on urls made up for these tests."""

from ledgerline.llm import urls


def test_deep_branches_are_judged_apart(spark):
    places = ["shop/items/casino", "shop/items/books", "shop/items/games", "shop/items/music"]
    given = [(20 * k + n, f"http://h.com/{place}/{n}") for k, place in enumerate(places) for n in range(20)]
    found = urls.judge_urls(spark.createDataFrame(given, "page_id long, url string")).collect()
    assert {(r.template, r.verdict) for r in found} == {
        (f"/{place}/#", "block" if "casino" in place else "allow") for place in places
    }


def test_sections_keep_their_verdict_on_large_sites(spark):
    for sections in (32, 40):
        places = ["casino", *(f"{'news' * (k % 5 + 1)}-{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(sections - 1))]
        given = [(100 * k + n, f"http://h.com/{place}/{n}") for k, place in enumerate(places) for n in range(20)]
        found = urls.judge_urls(spark.createDataFrame(given, "page_id long, url string")).collect()
        assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"casino"}


def test_a_long_path_ends_where_it_is_alone(spark):
    deep = "/".join(["trap"] * 1000)
    given = [(k, f"http://h.com/news/{k}") for k in range(20)] + [(90, f"http://h.com/{deep}"), (91, "http://alone.com/casino/x")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(given, "page_id long, url string")).collect()}
    assert found[90].template == f"/{deep}" and found[90].verdict == "allow"
    assert found[91].verdict == "block"
