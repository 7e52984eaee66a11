"""Pages that share text with others of their host; made up for these tests."""

import random

from ledgerline.llm import html


def test_copies_keep_their_text(spark):
    story, other = "A long story of many words that goes on and on. " * 4, "Something else entirely, told at length. " * 4
    page = "<body><p>Site name</p><p>{}</p><p>{}</p><p>All rights</p>"
    given = [
        (1, "http://h/p/1", page.format(story, "Monday")), (1, "http://h/p/1", page.format(story, "Monday")),
        (2, "https://h/p/1", page.format(story, "Monday")), (3, "http://h/p/1b", page.format(story, "Friday")),
        (4, "http://h/p/2", page.format(other, "Sunday")),
        (5, "http://alone/a", page.format(story, "Monday")), (6, "http://alone/b", page.format(story, "Monday")),
    ]
    found = html.main_text(spark.createDataFrame(given, "page_id long, url string, html string").coalesce(1)).collect()
    story, other = story.strip(), other.strip()
    whole = f"Site name {story} Monday All rights"
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, f"{story} Monday"), (1, f"{story} Monday"), (2, f"{story} Monday"), (3, f"{story} Friday"),
        (4, f"{other} Sunday"), (5, whole), (6, whole),
    ]


def test_pages_with_an_article_are_compared_too(spark):
    page = "<article><div>Read in 5 minutes</div><h1>{0}</h1><p>A quote that both have.</p><p>{0} story,<br>told.</p></article>"
    given = [(k, f"http://h/p/{k}", page.format(name)) for k, name in enumerate(("First", "Second"))]
    given.append((2, "http://other/p/2", page.format("Third")))
    found = html.main_text(spark.createDataFrame(given, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (0, "First A quote that both have. First story, told."), (1, "Second A quote that both have. Second story, told."),
        (2, "Read in 5 minutes Third A quote that both have. Third story, told."),
    ]


def test_comments_and_teasers_are_no_article(spark):
    page = (
        "<aside><article><p>Teaser</p></article></aside><article id=post><h1>Title</h1><p>Story</p></article>"
        '<ol class="comment-list"><li><article class="comment-body"><p>Reader one</p></article></li></ol>'
        '<article class="comment"><p>Reader two</p></article><footer>f'
    )
    assert html.lines(page) == (["Title", "Story"], True)
    assert html.lines("<nav><p>menu<article><p>Story</p></article>") == (["Story"], True)


def test_common_lines_are_as_many_as_possible():
    rng = random.Random(4)
    for _ in range(400):
        one, two = ([rng.choice("abcd") for _ in range(rng.randint(0, 14))] for _ in range(2))
        best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, x in enumerate(one):
            for j, y in enumerate(two):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = sorted(html.common_lines(one, two))
        left = iter(two)
        assert len(found) == best[-1][-1] and all(one[k] in left for k in found)
    assert len(html.common_lines(["x"] + ["same"] * 100_000, ["same"] * 100_000)) == 100_000
