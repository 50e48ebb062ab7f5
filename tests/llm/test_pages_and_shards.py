"""Url verdicts, page texts and shard placement. All pages are made up here."""

import time
from collections import Counter

import pytest

from outletflow.llm import page_text, shard_table
from outletflow.llm.host_reputation import UrlRule, host_reputation, judge_urls

PAGE = "page_id long, url string, html string, host string"


def test_longest_rule_wins_then_reputation(spark):
    urls = ["http://A.Good.org/x?q#f", "x://good.org/no/1", "http://bad.net", "http://new.bad.net/p", None, "no url",
            "http://xgood.org/no/", "http://good.org"]
    pages = spark.createDataFrame([(k, u, None, "clash") for k, u in enumerate(urls)], PAGE)
    outcomes = spark.createDataFrame(
        [("bad.net", 0)] * 40 + [("fine.org", 1)] * 200 + [("fine.org", None)], "host string, good int")
    rules = [UrlRule("allow", "good.org"), UrlRule("block", "good.org", "/no")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, rules).collect()}
    assert found[0] == ("a.good.org", "/x", "good.org/", "allow")
    assert found[1] == ("good.org", "/no/1", "good.org/no", "block")
    assert found[2] == ("bad.net", "", None, "block")
    assert found[3] == ("new.bad.net", "/p", None, "block")  # by its domain
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][:3] == ("xgood.org", "/no/", None)
    assert found[7][:3] == ("good.org", "", None)
    assert judge_urls(pages, outcomes.limit(0), rules).count() == len(urls)
    assert judge_urls(pages.limit(0), outcomes, rules).count() == 0


def test_hosts_with_few_labels_lean_on_their_domain(spark):
    hosts = spark.createDataFrame([("a.x.com",), ("b.x.com",), ("c.y.com",)], "host string")
    outcomes = [("a.x.com", int(k < 95)) for k in range(100)] + [("c.y.com", int(k < 20)) for k in range(100)]
    found = {r.host: r for r in host_reputation(hosts, spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert found["a.x.com"].share == pytest.approx(0.95, abs=0.05)
    assert 0.5 < found["b.x.com"].share <= found["a.x.com"].share
    assert found["b.x.com"].bound < found["a.x.com"].bound
    assert found["c.y.com"].share < 0.3


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<!doctype html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header>
    <nav><p>Menu</p></nav><div class="cookie-banner">Accept</div><article><header><h1>Big &amp; small</h1></header>
    <p>One<br>two &lt;b&gt; <b>bold</b>\n\t text<p>Open <script>var t="</p>";</script>end<ul><li>a<li>b</ul>
    <div class=ad>Buy</div><form>Name</form><aside>Side</aside>1 < 2 </article>
    <section id="comments"><article class="comment"><p>First!</p></article></section><footer>(c)</footer></body>"""
    assert page_text.main_text(page) == "Big & small\n\nOne two <b> bold text\n\nOpen end\n\na\n\nb\n\n1 < 2"
    assert page_text.main_text("<header>Site</header><p>No article<p>at all") == "No article\n\nat all"
    assert page_text.main_text("just text") == "just text"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p> </p>") == ""


@pytest.mark.parametrize("page, text", [
    ('<div class="content-sidebar-wrap"><article><p>Story</article></div>', "Story"),
    ('<div class="content has-sidebar"><article><p>Story</article></div>', "Story"),
    ('<div class="sidebar"><main><p>Story</main></div><p>Rest', "Story"),
    ('<div class="widget"><article><p>Story</article></div>', "Story"),
    ('<p>Story<div class="related"><article>One</article><article>Two</article></div>', "Story"),
    ('<article><section id="related-work"><h2 id="social-impact">Impact</h2><p>Work</section></article>', "Impact\n\nWork"),
    ('<article><section id="related"><h2 id="search">Search</h2></section></article>', "Search"),
    ('<article><p>See <a href="/p?id=search-5" title="class=ad">this</a></article>', "See this"),
    ('<article><p>Story<div class="box related-posts">More</div><div id=share-buttons>Share</div></article>', "Story"),
])
def test_only_whole_names_tell_what_is_not_the_article(page, text):
    assert page_text.main_text(page) == text


def test_elements_that_recur_on_a_host_are_template(spark):
    rows = [(k, f"http://a.com/{k}", f"<article><p>Story {k}</p><div><p>Read</p><p>more</p></div></article>", "x")
            for k in range(30)]
    rows += [(100, "http://b.com/", "<article><div><p>Read</p><p>more</p></div></article>", "x"), (101, None, None, None)]
    # A mirror that shows one article on most of its pages, with a new date on each.
    tale = [" ".join(f"w{20 * k + j}" for j in range(20)) for k in range(8)]
    rows += [(200 + k, f"http://c.com/{k}", "<article>" + "".join(f"<p>{x}</p>" for x in [*tale, f"Day {k}"]) + "</article>", "x")
             for k in range(40)]
    rows += [(300 + k, f"http://c.com/x{k}", f"<article><p>Note {k}</p></article>", "x") for k in range(10)]
    pages = spark.createDataFrame(rows, PAGE)
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found[203] == "\n\n".join([*tale, "Day 3"])
    assert found[7] == "Story 7"
    assert (found[100], found[101]) == ("Read\n\nmore", "")
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_shards_get_equal_shares_and_keep_their_slots():
    shards = [f"s{k}" for k in range(20)]
    table = shard_table.fill_table(shards, 2003)
    shares = Counter(table)
    assert max(shares.values()) - min(shares.values()) <= 1
    less = shard_table.fill_table(shards[:-1], 2003)
    moved = sum(a != b for a, b in zip(table, less) if a != 19)
    assert moved < 0.1 * 2003
    turned = shard_table.fill_table(shards[::-1], 2003)
    assert [shards[k] for k in table] == [shards[::-1][k] for k in turned]
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            shard_table.fill_table(wrong, 2003)
    with pytest.raises(ValueError):
        shard_table.fill_table(shards, 2000)


def test_every_row_has_one_shard_by_its_key(spark):
    rows = spark.createDataFrame([(k % 500, "old") for k in range(1000)] + [(None, None)] * 2, "key long, shard string")
    placed = shard_table.place_on_shards(rows, "key", ["a", "b", "c"], 101)
    assert placed.columns == ["key", "shard"]
    found = placed.collect()
    assert len(found) == 1002
    assert len({(r.key, r.shard) for r in found}) == 501
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("page", ["<a '" * 250_000, "<a '" * 250_001 + ">", "<p>x" + "<b>" * 20_000 + "</i>" * 20_000,
                                  "<!-- " * 200_000, "<script>" * 100_000])
def test_malformed_pages_are_read_in_time(page):
    start = time.process_time()
    page_text.parse(page)
    assert time.process_time() - start < 10


def test_unfinished_markup_and_names_of_inline_elements():
    def text(element):
        return "".join(x if isinstance(x, str) else "" if x.other else text(x) for x in element.parts)

    assert text(page_text.parse("<p>a</p>b <c")) == "ab <c"
    assert text(page_text.parse("<p>a</p>b <!-- c > d")) == text(page_text.parse("<p>a</p>b <!-- c d")) == "ab "
    assert text(page_text.parse('<code>x = 1 <span class="token comment"># one</span></code><div class="ad">buy</div>')) == "x = 1 # one"
