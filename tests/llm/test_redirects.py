"""Verdicts that reach pages through observed redirects."""

from mercato.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls


def test_observed_redirects_carry_verdicts(spark):
    urls = ["http://bad.test/x", "http://one.test/a", "http://two.test/b", "http://three.test/c", "http://good.test/y", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = spark.createDataFrame([(urls[1], urls[0], 301), (urls[2], urls[1], 302), (urls[3], urls[0], 301),
                                  (urls[3], urls[4], 301), (None, urls[0], 301)], "source string, target string, a int")
    rules = [Rule(BLOCK, "bad.test", "/"), Rule(ALLOW, "good.test", "/")]

    def verdicts(redirects):
        return [r["verdict"] for r in judge_urls(pages, rules, html_col=None, redirects=redirects).orderBy("page_id").collect()]

    assert verdicts(None) == [BLOCK] + [ALLOW] * 5
    assert verdicts(seen.where("target not like '%good%'")) == [BLOCK] * 4 + [ALLOW] * 2
    # An allowed alias wins over a blocked one; a page's own rule decides for it.
    assert verdicts(seen) == [BLOCK] + [ALLOW] * 5
