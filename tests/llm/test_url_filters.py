"""Page verdicts on hand-made addresses, and connected components against a plain union of sets."""

import random
import re
from urllib.parse import urljoin

from marquee.llm import url_filters
from marquee.llm.corpus import written
from marquee.operators.components import connected_components


def test_rules_and_groups(spark):
    pages = [
        (1, "https://www.EXAMPLE.com/en/1?x=1", "", "example.com kept by a longer rule"),
        (2, "http://m.example.com/en/2#top", "", ""),
        (3, "https://shop.example.net/fr/", None, ""),
        (4, "https://other.org/a", '<link href="https://a.example.com/en/9" rel="canonical">', ""),
        (5, "http://www.other.org/a/?utm_source=feed", "", ""),
        (6, "https://third.org/b", '<meta http-equiv="refresh" content="0; url=https://other.org/a">', ""),
        (7, "https://free.org/c", '<link rel=canonical href="http://www.example.com/en/1">', ""),
        (8, "https://a.example.com/en/9", "", ""),
        (9, None, "", ""),
        (10, "no address", "", ""),
        (11, "https://example.com", "", "no path, so no rule"),
        (11, "https://example.com", "", "no path, so no rule"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(df, url_filters.RULES).collect() if r.rule)
    assert got == [
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "m.example.com", "/en/2", "example.com/en/", "block"),
        (3, "shop.example.net", "/fr/", "net/fr/", "block"),
        (8, "a.example.com", "/en/9", "example.com/en/", "block"),
    ]
    free = {r.page_id: r.verdict for r in url_filters.judge_pages(df, url_filters.RULES).collect() if not r.rule}
    # 4 names a blocked page as its own address, 5 is another spelling of 4, and 6 redirects there.
    assert free == {4: "block", 5: "block", 6: "block", 7: "allow", 9: "allow", 10: "allow", 11: "allow"}
    assert url_filters.judge_pages(df, url_filters.RULES).count() == len(pages)
    assert url_filters.judge_pages(df.limit(0), url_filters.RULES).count() == 0


def test_links_lead_where_a_browser_goes(spark):
    page = "https://site.org/dir/page?x=1"
    targets = ["http://a.org/b", "//a.org/b?c=../d", "/b", "b.html", "./b", "../b/../c?d", "../../../b", "?y=2", "#top", "mailto:a@b.org", "a:b"]
    pages = [page] * len(targets) + ["https://site.org", "https://site.org"]
    rows = spark.createDataFrame(list(zip(pages, [*targets, "b", "/b"])), "url string, target string")
    got = [r[0] for r in rows.coalesce(1).select(url_filters.resolved(rows.url, rows.target)).collect()]
    for url, target, found in zip(pages, [*targets, "b", "/b"], got):
        want = urljoin(url, target)
        assert found.split("://")[-1] == want.split("://")[-1], (url, target)


def test_verdicts_of_a_table(spark, data_root):
    """Every address judged by the rules in plain form."""
    folder = f"{data_root}/sf0.01"
    rules = {domain + prefix: (verdict, domain, prefix) for verdict, domain, prefix in url_filters.RULES}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = url_filters.page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host) :])[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fitting = [k for k, (_, d, p) in rules.items() if (host == d or host.endswith("." + d)) and path.startswith(p)]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule][0] if rule else r.verdict in ("allow", "block")


def test_components_of_random_graphs(spark):
    chance = random.Random(5)
    edges = [(chance.randrange(300), chance.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7), (None, 3)] + [(2000, 2001 + i) for i in range(50)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    rows = connected_components(spark.createDataFrame(edges, "a long, b long"), written).collect()
    assert sorted((r.node, r.component) for r in rows) == sorted((x, find(x)) for x in root)
