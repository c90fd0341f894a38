import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from chainledger.llm.url_filter import RULES, filter_urls, resolved

RULE_SCHEMA, PAGE_SCHEMA = "verdict string, host string, path string", "page_id long, url string, html string, host string"


def verdicts(frame, pages, rules=RULES):
    out = filter_urls(frame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], PAGE_SCHEMA), frame(rules, RULE_SCHEMA)).collect()
    assert len(out) == len(pages)
    return [tuple(r)[1:] for r in sorted(out)]


def test_longest_rule_decides(frame):
    pages = [("http://Shop.Example.COM/en/1?x#y", None), ("https://www.example.com/en/", ""), ("http://example.com/de/", ""), ("http://a.net/fr/2", ""), ("http://a.net/frx", ""), ("http://com", ""), ("http://notexample.com/en/", "")]
    assert verdicts(frame, pages) == [
        ("shop.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("example.com", "/de/", "com/", "allow"),
        ("a.net", "/fr/2", "net/fr/", "block"), ("a.net", "/frx", None, "allow"), ("com", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow")]


def test_blocks_spread_over_aliases_and_an_allow_outranks_them(frame):
    rules = [("block", "bad.org", "/"), ("allow", "good.org", "/")]
    pages = [
        ("http://one.org/a", "<head><link href='https://bad.org/a' rel='canonical'></head>"), ("https://m.one.org/a/?utm_source=feed#top", ""),
        ("http://two.org/b", '<META http-equiv="refresh" content="0; url=/c">'), ("http://two.org/c", '<link rel=canonical href="https://bad.org/b">'),
        ("http://three.org/d", '<link rel="canonical" href="https://bad.org/d">'), ("https://good.org/d", '<link rel="canonical" href="http://three.org/d">'),
        ("http://four.org/", ""), ("http://bad.org/d", "")]
    assert [v for *_, v in verdicts(frame, pages, rules)] == ["block", "block", "block", "block", "allow", "allow", "allow", "block"]


def test_odd_addresses_and_empty_tables(frame):
    assert verdicts(frame, [(None, None), ("", "x"), ("no address", "x"), ("a://b://c", "x"), ("a://b://c", "x")]) == [("", "", None, "allow")] * 3 + [("b:", "//c", None, "allow")] * 2
    assert verdicts(frame, []) == []


def test_links_are_resolved_as_browsers_do(frame):
    pages = ["https://a.org/x/y.html?q=1", "http://a.org/x/", "http://a.org"]
    links = ["home.html", "../up", "./z?k=/v/../w", "/", "/r/./s/../t/", "//b.org/c", "https://c.org/d", "?p=2", "..", "../../../far", "e/f/"]
    rows = [(u, x) for u in pages for x in links]
    got = frame(rows, "url string, link string").select("url", "link", resolved(F.col("link"), F.col("url")).alias("to")).collect()
    assert {(r["url"], r["link"]): r["to"] for r in got} == {(u, x): urljoin(u, x) for u, x in rows}
    none = frame([("http://a.org/b", x) for x in ("", "#top", "mailto:x@a.org", "javascript:void(0)")], "url string, link string")
    assert {r[0] for r in none.select(resolved(F.col("link"), F.col("url"))).collect()} == {None}


def test_verdicts_match_brute_force(frame):
    """Random pages whose canonical links form chains, against a plain search over the links."""
    source = random.Random(4)
    hosts, paths = ["a.org", "b.a.org", "c.net", "d.net"], ["/", "/p", "/p/q", "/r"]
    urls = list({f"https://{source.choice(hosts)}{source.choice(paths)}{i}" for i in range(60)})
    pages = [(u, f'<link rel="canonical" href="{source.choice(urls)}">' if source.random() < 0.5 else "") for u in urls]
    rules = [("block", "a.org", "/p"), ("allow", "b.a.org", "/p/q"), ("block", "c.net", "/")]
    links = {u: {u} for u in urls}
    for u, html in pages:
        if html:
            to = html.split('"')[3]
            links[u].add(to)
            links[to].add(u)

    def rule(url):
        host, _, path = url.removeprefix("https://").partition("/")
        fits = [(len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and ("/" + path).startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    for (u, _), (_, _, named, verdict) in zip(pages, verdicts(frame, pages, rules)):
        seen, ahead = {u}, [u]
        while ahead:
            new = links[ahead.pop()] - seen
            seen |= new
            ahead += new
        said = {rule(x)[0] for x in seen}
        own = rule(u)
        assert (verdict, named) == (own[0] or ("block" if "block" in said and "allow" not in said else "allow"), own[1])
