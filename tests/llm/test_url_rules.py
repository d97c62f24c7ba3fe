"""URL verdicts against all rules tried one by one."""

import random

import pytest

from txnsentry.llm.url_rules import Rule, RuleTrie, judge_urls, split_url

HOSTS = ["com", "example.com", "www.example.com", "ample.com", "net", "a.net"]
PATHS = ["", "/", "/e", "/en", "/en/", "/en/a", "/en/a/"]


def longest_fitting(rules, host, path):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


@pytest.mark.parametrize("seed", range(20))
def test_trie_finds_the_longest_fitting_rule(seed):
    rng = random.Random(seed)
    rules = [Rule(rng.choice(["allow", "block"]), h, p) for h in HOSTS for p in PATHS if rng.random() < 0.3]
    trie = RuleTrie(rules)
    for host in [*HOSTS, "", "b.www.example.com", "org", "xnet", "a.net."]:
        for path in [*PATHS, "/en/ab", "/english/a", "//", "/en//a"]:
            assert trie.match(host, path) == longest_fitting(rules, host, path), (host, path)


def test_urls_are_split_and_odd_rows_get_the_default(spark):
    expected = {
        None: ("", ""), "": ("", ""), "example.com/en/": ("", ""), "http://EXAMPLE.com": ("example.com", ""),
        "https://www.Example.com/En/?q=/en/#x": ("www.example.com", "/En/"), "http://a.net#/en/": ("a.net", ""),
        "http://É.net?x://b.com/": ("É.net", ""), "x://y.com/a://b": ("y.com", "/a://b")}
    assert {url: split_url(url) for url in expected} == expected
    rules = [Rule("block", "net", ""), Rule("allow", "com", "/"), Rule("block", "com", "/")]
    rows = spark.createDataFrame([(url, "mine") for url in expected] * 2, "url string, host string")
    found = judge_urls(rows, "url", rules).select("url", "host", "judged.rule", "judged.verdict").collect()
    assert len(found) == 2 * len(expected)
    for url, own, rule, verdict in found:
        host, path = expected[url]
        wanted = "net" if host.endswith("net") else "com/" if host.endswith("com") and path else None
        assert (own, rule, verdict) == ("mine", wanted, "block" if wanted else "allow")
    assert judge_urls(rows.limit(0), "url", rules).count() == 0
