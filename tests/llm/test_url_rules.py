"""URL rules against a plain loop over all rules."""

import random
import re

import pytest

from behavio.llm import url_rules


def plain(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = (0, 0, default, None)
    for text in rules:
        verdict, rule = text.split(" ")
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            best = max(best, (len(rule), len(rule_host), verdict, rule))
    return host, path, best[3], best[2]


# URLs made up for this test.
ODD = [None, "", "com", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/a?x://y", "http://example.com:80/en/", "a://b://c.com/en/",
       "http://notexample.com/en/", "http://.com/", "http://com./", "http://a..com/", "http://x/a\n/b", "http://É.com/en/", "http://example.com/en", "http://com-x/"]


@pytest.mark.parametrize("rules", [url_rules.SITE_RULES, [], ["block a.com/", "allow a.com/", "block a.com/b/", "allow b.a.com/", "block b.a.com/bb/", "allow d.c.b.a.com/", "block a-b.com/", "block b/"]])
def test_verdicts(spark, rules):
    draw = random.Random(2)
    label = lambda: draw.choice(["a", "b", "c", "www", "example", "a-b", "A"])
    urls = ODD + [f"http://{'.'.join(label() for _ in range(draw.randrange(5)))}.{draw.choice(['com', 'net', 'b'])}{draw.choice(['', '/', '/b/', '/bb/', '/en/1', '/fr/#x'])}" for _ in range(400)]
    urls += ["http://www.example.com/en/7"] * 300
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)] + [(None, ODD[6], "h", "r")], "page_id long, url string, host string, rule string")
    table = url_rules.parsed_rules(spark, rules)
    got = url_rules.judge(pages, table).collect()
    want = [(i, *plain(u, rules)) for i, u in enumerate(urls)] + [(None, *plain(ODD[6], rules))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert url_rules.judge(pages.limit(0), table).count() == 0
