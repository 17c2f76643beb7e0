import os

import pytest
from oracle import assert_same_rows

import duckdb
from sparkmine.llm import url_rules


def verdicts(spark, urls, rules):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).orderBy("page_id").collect()]


def test_longest_rule_wins_either_way(spark):
    rules = {"a.org/": "block", "a.org/x/": "allow", "a.org/x/y/": "block", "b.a.org/": "allow"}
    urls = ["http://A.org/", "http://a.org/x/1", "http://a.org/x/y/1", "http://c.b.a.org/q?x/y", "http://ba.org/",
            "http://a.org/x", "http://a.org", "http://a.org?u=http://b.a.org/", None, "a.org/x/", "ftp://a.org/x/#f", ""]
    got = verdicts(spark, urls, rules)
    assert [g[2] for g in got] == ["a.org/", "a.org/x/", "a.org/x/y/", "b.a.org/", None, "a.org/", None, None, None, None,
                                   "a.org/x/", None]
    assert got[3] == ("c.b.a.org", "/q", "b.a.org/", "allow")
    assert got[8] == ("", "", None, "allow")


def test_equally_long_rules_prefer_the_longer_host(spark):
    assert verdicts(spark, ["http://b.a/c/"], {"a/c/": "allow", "b.a/": "block"})[0][2:] == ("b.a/", "block")


def test_rules_are_checked():
    for bad in ({"a.org": "block"}, {"/x/": "block"}, {"a.org/x": "block"}, {"a.org/": "deny"}):
        with pytest.raises(ValueError):
            url_rules.build_trie(bad)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "http://x.net/", "z", 1)] * 2, "page_id long, url string, host string, found int")
    rows = url_rules.judge_urls(df, {"net/": "block"}).collect()
    assert [tuple(r) for r in rows] == [(None, "x.net", "/", "net/", "block")] * 2
    assert url_rules.judge_urls(df.limit(0), {"net/": "block"}).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    assert_same_rows(url_rules.judge_pages_job(spark, folder), con.execute(url_rules.JUDGED_PAGES_SQL).fetchall())
