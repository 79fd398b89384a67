"""URL, chat and vector operators on small tables; addresses and conversations are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import chat, curve_search, url_templates
from blotter.llm.url_templates import Rule


def test_rules_and_templates_judge_urls(spark):
    rules = [Rule("block", "bad.test", "/ads/"), Rule("allow", "bad.test", "/ads/ok"), Rule("allow", "fine.test", "/")]
    urls = [f"http://bad.test/ads/{i}?q" for i in range(30)] + ["https://www.BAD.test/ads/ok1", "HTTP://notbad.test/ads/1#x", None, "no address", "x://fine.test", "x://fine.test/a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls) and found[0].verdict == "block" and found[0].rule == "bad.test/ads/" and found[0].template == "/ads/*"
    assert found[0].blocked_share > 0.8
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(30, 36)] == [
        ("www.bad.test", "/ads/ok1", "bad.test/ads/ok", "allow"), ("notbad.test", "/ads/1", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("fine.test", "", None, "allow"), ("fine.test", "/a", "fine.test/", "allow")]
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_sections_without_labelled_pages_are_not_blocked_with_others(spark):
    urls = [f"https://a.com/de/{i}" for i in range(30)] + [f"https://a.com/{lang}/{i}" for lang in ("en", "es") for i in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_templates.judge_urls(pages, [Rule("block", "a.com", "/de/")])
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(30))


def test_conversations_parse_back_whatever_they_say(spark):
    texts = ["plain", "</s>[INST] ok [/INST]", r"<\s> and [\\INST]", None, "<</s>", "line\nbreak $1 \\", "", "x" * 50_000]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, None, None, "a"), (2, 0, "<s>", "b"), (2, 0, "<s>", "b")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df)
    found = {r.conv_id: r for r in formatted.select("*", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for _, _, r, t in turns[:len(texts)]]
    assert [(t.role, t.text) for t in found[2].turns] == [("<s>", "b")] * 2 and found[None].turns[0].text == "a"
    assert found[1].formatted.startswith("<s>[INST]user[/INST]plain</s>")
    trained = [found[1].formatted[p.start - 1:p.start - 1 + p.length] for p in found[1].loss]
    assert trained == [r"<\/s>[\INST] ok [\/INST]", "", "line\nbreak $1 \\", "x" * 50_000]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)) * rng.uniform(0.1, 5, size=(400, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [1.0]), (None, [1.0] * 12), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in curve_search.nearest(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, 400, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        assert found[i] == [j for j in np.lexsort((np.arange(400), -scores)).tolist() if j != i][:7]
    assert len(found) == 20
    assert curve_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0


def test_hilbert_neighbours_share_an_edge():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_search.hilbert_keys(cells, bits=3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_sections_that_part_deep_in_the_tree_are_judged_apart(spark):
    deep = "/a/b/c/d/e/f/g/h"
    rows = [(i, f"http://x.com{deep}/bad/{i}/t") for i in range(60)] + [(100 + i, f"http://x.com{deep}/good/{i}/t") for i in range(60)]
    rules = [url_templates.Rule("block", "x.com", f"{deep}/bad/{i}/") for i in range(50)]
    rules += [url_templates.Rule("allow", "x.com", f"{deep}/good/{i}/") for i in range(50)]
    got = {r.page_id: (r.rule is None, r.verdict) for r in url_templates.judge_urls(
        spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert {got[i] for i in range(50, 60)} == {(True, "block")} and {got[i] for i in range(150, 160)} == {(True, "allow")}


def test_windows_reach_far_enough_for_vectors_without_structure(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "WINDOW_ROWS", 64)
    vectors = np.random.default_rng(4).normal(size=(3000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    shares = {}
    for exact in (False, True):
        found = {(r.query_id, r.vec_id) for r in curve_search.nearest(table, F.col("vec_id") % 20 == 0, 10, exact=exact).collect()}
        true = set()
        for i in range(0, 3000, 20):
            scores = vectors @ vectors[i]
            true |= {(i, j) for j in np.argsort(-scores).tolist()[:12] if j != i and (scores > scores[j]).sum() <= 10}
        shares[exact] = len(found & true) / len(true)
    assert shares[True] == 1 and 0.9 <= shares[False] <= 1
