"""Page text by wrappers, and neighbours against brute force, on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives, neighbours, wrappers

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul>{menu}</ul></nav><!-- <p>no</p> --><div class="ad">Buy {n}</div>{notice}
<{tag}><h1>Title &amp; {n}</h1><p><b>First  text</b>
of {n}.<br><p>Sec<i>ond</i>&nbsp;text {n}{more}</{tag}>
<div id="comments"><p>Reader {n}</p></div><form><p>Mail</p></form><footer>&copy; {n}</footer></body></html>"""


def page(n, tag="article"):
    return PAGE.format(
        n=n, tag=tag, menu="<li><a href='/'>Menu</a></li>" * (n % 3 + 1),
        notice="<div class='cookie-notice'>We use cookies</div>" if n % 2 else "", more="<p>Third" * (n % 4),
    )


def article(n):
    return "\n".join([f"Title & {n}", f"First text of {n}.", f"Second text {n}", *["Third"] * (n % 4)])


def test_articles_of_all_pages_of_a_host(spark):
    rows = [(n, f"https://Host.example/{n}", page(n), "old") for n in range(12)]
    rows += [(20 + n, f"http://plain.example/{n}", page(n, "div"), None) for n in range(12)]
    rows += [(40, None, None, None), (41, "no address", "", None), (42, "http://x.example", "<nav>only a menu", None),
             (43, None, "<p>loose text < 5 &am", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(pages).collect()}
    assert [found[n] for n in range(12)] == [article(n) for n in range(12)]
    assert [found[20 + n] for n in range(12)] == [article(n) for n in range(12)]
    assert [found[n] for n in range(40, 44)] == ["", "", "", "loose text < 5 &am"]
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_names_of_elements_never_hide_the_only_article(spark):
    # Made-up pages: the part around "Text", and what else must stay out.
    around = [
        '<div class="content no-sidebar"><p>Text</p></div>', '<main class="with-sidebar"><p>Text</p></main>',
        '<article class="post comments-open"><p>Text</p></article>', '<article class="promo"><p>Text</p></article>',
        '<div id="sidebar"><article style="overflow: hidden"><p>Text</p></article></div>',
        '<div title="not hidden"><p>Text</p></div>',
        '<main><article><p>Text</p></article><div id="comments"><article><p>Reader</p></article></div></main>',
    ]
    rest = '<div class="cookie-notice">We use cookies</div><div class="site-footer">Imprint</div><div hidden>No</div>'
    rows = [(n, f"http://h{n}.example/", f"<body>{part}{rest}</body>") for n, part in enumerate(around)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(pages).collect()}
    assert found == dict.fromkeys(range(len(around)), "Text")


def test_pages_without_article_element_keep_all_their_sections(spark):
    # Made-up pages: sections of varying number, a list on one page, and a fixed line on all.
    sections = {n: [f"{part} {n}.{i}" for i in range(count) for part in ("Head", "Text")]
                for n, count in enumerate((3, 5, 4, 9, 5))}
    body = {n: "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(s[::2], s[1::2], strict=True)) for n, s in sections.items()}
    body[2] += "<ul><li>Only here</li></ul>"
    sections[2].append("Only here")
    rows = [(n, f"http://h.example/{n}", f"<div>Our shop</div><section>{b}</section>") for n, b in body.items()]
    rows.append((9, "http://h.example/9", "<div>Our shop</div><article><p>Other</p></article>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(pages).collect()}
    assert found == {n: "\n".join(s) for n, s in sections.items()} | {9: "Other"}
    read = [wrappers.page_wrapper([(p, str(i)) for i, p in enumerate(path)]) for path in ("ahphp", "ahpu")]
    assert wrappers.as_pattern(wrappers.merge(*read)) == "(a) ((h) (p))+ (u)?"


def test_wrappers_align_into_optional_and_repeated_slots():
    read = [wrappers.page_wrapper([(p, t) for p, t in zip(path, text, strict=True)])
            for path, text in (("abc", "xyz"), ("abbd", "xyyz"))]
    assert wrappers.as_pattern(wrappers.merge(*read)) == "(a) (b)+ (c)? (d)?"


def test_neighbours_of_few_and_of_wide_vectors(spark):
    random = np.random.default_rng(5)
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(random.normal(size=(5, 64)))], schema)
    found = neighbours.nearest_neighbours(few, few, 5).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in range(5) for b in range(5) if a != b}
    wide = random.normal(size=(1500, 512))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(wide)], schema)
    found = neighbours.nearest_neighbours(table, table.where("vec_id < 20"), 5).collect()
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    near = unit[:20] @ unit.T - 9 * np.eye(20, 1500)
    truth = {(q, int(v)) for q in range(20) for v in np.argsort(-near[q])[:5]}
    assert len(found) == 100 and len({(r["query_id"], r["vec_id"]) for r in found} & truth) >= 85


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(900, 24)).astype("f4")
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0.0), (1050, [0.0] * 24, 0.0), (1100, [float("nan")] * 24, 0.0), (1150, [None] * 24, 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    small = neighbours.Tables(block_vectors=40, block_queries=5)
    found = neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0), 5, small).collect()
    near = {}
    for r in found:
        near.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    wide = vectors.astype("f8")
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    assert sorted(near) == list(range(0, 900, 50))
    for query, ranks in near.items():
        score = unit @ unit[query]
        score[query] = -2
        truth = sorted(range(900), key=lambda i: (-round(score[i], 12), i))[:5]
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        assert all(abs(score[v] - s) < 1e-12 for v, s in ranks.values())
        hits += len({v for v, _ in ranks.values()} & set(truth))
    assert [near[100][k][0] for k in range(1, 6)] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * len(near)
    assert neighbours.nearest_neighbours(table.limit(0), table, 5).count() == 0


def _true_negatives(rows, anchors, mining):
    found = []
    for a, label, own in anchors:
        near = sorted(((-sum(x * y for x, y in zip(own, v, strict=True)), i, k) for i, k, v in rows if i != a and len(v) == len(own)))
        for score, p, _ in [n for n in near if n[2] == label][: mining.positives]:
            fits = [n for n in near if n[2] != label
                    and mining.least_percent * -score <= 100 * -n[0] <= mining.most_percent * -score]
            found += [(a, p, r, i, -score, -s) for r, (s, i, _) in enumerate(fits[: mining.negatives], start=1)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 7)
    random = np.random.default_rng(13)
    rows = [(i, int(random.integers(3)), [int(x) for x in random.integers(-900, 900, 11)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(30)]  # ties
    rows += [(400, 0, [5] * 3), (401, 0, [4] * 3), (402, 1, [2] * 3), (403, 2, [0] * 11)]
    schema = "id long, label long, vector array<int>"
    mining = hard_negatives.Mining(positives=3, negatives=4, least_percent=25, most_percent=95)
    table = spark.createDataFrame(rows, schema)
    found = hard_negatives.mine_hard_negatives(table, table.where("id % 10 = 0"), mining).collect()
    assert sorted(map(tuple, found)) == _true_negatives(rows, [r for r in rows if r[0] % 10 == 0], mining)


def test_integer_vectors_leave_unusable_rows_out(spark):
    nan = float("nan")
    rows = [(1, 0, [0.5, -0.001], 1), (2, None, [1.0, 1.0], 1), (3, 1, None, 1), (4, 1, [nan, 0.0], 1), (5, 1, [None, 0.0], 1),
            (6, 1, [float("inf"), 0.0], 1), (None, 1, [1.0, 1.0], 1), (1, 0, [0.5, -0.001], 1), (7, 1, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, id int")
    found = hard_negatives.integer_vectors(table, "vec_id", "label", "embedding")
    assert sorted(map(tuple, found.collect())) == [(1, 0, [128, -1])]
    assert hard_negatives.mine_hard_negatives(found, found).count() == 0
    assert hard_negatives.mine_hard_negatives(found.limit(0), found.limit(0)).count() == 0
