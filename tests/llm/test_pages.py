"""Article text, web archive, URL rules and nearest vectors."""

from __future__ import annotations

import hashlib
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wonlens.llm import block_labeller, nearest, url_rules, web_archive
from wonlens.llm.layouts import Composer
from wonlens.llm.page_blocks import page_blocks
from wonlens.llm.queries import URL_RULES
from wonlens.session import new_output_dir

PAGES = "page_id long, url string, html string, text string"


@pytest.fixture(scope="module")
def labeller():
    return block_labeller.train_labeller()


def test_blocks_of_careless_html():
    html = "<title>no</title><p><b>One&amp;two<br>three<p>four <i>fi</i>ve\n\n six<script>var t='</p>';</script><ul><li>a<li><a href=x>b</a></ul>tail &lt;"
    assert [b.text for b in page_blocks(html)] == ["One&two three", "four five six", "a", "b", "tail <"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


@pytest.mark.parametrize("tag", ["svg", "math", "iframe", "object"])
def test_self_closed_elements_hide_no_text(tag):
    assert [b.text for b in page_blocks(f"<article><{tag} class='icon'/><p>One.</p><p>Two.</p></article>")] == ["One.", "Two."]


def test_formulas_are_text_of_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn><mspace/></mrow><annotation encoding='application/x-tex'>x=2</annotation></semantics></math>"
    assert [b.text for b in page_blocks(f"<article><p>Let {formula} be.</p><svg><text>no</text></svg><p>So.</p></article>")] == ["Let x=2 be.", "So."]


def test_labeller_on_layouts_it_has_not_seen(labeller):
    composer = Composer(seed=77)
    pages = [composer.page() for _ in range(300)]
    got = labeller.label(block_labeller.block_vectors([page_blocks(html) for html, _ in pages]))
    right = [a == b for labels, (_, main) in zip(got, pages, strict=True) for a, b in zip(labels, main, strict=True)]
    assert np.mean(right) > 0.97


def test_main_text_of_odd_pages(spark, labeller):
    article = "<nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First  line.</p><p>Second.</p></article><footer>&copy; us</footer>"
    rows = [(1, "u", article, "x"), (1, "u", article, "x"), (2, None, None, None), (3, "u", "", None), (None, "u", "<nav>Home</nav>", None)]
    got = block_labeller.main_text(spark.createDataFrame(rows, PAGES), labeller).collect()
    text = "Title & more\nFirst line.\nSecond."
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (3, "u", "", 0), (None, "u", "", 0)], key=str)


def test_main_text_keeps_an_article_with_icons_and_formulas(spark, labeller):
    line = "The area grows with the square of the side, as the table of measured plots shows."
    page = f"<nav><a href=/>Home</a></nav><article><svg class='icon'/><h1>Plots</h1><p>{line}</p><p>Let <math><mi>x</mi></math> be the side. {line}</p></article><footer>&copy; us</footer>"
    got = block_labeller.main_text(spark.createDataFrame([(1, "u", page, None)], PAGES), labeller).first()
    assert got[2] == f"Plots\n{line}\nLet x be the side. {line}"


def test_archive_gives_back_the_records(spark):
    long = "é" * 600
    rows = [(1, "http://a/\r\nX: y", long, ""), (2, None, long, ""), (9, "http://b/", long, ""), (3, "u", "short", ""), (4, "u", "short", ""), (5, "u", None, ""), (9, "http://b/", long, "")]
    path = new_output_dir(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, PAGES), path)
    records = web_archive.read_archive(spark, path)
    got = sorted((r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) for r in records.collect())
    assert got == [(1, "revisit", 9, long), (2, "revisit", 9, long), (3, "response", None, "short"), (4, "response", None, "short"), (5, "response", None, ""), *[(9, "response", None, long)] * 2]
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for r in web_archive.warc_records(records).collect():
        header, rest = bytes(r["record"]).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert rest.endswith(b"\r\n\r\n") and int(fields["Content-Length"]) == len(rest) - 4
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(rest[:-4].split(b"\r\n\r\n", 1)[1]).hexdigest()


def test_longest_rule_wins(spark):
    want = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "", "") for i, url in enumerate([*want, "http://a.net/fr/x"])], PAGES)
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES_SCHEMA)
    got = [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [*want.values(), want["http://a.net/fr/x"]]
    assert url_rules.judge_urls(pages, rules.limit(0), "block").where("verdict = 'block' AND rule IS NULL").count() == 9


def test_nearest_vectors_match_a_full_search(spark):
    draw = np.random.default_rng(0)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(80, 6)).astype("f4")]
    vectors += [vectors[0]] * 12 + [None, [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0]]
    vectors += [[3.0, 0.0], [1.0, 1.0], [0.0, 1.0], [1.0, 0.0]]  # compared with each other only
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(4)
    got = nearest.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    usable = np.array(vectors[:92])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    for q in range(0, 92, 10):
        scores = unit @ unit[q]
        scores[q] = -9
        want = np.lexsort((np.arange(92), -scores.round(12)))[:5]
        mine = [r for r in got if r["query_id"] == q]
        assert [r["vec_id"] for r in mine] == list(want) and np.allclose([r["score"] for r in mine], scores[want])
    assert {r["query_id"] for r in got} == {*range(0, 92, 10), 100}
    assert [(r["vec_id"], round(r["score"], 6)) for r in got if r["query_id"] == 100] == [(97, 1.0), (98, 0.707107), (99, 0.0)]
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_page_of_very_many_blocks_takes_little_memory(labeller):
    pages = ["<p>one two</p>" * 20_000, *["<p>Some words.</p><p>More of them.</p>"] * 127]
    vectors = block_labeller.block_vectors([page_blocks(html) for html in pages])
    tracemalloc.start()
    labels = labeller.label(vectors)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in labels] == [20_000, *[2] * 127] and most < 50e6
    apart = [labeller.label([page])[0] for page in (vectors[0][:3000], vectors[1])]
    assert (labeller.label([vectors[0][:3000], vectors[1]])[0] == apart[0]).all() and (labels[1] == apart[1]).all()


def test_archive_files_hold_one_gzip_member_for_each_record(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>page {i % 3}</p>" * 200, None) for i in range(7)]
    web_archive.write_archive(spark.createDataFrame(pages, PAGES), f"{tmp_path}/archive")
    archive = web_archive.read_archive(spark, f"{tmp_path}/archive")
    web_archive.write_warc_files(archive, f"{tmp_path}/files")
    found = []
    for path in (tmp_path / "files").glob("part-*"):
        rest = path.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            found.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    assert sorted(found) == sorted(bytes(r["record"]) for r in web_archive.warc_records(archive).collect())
