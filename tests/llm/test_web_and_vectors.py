"""URL verdicts, page texts, archive audits and nearest neighbours."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventide.llm.html_extract import extract_main_text, main_text
from eventide.llm.url_filter import judge_urls, labelled_urls, train_url_filter
from eventide.llm.vector_search import nearest_neighbours
from eventide.llm.warc_audit import audit_replicas


@pytest.fixture(scope="module")
def url_model(spark):
    return train_url_filter(labelled_urls(spark))


def test_rules_come_before_the_model(spark, url_model):
    cases = {  # invented addresses
        "https://Shop.Example.com/en/1?x=/de/": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://online-casino.example.org/a": ("online-casino.example.org", "/a", None, "block"),
        "http://weather.example.org": ("weather.example.org", "", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    urls = spark.createDataFrame([(u, "own") for u in cases], "url string, host string")
    rows = judge_urls(urls, url_model).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases
    assert judge_urls(urls.limit(0), url_model).count() == 0


def test_urls_are_judged_after_an_observation(spark, url_model):
    # a session keeps what observes its metrics, and that can't be sent to tasks
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    model = train_url_filter(labelled_urls(spark))
    assert judge_urls(spark.createDataFrame([("http://free-casino.example.org/slots",)] * 2, "url string"), model).count() == 2
    assert {r["verdict"] for r in judge_urls(spark.createDataFrame([("http://free-casino.example.org/slots",)] * 2, "url string"), model).collect()} == {"block"}


def test_verdicts_on_urls_kept_from_training(spark):
    fold = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(4))
    right = total = 0
    for kept in range(2):
        labelled = labelled_urls(spark)
        found = judge_urls(labelled.where(fold == kept), train_url_filter(labelled.where(fold != kept)), rules=()).collect()
        right += sum((r["verdict"] == "block") == (r["label"] == 1) for r in found)
        total += len(found)
    assert total > 50 and right / total > 0.7  # always allowing would get 0.6


def test_very_long_urls(spark, url_model):
    urls = spark.createDataFrame([("http://a.example.org/" + "x" * 200_000,), ("http://" + "y" * 200_000,)], "url string")
    assert sorted(len(r["host"]) for r in judge_urls(urls, url_model).collect()) == [13, 200_000]


PAGE = """<html><body><nav><a href=x>Menu</a></nav><div class="post-12"><h1>Title &amp; more</h1><p>First  <b>bold</b>
part<p>Second<br>line<script>if (a < b) "</p>"</script><aside>Side</aside></div><div id="comments"><p>Nice!</div><footer>End"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, "div.post-") == "Title & more\nFirst bold part\nSecond line"
    assert main_text(PAGE, "div.other") == main_text(PAGE, None) == "Title & more\nFirst bold part\nSecond line"
    assert main_text("1 < 2 & <b>x", None) == "1 < 2 & x"
    assert main_text("<nav>Menu</nav>", None) == main_text("", None) == main_text(None, None) == ""


@pytest.mark.parametrize("html,want", [  # invented pages
    ("<p>The <span class=notice>notice</span> period is <b class=ad>two</b> <a class=share href=x>months</a>.", "The notice period is two months."),
    ("<p>Text.<p><span class=ad>Buy now!</span><p><a class='share-buttons' href=x>Tweet</a><p>More.", "Text.\nMore."),
    ("<article><p>Intro.<section class=related-work><p>Others did it.</section><div class=menu-plan><p>Monday: soup.</div>"
     "<div class='ad-slot-2'>Buy!</div><div class=related-posts>Read on</div><div id=site-footer>Imprint</div>", "Intro.\nOthers did it.\nMonday: soup."),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be given.", "Let x=2 be given."),
    ("<b <i <p>Text <b>goes</b> on", "Text goes on"),
])
def test_no_text_of_an_article_is_lost(html, want):
    assert main_text(html, None) == want


def test_long_article_beside_the_agreed_container():
    article = "Words of the long story. " * 40
    html = f"<div class=teaser><p>In short.</div><div class=longread><h1>Title</h1><p>{article}</div>"
    assert main_text(html, "div.teaser") == f"Title\n{article.strip()}"


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<b>", "<p class='", "</i><i>", "<!", "<div class=ad>y", "<li><ul>z"])
def test_time_grows_with_the_page_only(piece):
    def seconds(size):
        start = time.process_time()
        main_text(piece * (size // len(piece)), None)
        return time.process_time() - start

    assert seconds(1_000_000) < 5 * seconds(400_000) + 0.5


def test_wrappers_of_the_page_are_no_surroundings():
    story = "<h1>Title</h1><p>" + "Words of the story. " * 9
    want = "Title\n" + ("Words of the story. " * 9).strip()
    talk = "<div id=comments><p>" + "Nice! " * 60 + "</div>"
    for start, end in (("<form>", "</form>"), ("<div class=has-sidebar>", "</div>"), ("<div class='post no-comments'>", "</div>")):
        assert main_text(f"{start}<article>{story}</article>{talk}{end}", None) == want
        assert main_text(f"{start}<div class=story>{story}</div><div class=promo>Buy!</div>{end}", None) == want


def test_pages_of_a_host_agree_on_a_container(spark):
    long = "<div class=story><p>" + "Words of the story. " * 20 + "</div>"
    short = "<div class=story><p>Short.</div><div class=legal><p>" + "All rights are reserved here. " * 4 + "</div>"
    rows = [(i, f"http://h/{i}", long, 1) for i in range(5)] + [(5, "http://h/5", short, 1), (6, None, None, 1), (6, None, "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path int")
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()]
    assert (5, "Short.", 6) in found and found.count((6, "", 0)) == 2 and len(found) == 8
    assert extract_main_text(pages.limit(0)).count() == 0


def test_audit_compares_every_record_of_a_place(spark):
    good = [("a", 0, b"record"), ("a", 0, b"record"), ("a", 9, b"next")]
    schema = "archive string, offset long, record binary"
    for damaged in (b"damage 1", b"damage 2", b"damage 3", b"damage 4"):  # invented damage, with smaller and larger hashes
        other = spark.createDataFrame([good[0], ("a", 0, damaged), good[2]], schema)
        found = audit_replicas(spark.createDataFrame(good, schema), other).collect()
        assert [(r["offset"], r["problem"]) for r in found] == [(0, "altered")]


def test_title_and_intro_stay_with_the_body(spark):
    page = "<div class=post><h1>Title</h1><div class=intro><p>Intro.</div><div class=body><p>{}</div></div><div class=legal>Legal</div>"
    bodies = ["Words of the story. " * k for k in (3, 30, 60)]
    pages = spark.createDataFrame([(i, f"http://h/{i}", page.format(b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert [r["text"] for r in sorted(extract_main_text(pages).collect())] == [f"Title\nIntro.\n{b.strip()}" for b in bodies]


def test_audit_finds_every_difference(spark):
    rows = [(f"a{i % 3}", i * 5000, f"record {i}".encode()) for i in range(600)]
    schema = "archive string, offset long, record binary"
    other = [r for r in rows if r[1] != 35_000]
    other[100] = (*other[100][:2], b"damaged")  # invented damage
    other.append(("new", 0, None))
    found = audit_replicas(spark.createDataFrame(rows + [(None, 1, b"x")], schema), spark.createDataFrame(other, schema)).collect()
    assert {(r["archive"], r["offset"], r["problem"]) for r in found} == {
        ("a1", 35_000, "missing_right"), (*other[100][:2], "altered"), ("new", 0, "missing_left")}
    same = spark.createDataFrame(rows, schema)
    assert audit_replicas(same, same).count() == audit_replicas(same.limit(0), same.limit(0)).count() == 0


def test_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[100:160] = vectors[0]
    vectors = vectors.astype(np.float32)
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    wide, hits = vectors.astype(float), 0
    for at in range(0, len(rows), 10):
        found = rows[at:at + 10]
        query = found[0]["query_id"]
        scores = wide @ wide[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        hits += len(set(best.tolist()) & {r["vec_id"] for r in found})
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert [r["score"] for r in found] == pytest.approx([scores[r["vec_id"]] for r in found])
    assert len(rows) == 1500 and hits / len(rows) >= 0.9


def test_neighbours_in_tiny_tables(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(frame, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1, 1.0), (2, 2, 0.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)]
    frame = spark.createDataFrame(rows * 2 + [(40, [99.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, i + 1.0) for i in range(40, 20, -1)]
