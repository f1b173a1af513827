"""Language, leaks, archives, page text and the pipeline.  All texts are made up for the tests."""

import base64
import hashlib
import random
import time

import pyarrow.fs
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.language import codewords, fit, identified
from tessera.llm.leaks import contained_items, minima, needed
from tessera.llm.page_text import OUTSIDE, aligned, blocks, layout, main_text, tree
from tessera.llm.warc import read_records, seek_table, write_archive

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "se"], "bb": ["sch", "ein", "ung", "ver", "ß"], "cc": ["eau", "que", "é", "oi", "tre"]}


def sentence(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_codewords_lie_apart():
    for n in (2, 3, 4, 6, 9, 20):
        code = codewords(n).astype(int)
        assert ((code != 1).any(axis=0) & (code != -1).any(axis=0)).all()
        assert min(int((code[i] != code[j]).sum()) for i in range(n) for j in range(i)) >= (1 if n < 4 else 4)


def test_language_on_held_out_texts(spark, frame):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randrange(2, 200)), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    train = frame([r for r in rows if r[0] < 200] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 ** 3", "aa"), (1003, sentence(rng, "bb", 50000), "bb")]
    model = fit(train)
    out = identified(frame([r for r in rows if r[0] >= 200] + odd, "doc_id long, text string, lang string"), model).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in sorted(out) if 1000 <= r.doc_id < 1003] == [(i, "und", 0.0) for i in (1000, 1001, 1002)]
    known = [r for r in out if r.lang_pred != "und"]
    assert len(known) == 101 and sum(r.lang == r.lang_pred for r in known) >= 99 and all(0 <= r.score <= 1 for r in known)
    nobody = fit(train.where("false"))
    assert {r.lang_pred for r in identified(train, nobody).collect()} == {"und"}


def test_language_learned_from_different_texts(frame):
    rng = random.Random(5)
    texts = [sentence(rng, "aa", 5) for _ in range(6)]

    def weights(copies):
        rows = [(i, t, "aa") for i, t in enumerate(t for t in texts for _ in range(copies))] + [(900, sentence(random.Random(1), "bb", 5), "bb")]
        return fit(frame(rows, "doc_id long, text string, lang string"), per_language=6).weights
    assert (weights(1) == weights(7)).all()


def test_leaked_items(frame, prose):
    rng = random.Random(6)
    items = [(i, prose(rng.randrange(5, 60))) for i in range(40)] + [(50, None), (51, "two words"), (None, prose(30))]

    def damaged(text, share):
        return " ".join("x" if rng.random() < share else w for w in text.split())
    rows = [(i, f"{prose(rng.randrange(900))} {damaged(items[i % 40][1], 0.05 * (i % 4))} {prose(9)}".upper()) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "Two words"), (203, "two words more"), (None, items[0][1]), (204, prose(30000) + " " + items[3][1])]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    want = {(d, i, len(a & b), len(b)) for d, t in rows for i, q in items for a, b in [(shingles(t), shingles(q))]
            if d is not None and i is not None and b and 10 * len(a & b) >= 8 * len(b)}
    found = contained_items(frame(rows), frame(items, "item_id int, text string")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 40
    assert contained_items(frame([]), frame(items, "item_id int, text string")).count() == 0
    assert all(minima(n, 80) > n - needed(n, 80) or minima(n, 80) == n for n in range(1, 500))


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 3_000_000
    rows = [(5, "http://a/é b\r\nX: y", "same"), (3, None, "same"), (9, "http://c", None), (7, "", ""), (1, "http://d", big), (2, "http://e", "a\r\n\r\nb"),
            (None, "http://f", "same"), (11, "http://g", "same")] + [(100 + i, "http://h", f"<p>{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("id", F.lit(1)).repartition(3)
    index = write_archive(pages, f"file://{tmp_path}/bundles")
    out = read_records(index).collect()
    assert len(out) == len(rows)
    first = {}
    for i, _, t in rows:
        first[t or ""] = min(first.get(t or "", 10**9), 10**9 if i is None else i)
    text = {i: t or "" for i, _, t in rows}
    for r in out:
        data = text[r.id].encode()
        original = first[text[r.id]]
        revisit = r.id is not None and r.id != original
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", original, None) if revisit else ("response", None, data))
    for file in {r.file for r in index.collect()}:
        files, path = pyarrow.fs.FileSystem.from_uri(file)
        data, at = files.open_input_file(path).read(), 0
        for small, full in seek_table(data):
            assert len(zstandard.ZstdDecompressor().decompress(data[at:at + small])) == full
            at += small
    small = read_records(write_archive(pages, f"{tmp_path}/other", least_revisit=3)).where("record_type = 'revisit'")
    assert {r.id for r in small.collect()} == {5, 11}
    assert read_records(write_archive(pages.where("false"), f"{tmp_path}/none")).count() == 0


def page(body, n=0):
    return (f'<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">menu {n}</a></nav><div class="ad">buy {n}</div>'
            f'{body}<div id="comments"><p>a comment</div><footer>&copy; {n}</footer></body></html>')


def text(html):
    """The page's text without what a template would take away."""
    return " ".join(t for _, fate, t in blocks(html)[1] if fate != OUTSIDE)


def test_page_text(spark, prose):
    assert text(page("<article><h1>A &amp; B &am</h1><p><b>c<br>d<p>e<i>f</i>\n g&nbsp;h</p><ul><li>i<li>j</ul><form>no</form></article>side")) == "A & B &am c d ef g h i j"
    assert text(page("<div>no <span>article</span></div>")) == "no article"
    assert text("") == text("<") [:0] == "" and text("plain &lt;") == "plain <"
    pages = [page(f"<article><h1>{prose(3)}</h1><h2>Ingredients</h2><p><a href='/all'>Read on below</a></p>{''.join(f'<p>{prose(9)}</p>' for _ in range(n))}</article>", n) for n in range(1, 7)]
    assert all("Read on below" in t for t in texts_of(spark, [pages[2]] * 9 + [pages[3]]))
    rows = [(i, "http://one/x", p) for i, p in enumerate(pages)] + [(10, "http://two/x", pages[0]), (11, None, None), (12, "http://two", ""), (None, None, "x")]
    out = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()}
    assert len(out) == len(rows) and all("Read on" not in out[i].text and "Ingredients" in out[i].text for i in range(6)) and "Read on below" in out[10].text
    assert (out[11].text, out[11].n_chars, out[None].text, out[11].url) == ("", 0, "x", None)


def plain_page(prose, n=5):
    """A page without an article element: ten menu entries and ``n`` paragraphs of its own."""
    return "".join(f"<div>menu {i}</div>" for i in range(10)) + "".join(f"<p>{prose(9)}</p>" for _ in range(n))


def texts_of(spark, pages):
    rows = [(i, "http://one/x", p) for i, p in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_without_unmarked_menus(spark, prose):
    found = texts_of(spark, [None, ""] + [plain_page(prose) for _ in range(4)])
    assert found[:2] == ["", ""] and all("menu" not in t and len(t.split()) == 45 for t in found[2:])


def test_page_text_keeps_articles_with_telling_names():
    for start in ('<main class="site-main no-sidebar">', '<article class="post has-comments">', '<article class="post category-social">', '<main id="related">',
                  '<div class="sidebar"><article class="comments">', '<main><div class="banner"><div class="menu"><article>', '<div class="sidebar"><main>'):
        assert text(f'<div class="menu">m</div>{start}<div class="entry-header">a</div><div class="header">b</div><p>c</p><div class="social-share">s</div>') == "a b c"
    comments = '<div id="comments"><article>d</article></div>'
    assert text(f"<article>a</article>{comments}") == text(f'<div class="sidebar"><article>a</article>{comments}</div>') == "a"
    assert text('<aside><article>x</article></aside><div class="banner"><article>a</article></div>') == "a"


def test_page_text_keeps_an_inns_menu():
    assert text('<article><p>a</p><section id="menu"><h2>Soup</h2><p>of the day</p></section><div class="menu"><a href="/">next</a></div></article>') == "a Soup of the day"


def test_page_text_of_unclosed_elements():
    took = []
    for n in (5_000, 40_000):
        html, start = "<div><span><b>x" * n + "</i>" * n + "<article class='menu'>" * n, time.process_time()
        assert text(html) == " ".join("x" * n)
        took.append(time.process_time() - start)
    assert took[1] < 30 * took[0]


def test_pages_aligned_with_a_wrapper():
    shape = lambda html: layout(tree(html))
    wrapper = shape("<div><ul><li>a<li>b</ul></div><div><p>c<p>d</div><footer>e</footer>")
    assert wrapper == ":-1 div:0 ul:1 li:2 div:0 p:4 footer:0"
    assert aligned(wrapper, wrapper) == list(range(7))
    page = shape("<h1>x</h1><div><p>c</div><footer>e</footer>")  # its only div is the wrapper's second
    assert page == ":-1 h1:0 div:0 p:2 footer:0" and aligned(page, wrapper) == [0, -1, 4, 5, 6]


def test_large_pages_are_aligned_too():
    page = ":-1" + " p:0" * 1_100
    assert aligned(page, page + " footer:0") == list(range(1_101))


def test_page_text_learns_from_all_pages(spark, prose):
    pages = [plain_page(prose)] * 40 + [plain_page(prose) for _ in range(5)] + [f"<section><p>{prose(9)}</p></section>"]
    found = texts_of(spark, pages)
    assert all("menu" not in t for t in found) and [len(t.split()) for t in found] == [45] * 45 + [9]
    same = prose(300)
    versions = [f"<p>{same}</p><p>{i} views</p>" for i in range(6)]
    assert all(len(t.split()) == 302 for t in texts_of(spark, versions))


def test_pipeline_keeps_clean_documents(spark, prose, tmp_path):
    leak, copy = prose(30), prose(200)
    rows = [(i, prose(80), "aa", "s", 1) for i in range(20)]
    rows += [(30, copy, "aa", "s", 1), (31, copy.replace(" ", "  "), "aa", None, None), (32, copy + " end", None, "s", 1), (33, None, "aa", "s", 1),
             (34, "123", "aa", "s", 1), (35, f"{prose(90)} {leak} {prose(90)}", "aa", "s", 1), (36, "Short", "aa", "s", 1), (36, "Short", "aa", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {*range(20), 30, 36} and sum(r.doc_id == 36 for r in out) == 1


def test_pipeline_keeps_unlabelled_documents(spark, frame):
    rows = [(1, "some words"), (2, "été"), (3, None), (4, "12 ** 3"), (None, "x")]
    for label in (None, "und"):
        docs = frame([(i, text, label) for i, text in rows], "doc_id long, text string, lang string")
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}
