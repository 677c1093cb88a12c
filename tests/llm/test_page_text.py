"""Main texts of pages that these tests make up, with known articles."""

import random

from terracluster.llm import page_text as pt

PAGES = "page_id long, url string, html string, text string, deleted string"


def texts(spark, pages):
    rows = pt.main_texts(spark.createDataFrame([(*p, "own", "own") for p in pages], PAGES)).collect()
    return sorted(((r["page_id"], r["text"]) for r in rows), key=repr)


def test_common_subsequence_is_longest():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = pt.aligned(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_markup_tells_article_from_frame(spark):
    page = """<!DOCTYPE html><html><head><title>T &amp; U</title><style>p{}</style><script>var t="</p><article>";</script></head>
      <body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul>
      <div class="cookieNotice">We use cookies</div><!-- <p>no</p> -->
      <article><header><h1>T &amp; U</h1></header><p><b>First&nbsp;  line<br>goes\n on<p>Second &lt;b&gt; &#8364; &am x &amp y
      <aside>See also</aside><div class="ad-box"><p>Buy</p></div><form><label>Mail</label><button>Send</button></form>
      <ul><li>one<li>two</ul><blockquote></blockquote><section id="comments"><p>Great!</p></section></article>
      <div class="comments"><article class="comment"><p>Me too</p></article></div><footer>&copy; Site</footer>"""
    assert texts(spark, [(1, None, page)]) == [(1, "T & U\nFirst line goes on\nSecond <b> € &am x & y\none\ntwo")]


def test_shared_lines_of_the_nearest_page_go(spark):
    frame = lambda n, body: f"<title>{n}</title><div>Top {n // 10}</div><div>Menu</div>{body}<div>Imprint</div>"
    pages = [(i, f"http://h{i // 10}/news/{i}?x=1", frame(i, f"<p>Body {i}</p><p>Menu of the day</p><p>Also {i}</p>" if i % 2 else
                                                          f"<p>Body {i}</p><p>Menu</p>")) for i in (11, 12, 13, 21, 22)]
    expected = {i: f"Body {i}\nMenu of the day\nAlso {i}" if i % 2 else f"Body {i}\nMenu" for i in (11, 12, 13, 21, 22)}
    found = dict(texts(spark, pages))
    assert found == expected


def test_prose_of_articles_and_copies_stay(spark):
    body = lambda i: f"<title>{i}</title><article><div>Share this</div><p>Everyone quotes this.</p><p>Only {i}</p></article>"
    pages = [(1, "https://a/x/1", body(1)), (2, "https://a/x/2", body(2)), (3, "https://b/1", "<title>C</title><p>Same</p>"),
             (4, "https://b/1#top", "<title>C</title><p>Same</p>")]
    assert texts(spark, pages) == [(1, "Everyone quotes this.\nOnly 1"), (2, "Everyone quotes this.\nOnly 2"), (3, "Same"), (4, "Same")]


def test_odd_rows(spark):
    long = "<article>" + "<p>word</p>" * 30000
    pages = [(1, None, None), (2, "", ""), (3, "http://[bad", "<p>x"), (3, "http://[bad", "<p>x"), (None, "http://a/", "plain &lt;"),
             (5, "http://a/b", long), (6, "http://a/c", long)]
    whole = "\n".join(["word"] * 30000)
    assert texts(spark, pages) == sorted([(1, ""), (2, ""), (3, "x"), (3, "x"), (None, "plain <"), (5, whole), (6, whole)], key=repr)
    assert texts(spark, []) == []


def test_stored_pages_give_their_articles(spark, small_dir):
    import html
    import re
    rows = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    expected = {}
    for r in rows:
        article = re.search("<article>(.*)</article>", r["html"], re.S)[1].replace("<br>", " ")
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        expected[r["page_id"]] = "\n".join(b for b in blocks if b)
    assert {r["page_id"]: r["text"] for r in pt.page_texts(spark, small_dir).collect()} == expected
