"""Rendered pages, piecewise fingerprints, and the pipeline's stages."""

from __future__ import annotations

import hashlib
import random

from feedpulse.llm.html_text import extract_text, page_text
from feedpulse.llm.piecewise_fingerprints import compare_with_next, edit_distances, fingerprint, likeness


def test_layout():
    assert page_text("<title>t</title><p>One <b>two</b>\n three<p>Four<br>five<div>six</div>") == \
        "One two three\n\nFour\nfive\n\nsix"
    assert page_text("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>e") == "- a\n- b\n  3. c\n  4. d\n\ne"
    assert page_text("<table><tr><th>Name<th>N<tr><td>ab cd<td>1</table>") == "Name   N\nab cd  1"
    assert page_text("<table><td>a<td>b</table><pre>x\n  y</pre>z") == "a  b\n\nx\n  y\n\nz"
    assert page_text("a&amp;b &copy; <script>var x='</p>'</script><!-- c -->d") == "a&b © d"


def test_visibility():
    page = ("<style>.ad, #x { display: none } p {margin:0}</style><p class='big ad'>1</p><p id=x>2</p><p hidden>3</p>"
            "<p style='visibility:hidden'>4</p><details><summary>s</summary>5</details><noscript>6</noscript><p>seen</p>")
    assert page_text(page) == "s\n\nseen"


def test_pages_without_end_of_head():
    assert page_text("<html><head><title>t</title><body><p>Hello</body>") == "Hello"
    assert page_text("<head><meta charset=utf-8><style>p{margin:0}</style><script>x</script><p>One<p>Two") == "One\n\nTwo"
    assert page_text("<head><title>t</title>\n text") == "text"
    assert page_text("<head><title>t</title><link rel=x></head><body>text") == "text"


def test_styles_for_other_media_hide_nothing():
    page = "<style>%s</style><nav>menu</nav><p class=comments>text</p>"
    for media in ("print", "not screen", "(max-width: 600px)", "print, (width < 40em)", "(prefers-color-scheme: dark)",
                  "(unheard-of: 1)", "not (unheard-of: 1)", "screen and (orientation: portrait)", "(300px <= width <= 500px)"):
        assert page_text(page % f"@media {media}{{nav,.comments{{display:none}}}}") == "menu\n\ntext", media
    for media in ("screen", "all", "not print", "only screen and (min-width: 600px)", "print, screen", "(width >= 40em)",
                  "(max-width: 600px) or (hover: hover)"):
        assert page_text(page % f"a{{}}@media {media}{{b{{x:y}} nav{{color:red;display:none}}}}") == "text", media
    assert page_text(page % "@media print{nav{display:none}} /* } */ .comments{display:none}") == "menu"
    assert page_text("<style media=print>p{display:none}</style><p>text") == "text"


def test_text_between_cells_stands_before_the_table():
    assert page_text("<table>one <tr>two<td>a</td> three<td>b</tr>\n<tbody>four<tr><td>c</table>five") == \
        "one two threefour\n\na  b\nc\n\nfive"
    assert page_text("<table><tr><td>x <table>in<tr><td>y</table></table>") == "x in\n\ny"


def test_cells_keep_their_layout():
    cell = "<h2>News</h2><p>One<p>Two<ul><li>a<li>b</ul><pre>x\n  y</pre>"
    inside = "News\n\nOne\n\nTwo\n\n- a\n- b\n\nx\n  y"
    assert page_text(f"<table><tr><td>{cell}</table>") == inside
    assert page_text(f"<table><tr><td>Menu<td>{cell}<td>end</table>") == f"Menu\n\n{inside}\n\nend"
    assert page_text("<table><tr><td>ab<br>c<td>1<tr><td>d<td>2</table>") == "ab  1\nc\nd   2"
    assert page_text("<table><tr><td>a<td>b<td>c<tr><td colspan=2>both<td>d</table>") == "a  b  c\nboth  d"
    assert page_text("<table><tr><td>aa<td>bb<td>c<tr><td colspan=2>both<td>d</table>") == "aa  bb  c\nboth    d"


def test_text_grows_with_its_page():
    cell = "<td>x" * 300
    long = "<table>" + f"<tr><td>{'word ' * 2000}{cell}" + f"<tr>{cell}" * 200 + "</table>"
    tall = "<table>" + f"<tr>{cell}<td>{'line<br>' * 3000}<td>y" * 5 + "</table>"
    spans = "<table>" + f"<tr>{cell}" + "<tr><td colspan=1000>x<td>y" * 3000 + "</table>"
    nested = "<table><tr><td>a<td>" * 60 + "deep"
    for page in (long, tall, spans, nested):
        assert len(page_text(page)) < 12 * len(page)


def test_visible_parts_of_hidden_elements_and_drawings():
    assert page_text("<div style='visibility:hidden'>1<p>2<p style='visibility: visible'>seen</div>") == "seen"
    assert page_text("<style>.a{visibility:hidden}.b{visibility:visible}</style><ul class=a><li>1<li class=b>2</ul>") == "- 2"
    assert page_text("<div style='display:none'><p style='visibility:visible'>1</div>2") == "2"
    assert page_text("a<svg><title>t</title><defs>d</defs><text>one</text><text>two</text></svg>b") == "a\none\ntwo\nb"
    assert page_text("<ol><li value=5>a<li>b<li value=x>c</ol>") == "5. a\n6. b\n7. c"


def test_broken_pages_and_all_pages(spark, sf001):
    for page in (None, "", "<", "<p", "</p></table>", "<![if x]>a<![endif]>", "<div>" * 5000 + "deep", "<td>x", "&#xZ;", "<a b='"):
        assert isinstance(page_text(page), str)
    assert page_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    out = extract_text(pages)
    assert out.count() == pages.count()
    assert out.where("text like '%track(%' or text like '%<p>%' or text like '%margin%' or text = ''").count() == 0
    assert extract_text(pages.limit(0)).collect() == []


def test_edit_distance_and_likeness():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("ABC") for _ in range(rng.randrange(1, 30)))
    pairs = [(word(), word()) for _ in range(200)]

    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert edit_distances(*map(list, zip(*pairs))).tolist() == [plain(a, b) for a, b in pairs]
    text = " ".join(str(rng.random()) for _ in range(900)).encode()
    same, edited, other = (fingerprint(x) for x in (text, text[:9000] + b"new" + text[9010:], text[::-1]))
    near = likeness([(same, same), (same, edited), (same, other)])
    assert near[0] == 1 and 0.8 < near[1] < 1 and near[2] == 0


def test_compare_with_next(spark, sf001, monkeypatch):
    monkeypatch.setattr("feedpulse.llm.piecewise_fingerprints.RANGE_CHARACTERS", 300_000)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-5, None), (10**7, ""), (10**7 + 1, "é😀" * 50), (10**7 + 2, "abcdefgh")],
                                            "doc_id long, text string"))
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    out = {r.doc_id: r for r in compare_with_next(docs).collect()}
    assert len(out) == len(rows) == compare_with_next(docs).count()
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        edited = (text[:len(text) - k] + following[:k]).encode()
        got = out[doc_id]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert (got.fingerprint, got.edited_fingerprint) == (fingerprint(text.encode()), fingerprint(edited))
        assert 0 <= got.near_edited <= 1 and 0 <= got.near_next <= 1
    long = [r for r in out.values() if r.n_chars > 200]
    assert sum(r.near_edited > 0.4 for r in long) > 0.95 * len(long)
    assert sum(r.near_next < 0.1 for r in long) > 0.9 * len(long)
    one = compare_with_next(docs.where("doc_id = 3")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert compare_with_next(docs.limit(0)).collect() == []
