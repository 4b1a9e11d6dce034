"""Benchmark leaks, licence notices and the main text of pages, on small made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from cairn.llm.decontamination import ItemIndex, drop_leaks, find_leaks
from cairn.llm.licenses import NOTICES, find_licences
from cairn.llm.pages import article_parts, block_texts, main_text, parse


@pytest.fixture(scope="module")
def items() -> list[tuple[int, str]]:
    draw = random.Random(4)
    text = lambda n: " ".join(f"term{draw.randrange(900)}" for _ in range(n))
    return [(i, f"{text(draw.randrange(10, 40))}? {text(draw.randrange(8, 150))}.") for i in range(60)]


def test_planted_items_are_found_and_nothing_else(spark, items):
    draw = random.Random(5)
    filler = lambda n: " ".join(f"term{draw.randrange(900)}" for _ in range(n))
    rows, planted = [], set()
    for i in range(200):
        text = filler(draw.randrange(0, 400))
        if i % 3 == 0:
            item, passage = draw.choice(items)
            passage = draw.choice([passage, passage.upper(), passage.replace(" ", "!! "), passage.replace(" ", "\n")])
            text = f"{text} {passage} {filler(draw.randrange(0, 400))}"
            planted.add((i, item))
        rows.append((i, text))
    rows += [(900, None), (901, ""), (902, items[0][1].partition("?")[0])]  # a question alone is no leak
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as item_id")
    benchmark = spark.createDataFrame([*items, items[3], (None, None), (70, ""), (71, "too short")], "item_id bigint, text string")
    found = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    left = drop_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in planted}
    assert find_leaks(docs, benchmark.limit(0)).collect() == find_leaks(docs.limit(0), benchmark).collect() == []
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_short_items_and_scripts_without_spaces():
    items = [(1, "Who wrote Emma? Jane Austen."), (2, "中国的首都是哪座城市？北京是中国的首都。"), (3, "日本の首都は？"), (4, "ประเทศไทยมีเมืองหลวงชื่ออะไร กรุงเทพมหานคร"), (5, "?")]
    texts = ["He asked: “who wrote EMMA?” – Jane Austen!", "Who wrote Emma? Jane", "Austen.", None, "", "他问：中国的首都是哪座城市？北京是中国的首都。他笑了。",
             "北京的天气很好。", "では、日本の首都は?東京", "ถามว่าประเทศไทยมีเมืองหลวงชื่ออะไร กรุงเทพมหานครครับ"]
    found = ItemIndex(items).search(pa.array(texts))
    assert sorted((int(text), item) for text, item, *_ in found) == [(0, 1), (5, 2), (7, 3), (8, 4)]
    assert [x[:2] for x in ItemIndex(items[:1]).search(pa.array(texts))] == [(0, 1)]


def test_licence_notices(spark):
    rows = [(i, f"Some words first.\n{notice}\nand more words after it.") for i, notice in enumerate(NOTICES.values())]
    rows += [(50, "released under the mit license"), (51, "Permission is hereby denied to enter the building."), (52, None), (53, ""),
             (54, "x " * 300_000 + "\nAll rights reserved.")]
    found = find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    names = list(NOTICES)
    assert {(r.doc_id, r.licence) for r in found} == {*enumerate(names), (50, "MIT"), (54, "All rights reserved")}
    assert all(0.7 <= r.dice <= 1 for r in found)
    assert find_licences(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def _plain_search(text: str, notices: dict[str, str], dice: float) -> dict[str, float]:
    """Every stretch of the text against every notice, word by word."""
    split = lambda x: re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", x.lower())
    words, spans, taken, best = split(text), [], set(), {}
    for k, (name, notice) in enumerate(notices.items()):
        known = split(notice)
        own = set(zip(known, known[1:]))
        for start in range(len(words) - 1):
            stretch = words[start:start + len(known)]
            pairs = set(zip(stretch, stretch[1:]))
            score = 2 * len(pairs & own) / (len(pairs) + len(own))
            if score >= dice and (stretch[0], stretch[1]) in own:
                spans.append((-len(pairs & own), -score, start, start + len(stretch), k, name))
    for _, score, start, end, _, name in sorted(spans):
        if not taken & set(range(start, end)):
            taken |= set(range(start, end))
            best[name] = max(best.get(name, 0), -score)
    return best


def test_licences_equal_a_plain_search(spark):
    draw = random.Random(9)
    texts = []
    for _ in range(60):  # made-up texts: notices with words lost, doubled or replaced, within running text
        parts = []
        for notice in draw.sample(list(NOTICES.values()), 2):
            parts += ["the", "software"] * draw.randrange(3) + ["other"] * draw.randrange(4)
            for word in notice.split():
                parts += draw.choices([[word], [], [word, word], ["changed"]], [30, 1, 1, draw.randrange(4)])[0]
        texts.append(draw.choice([" ", "\n", " # "]).join(parts))
    found = {}
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect():
        found.setdefault(r.doc_id, {})[r.licence] = r.dice
    for i, text in enumerate(texts):
        assert found.get(i, {}) == pytest.approx(_plain_search(text, NOTICES, 0.7)), text


def test_licences_within_a_line(spark):
    grant = NOTICES["MIT text"].partition("The above")[0]
    rows = [(1, f"Our code is open. {NOTICES['Apache-2.0']} Please read on."), (2, f"Copyright 2020 A. Person. {grant} And so on for many more words."),
            (3, "/* " + " ".join(NOTICES["BSD terms"].split()).replace("the ", "the\n * ") + " */"), (4, "The above list of conditions is met by the software.")]
    found = {(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, "Apache-2.0"), (2, "MIT grant"), (3, "BSD terms")}


def test_main_text(spark):
    page = lambda i: (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>"
                      f"<div class='intro'>Welcome to our site</div><div class=ad>Buy</div><div><h2>Story {i}</h2>"
                      f"<p>Fish &amp; <b>chips</b>{i}<p>Second\n  part {i}<script>var a='</p>';</script></div>"
                      f"<div id='comments'>First!</div><footer>&copy; us</footer></body></html>")
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(10)]
    rows += [(20, "http://b.example/", "<body><nav>Menu</nav><article><h1>Title</h1>Text &lt;b&gt;</article><p>More</p></body>"),
             (21, None, "plain text"), (22, "http://b.example/x", None), (23, "", ""), (23, "", ""), (24, "x", "<div>" * 3000 + "deep"),
             (None, "http://b.example/y", "<p>open <b>end")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as host", "2 as template")
    found = main_text(pages)
    got = [(r.page_id, r.text) for r in found.collect()]
    want = [(i, f"Story {i} Fish & chips{i} Second part {i}") for i in range(10)]
    want += [(20, "Title Text <b>"), (21, "plain text"), (22, ""), (23, ""), (23, ""), (24, "deep"), (None, "open end")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert found.where("n_chars != length(text)").count() == 0
    assert main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("page", [
    "<div style='overflow:hidden'><p>The story</p></div>", "<p>The <a href=/hidden-lake>story</a></p>", "<p>The <a title='a class=ad'>story</a></p>",
    "<div class='page no-sidebar'><article>The story</article></div>", "<div class=with-sidebar><p>The story</p></div>",
    "<form><div class=widget><main>The story</main></div></form>", "<div class=overlay><h1>The</h1><p>story</p></div><div class=ad>Buy</div>",
    "<article>The story</article><div id=comments><article>Nice</article></div>", "<main>The story<div class='box comments'><article>Nice</article></div></main>",
    "<p>The story</p><p hidden>secret</p><p class='big ad'>Buy</p><div class=site-footer>us</div><div aria-hidden=true>x</div>",
])
def test_only_asides_are_left_out_of_a_page(page):
    assert " ".join(block_texts(article_parts(parse(page)), {}, set())) == "The story"


@pytest.mark.parametrize("page, text", [
    ("<article><p title=it's>The story</p><p>We don't know</p></article>", "The story We don't know"),
    ("<article><p>See <a href=\"x\"\">this</a> and <a title='a > b'>that</a></p></article>", "See this and that"),
])
def test_stray_quotes_in_tags(page, text):
    assert " ".join(block_texts(article_parts(parse(page)), {}, set())) == text


def test_sentences_that_many_hosts_share_are_no_template(spark):
    # Made-up pages: one in four of every host has the same quote, after as many paragraphs as the host's number says.
    def page(host: int, i: int) -> str:
        body = [f"<p>Part {k} of {host} {i}</p>" for k in range(6)]
        if i % 4 == 0:
            body.insert(host, "<p>Nothing ventured, nothing gained</p>")
        line = f"<p>Write to host {host}</p>" if i % 4 == 1 else ""
        return f"<article><h1>Story {host} {i}</h1>{''.join(body)}{line}<p>All rights reserved</p></article>"

    rows = [(100 * h + i, f"http://h{h}.example/{i}", page(h, i)) for h in range(6) for i in range(40)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for h in range(6):
        for i in range(40):
            body = [f"Part {k} of {h} {i}" for k in range(6)]
            if i % 4 == 0:
                body.insert(h, "Nothing ventured, nothing gained")
            assert got[100 * h + i] == " ".join([f"Story {h} {i}", *body])


def test_templates_are_told_from_quotes_by_their_place(spark):
    def page(i: int) -> str:
        story = [f"<p>Part {k} of story {i}</p>" for k in range(i % 7 + 1)]
        if i % 8 == 0:
            story = [f"<p>Line {k} of story {i}</p>" for k in range(i // 8)] + ["<p>To be or not to be</p>", *story * (i // 8 % 3 + 1)]
        side = "<section><p>Fair on Sunday</p></section>" if i % 10 == 0 else ""
        return f"<article><h1>Story {i}</h1>{''.join(story)}<p>Subscribe <b>now</b></p><ul><li><a href=/>Home</a></li></ul></article>{side}"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(80)]
    rows += [(100 + i, f"http://b.example/{i}", page(i).replace("article>", "div>")) for i in range(80)]
    rows += [(200 + i, f"http://c.example/{i}", f"<h1>One</h1><p>The same story at many addresses</p><i>{i}</i>") for i in range(9)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(80):
        assert got[i] == got[100 + i] and got[i].startswith(f"Story {i} ") and f"Part {i % 7} of story {i}" in got[i]
        assert not any(x in got[i] for x in ("Subscribe", "Home", "Fair"))
        assert ("To be or not to be" in got[i]) == (i % 8 == 0)
    assert all(got[200 + i] == f"One The same story at many addresses {i}" for i in range(9))
