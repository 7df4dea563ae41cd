"""Licence notices, phrase fingerprints, main texts of pages and verdicts on addresses."""

import random
import re

from orderpulse.llm.html import extract_main_text, grow_tree, labelled_blocks, main_text
from orderpulse.llm.licenses import PHRASES, scan_licenses
from orderpulse.llm.phrases import fingerprint_documents
from orderpulse.llm.urls import filter_urls


def test_licence_phrases_and_altered_notices(spark):
    rows = [(1, "All rights reserved. CC-BY and cc by; all rights, reserved"), (2, None), (3, "released under the new MIT license"),
            (4, "All rights"), (5, "general public general public license"), (5, "general public general public license")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(spark, docs).collect())
    assert got[0] == (1, 11, 4, 0, 8, "cc-by,reserved", "cc-by,reserved")
    assert got[1] == (2, 0, 0, None, None, "", "") and got[3] == (4, 2, 0, None, None, "", "")
    assert got[2][6] == "mit" and got[4] == got[5] == (5, 5, 1, 2, 2, "gpl", "gpl")
    assert scan_licenses(spark, docs.limit(0)).count() == 0


def test_relatives_of_a_licence_get_their_own_labels(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0", "the GNU General Public License (version 3)": "gpl,gpl-3.0",
        "GNU General Public License": "gpl", "GNU Lesser General Public License, version 3": "gpl,lgpl", "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "CC BY-NC-SA": "cc-by,cc-by-nc-sa", "CC BY-NC and CC BY-NC-ND": "cc-by,cc-by-nc,cc-by-nc-nd",
        "Licensed under the Apache License, Version 1.1": "", "Licensed under the new Apache License, Version 2.0": "apache-2.0"}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(spark, docs).collect()} == dict(enumerate(expected.values()))


def test_licence_phrases_against_a_search_word_by_word(spark):
    rng = random.Random(3)
    texts = [rng.choice(" .-\n").join(rng.choice(["cc", "BY", "all", "Rights", "reserved", "general", "public", "license", "é"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id bigint, text string, pair string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(spark, docs).collect()}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found)) if found[at : at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in places]
        assert got[k] == (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_fingerprints_follow_the_order_of_ids(spark, made_up_docs, made_up_texts):
    got = {r.doc_id: r for r in fingerprint_documents(made_up_docs).collect()}
    assert len(got) == len(made_up_texts)
    assert got[5].fingerprint == got[6].fingerprint != got[8].fingerprint and got[5].near_next == 1
    assert got[6].near_next > 0.5 > got[10].near_next and got[11].near_edited > 0.5
    assert got[0].near_next == 1 and got[3].n_chars == 4
    assert fingerprint_documents(made_up_docs.limit(0)).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><main><article>
        <header><h1>Head &amp; line</h1></header><p>One <a href="x">two</a>&nbsp;three <!-- no --> four.<br>Five</p><p class="advert">Buy</p>
        <p>Short.<script>var a = "<p>x</p>"</script></p><section class="comments"><p>I liked this very much, thank you all.</p></section>
        </article></main><aside><p>Other news</p></aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page, grow_tree(labelled_blocks())) == "Head & line\nOne two three four. Five\nShort."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    assert sorted(r.n_chars for r in extract_main_text(spark, pages).collect()) == [0, 0, 0, 43]


def test_stories_without_an_article_element():
    # Made-up pages: a story in plain elements, and an article with lists of links and reader comments.
    tree, line = grow_tree(labelled_blocks()), " ".join(["word"] * 40)
    plain = f"""<div><a href="/">Home</a></div><div class="story has-sidebar"><h1>Head line</h1><p>{line}</p><p>Short.</p><p class="share-price">Down two.</p>
        <ul><li>Milk</li><li>Eggs</li></ul><p>{line}</p></div><div>&copy; 2026 Example</div>"""
    assert main_text(plain, tree).split("\n") == ["Head line", line, "Short.", "Down two.", "Milk", "Eggs", line]
    article = f"""<article><header class="entry-header"><h1><a href="x">Head line</a></h1></header><p>{line}</p><ul><li><a href="a">Another story</a></li>
        <li><a href="b">One more</a></li></ul><p>End.</p><section class="reader-comments"><p>{line} too</p></section></article>"""
    assert main_text(article, tree).split("\n") == ["Head line", line, "End."]


def test_pages_with_further_columns_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>One line</article>", "clash")], "page_id bigint, url string, html string, text string")
    assert [tuple(r) for r in extract_main_text(spark, pages).collect()] == [(1, "u", "One line", 8)]
    assert extract_main_text(spark, pages.limit(0)).count() == 0


def test_links_of_neighbours_decide_about_a_block():
    tree = grow_tree(labelled_blocks())
    page = "<article><p>First words of a story</p><ul><li>Read this</li><li>{0}Some more words here{1}</li></ul></article>"
    assert "Read this" in main_text(page.format("", ""), tree) and "Read this" not in main_text(page.format("<a href='x'>", "</a>"), tree)


def test_rules_decide_before_the_language_model(spark):
    good = [f"https://www.{a}{b}.example.org/en/{k}" for k, (a, b) in enumerate((x, y) for x in ("news", "garden", "travel", "music") for y in ("daily", "house", "world", "paper"))]
    bad = [f"http://{a}-{b}.example.org/win?{k}" for k, (a, b) in enumerate((x, y) for x in ("casino", "best-casino", "casino1") for y in ("win", "bonus", "cash", "spin"))]
    odd = ["HTTP://A.Example.NET/en/x#y", "x://net/", "https://internet/", "https://Example.com/de/1?/", "ftp://a.org/fr", "no scheme", None, "://"]
    rows = list(enumerate(odd + good * 3 + bad * 3))
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert [got[k].rule for k in range(8)] == ["example.net/en/", "net/", None, "example.com/de/", None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.example.net", "/en/x", "allow") and got[1].verdict == got[3].verdict == "block"
    assert (got[5].host, got[5].path, got[6].host, got[7].host) == ("", "", "", "")
    assert all(got[k].verdict == ("block" if "casino" in url else "allow") for k, url in rows if k >= 8)
    assert filter_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_nothing_is_learned_from_hosts_without_a_label(spark):
    # Made-up hosts: the rejected kinds, look-alikes of them that have no label, and harmless ones.
    bad = ["free-bets.example.com", "m.ads-track.example.com", "adult-x.example.com", "www.cheap-pills.example.com", "m.free-betz.example.com", "freebets.example.com"]
    good = [f"{a}{b}.example" for a in ("garden", "museum", "harbour", "weather", "village") for b in ("house", "world", "notes", "paper", "guide")]
    urls = [f"https://{host}/en/{k}" for host in bad for k in range(20)] + [f"https://{host}.{end}{k}" for host in good for end in ("org/fr/", "com/en/") for k in range(5)]
    rows = [(k, url) for k, url in enumerate(urls)]
    got = {r.host: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert got == {host: "block" for host in bad} | {f"{host}.{end}": "allow" for host in good for end in ("org", "com")}
    alone = spark.createDataFrame([(1, "http://free-bets.example.com/"), (2, "http://alphabet.example.com/")], "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in filter_urls(alone).collect()} == {1: "block", 2: "allow"}


def test_unfamiliar_addresses_are_not_taken_for_bad_ones(spark):
    # Ordinary addresses and made-up bad ones; the model has learned neither.
    good = """www.bbc.co.uk/news github.com/apache/spark www.nature.com/articles/s41586 library.example.com/en/1 www.cnn.com/politics
        www.washingtonpost.com/opinions pandas.pydata.org/docs www.heise.de/news www.lefigaro.fr/sciences www.amazon.com/books www.rust-lang.org/learn
        www.un.org/en/about www.berlin.de/kultur garden-house.example.com/de/5 blog.travel-diary.example.net/en/4 www.cam.ac.uk/study www.nps.gov/yellowstone
        medium.com/tech www.vogue.com/fashion www.espn.com/football alphabet.example.com/en/1 www.essex.ac.uk/courses www.pottery-barn.example.com/vase""".split()
    bad = """www.mega-casino.example.org/en/3 free-bets.example.com/de/4 m.ads-track.example.com/en/5 adult-x.example.net/es/4 cheap-pills.example.com/en/450 spam-
        farm.example.org/en/728 casino-win.example.org/fr/1 pokerstar-bonus.com/win www.pornhot.net/videos sexdating.example.com/en/3 www.viagra-shop.net/buy
        bet-bonus.example.net/en/44 jackpot-slots.com/play www.click-ads.net/banner""".split()
    rows = [(k, f"https://{address}", "clash") for k, address in enumerate(good + bad)]
    got = {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string"), {}).collect()}
    assert sum(got[k] == "allow" for k in range(len(good))) >= 0.9 * len(good)
    assert sum(got[k] == "block" for k in range(len(good), len(rows))) >= 0.9 * len(bad)
