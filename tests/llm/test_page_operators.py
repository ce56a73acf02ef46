"""Archives, main text and URL lists over small rows that are made up for the tests."""

import datetime
import hashlib
import io
import zipfile

import numpy as np
import pytest

from shoptrail.llm import archives, main_text, url_lists
from shoptrail.llm.page_layouts import labelled_page


def test_archives_read_back_as_written(spark, scratch):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/", long), (2, None, long), (3, "http://a.example/b c\n", "<p>short</p>"), (4, "x", "<p>short</p>"),
            (5, "y", None), (6, "z", ""), (None, "n", "<b>"), (7, "y", long + "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, scratch), scratch).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert found[page].payload == (None if page == 1 else payload)
    assert archives.read_archives(archives.write_archives(pages.limit(0), f"{scratch}/none"), scratch).count() == 0


def test_directory_of_zip_and_zip64():
    for large in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("deflated", "a" * 99, compress_type=zipfile.ZIP_DEFLATED)
            with package.open("stored", "w", force_zip64=large) as member:
                member.write(b"hello")
            package.comment = b"a comment"
        deflated, stored = archives.read_directory(file, len(file.getvalue()))
        at = archives.stored_at(file, stored)
        assert file.getvalue()[at:at + stored.size] == b"hello"
        with pytest.raises(ValueError):
            archives.stored_at(file, deflated)


def test_main_text_of_layouts_and_odd_pages(spark):
    trees = main_text.train_trees(spark)
    right = 0
    for seed in range(5000, 5100):
        page = main_text.PageTree(labelled_page(seed))
        rows = page.features()
        odds = 2 * sum(weight * tree.values(rows) for weight, tree in trees)
        right += page.main_text(odds) == page.main_text(40 * page.known_labels() - 20)
    assert right >= 95
    html = ("<body><nav><a href=/>Home</a></nav><article><h1>Caf&eacute; &amp; more</h1><p>First,\n  <b>bold</b> part.<p>Second &lt;part&gt;.</article>"
            "<footer>Imprint</footer></body>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "<<<p")], "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages, trees).collect()}
    assert found[1].text == "Café & more\n\nFirst, bold part.\n\nSecond <part>."
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == "" and len(found) == 4


def test_formulas_and_text_in_place_of_media_are_kept():
    html = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>" + "".join(f"<p><{t}>In place of {t}.</{t}></p>" for t in ("object", "audio", "video", "canvas"))
    page = main_text.PageTree(f"<article>{html}<script>x()</script></article>")
    assert page.main_text(np.full(len(page.tags), 20.0)).split("\n\n") == [
        "So x=2 holds.", "In place of object.", "In place of audio.", "In place of video.", "In place of canvas."]


def test_lists_count_as_they_stood_at_fetch_time(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("spam", "Bad.example", day(3), True), ("spam", "bad.example", day(5), True), ("spam", "bad.example", day(9), False),
        ("adult", "site.example/x", day(1), True), ("spam", None, day(1), True), ("spam", "late.example", day(20), True),
    ], "list_name string, pattern string, changed_at timestamp, listed boolean")
    captures = [(1, "http://www.bad.example/a", day(2), []), (2, "http://www.bad.example/a", day(3), ["spam"]),
                (3, "https://BAD.example:80?q", day(8), ["spam"]), (4, "http://bad.example", day(9), []), (5, "http://site.example/x/y", day(4), ["adult"]),
                (6, "http://site.example/xy", day(4), []), (7, None, day(4), []), (8, "http://bad.example", None, []), (9, "no url", day(4), []),
                (10, "http://notbad.example/", day(4), [])]
    frame = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r for r in url_lists.filter_captures(frame.unionByName(frame), entries).collect()}
    assert {i: found[i].lists for i in found} == {c[0]: c[3] for c in captures}
    assert all(r.blocked == bool(r.lists) for r in found.values())


def test_lists_may_name_single_pages_at_any_depth(spark):
    day = datetime.datetime(2025, 1, 1)
    entries = spark.createDataFrame([("spam", f"site.example/{path}", day, True) for path in ("a/b/c/page.html", "x/y/z")],
                                    "list_name string, pattern string, changed_at timestamp, listed boolean")
    urls = {"http://site.example/a/b/c/page.html?q=1": True, "http://site.example/a/b/c/other.html": False, "http://site.example/a/b/c": False,
            "http://site.example/x/y/z/1/2/3/4": True, "http://site.example/": False}
    captures = spark.createDataFrame([(i, url, day) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in url_lists.filter_captures(captures, entries).collect()} == urls


def test_entries_match_as_written(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    entries = [("spam", pattern, day(1), True) for pattern in ("a.example/dir/", "B.example/Page", "http://c.example//x/", "d.example/")]
    urls = {"http://a.example/dir/": True, "http://a.example/dir/deeper?q=1": True, "http://a.example/directory": False, "http://b.example/Page": True,
            "http://B.EXAMPLE/page": False, "https://c.example/x": True, "https://c.example/y": False, "http://sub.d.example/z": True, "no url": False}
    captures = spark.createDataFrame([(i, url, day(2)) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame(entries, "list_name string, pattern string, changed_at timestamp, listed boolean")
    assert {r.url: r.blocked for r in url_lists.filter_captures(captures, changes).collect()} == urls
    assert url_lists.filter_captures(captures.limit(0), changes).count() == 0
    assert not any(r.blocked for r in url_lists.filter_captures(captures, changes.limit(0)).collect())


def test_folders_by_the_names_that_spark_gives_them():
    assert [archives.store_uri(f"{scheme}://bucket/a b") for scheme in ("s3a", "s3n", "s3", "hdfs")] == [
        f"{scheme}://bucket/a b" for scheme in ("s3", "s3", "s3", "hdfs")]
    assert archives.store_uri("file:/tmp/x") == "file:///tmp/x" and archives.store_uri("/tmp/x") == "/tmp/x"
