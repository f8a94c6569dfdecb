"""Listing pages: only those of the wanted table are opened, and damaged ones are reported."""

import os

from billwise.sources.listing_pages import HEAD, listing_rows, page_report, read_pages

LONG = "n" * HEAD + "ext"


def write(folder, table, text):
    """A made-up page, stored under the name of its table."""
    head, tail = (part or "__HIVE_DEFAULT_PARTITION__" for part in ((table or "")[:HEAD], (table or "")[HEAD:]))
    path = folder / "account_id=012" / "region=r" / f"name_head={head}" / f"name_tail={tail}"
    os.makedirs(path)
    (path / "page.txt").write_text(text)


def row(metric):
    return '{"account_id":"012","region":"r","Namespace":"AWS/DynamoDB","MetricName":"%s","Dimensions":[{"Name":"TableName","Value":"x"}]}' % metric


def test_pages(spark, tmp_path):
    write(tmp_path, "Orders", f"[{row('a')},{row('a')},{row('b')}]\n")
    write(tmp_path, "orders", f"[{row('a')},{row('b')[:40]}")
    write(tmp_path, LONG, f"[{row('c')}]")
    write(tmp_path, LONG[:HEAD], "[]")
    write(tmp_path, None, f"[{row('d')}]")
    pages = read_pages(spark, str(tmp_path))
    assert {tuple(r)[2:] for r in page_report(pages).collect()} == {
        ("Orders", "read", 3, 2), ("orders", "damaged", 0, 0), (LONG, "read", 1, 1), (LONG[:HEAD], "read", 0, 0), (None, "read", 1, 1)}
    found = listing_rows(pages).collect()
    assert sorted(r.MetricName for r in found) == ["a", "a", "b", "c", "d"] and {r.account_id for r in found} == {"012"}
    for name, metrics in (("Orders", ["a", "a", "b"]), (LONG, ["c"]), (LONG[:HEAD], []), ("none", [])):
        assert [r.MetricName for r in listing_rows(read_pages(spark, str(tmp_path), name)).collect()] == metrics


def test_other_pages_stay_closed(spark, tmp_path):
    write(tmp_path, "wanted", f"[{row('a')}]")
    write(tmp_path, "other", f"[{row('b')}]")
    pages = read_pages(spark, str(tmp_path), "wanted")
    os.remove(tmp_path / "account_id=012/region=r/name_head=other/name_tail=__HIVE_DEFAULT_PARTITION__/page.txt")
    assert [r.MetricName for r in listing_rows(pages).collect()] == ["a"]  # opening the other page would fail
