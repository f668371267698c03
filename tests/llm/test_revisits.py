import datetime as dt

from ledgerline.llm.revisits import resolve_revisits


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    rows = [  # captures made up for the test
        (1, "http://A.example/x", day(1), False, {"etag": "a", "content-length": "3", "age": "1"}, "old"),
        (2, "https://a.example:443/x#top", day(3), True, {"etag": "a", "content-length": "0", "age": "9"}, None),
        (3, "http://a.example/x", day(3, 5), False, {"etag": "b"}, "new"),
        (4, "http://a.example/x", day(3, 5), True, {"etag": "a"}, None),
        (5, "http://a.example/x", day(3, 6), True, {"etag": "a"}, None),
        (6, "http://a.example/x", day(4), True, None, None), (7, None, day(4), True, {}, None), (8, "b.example", None, True, {}, None),
        (9, "http://a.example/x/", day(5), True, {}, None),  # another page than /x
        (10, "http://c.example", day(1), False, {"etag": 'W/"a"', "last-modified": "then"}, "home"),
        (11, "http://c.example/", day(2), True, {"etag": '"a"', "last-modified": "now"}, None),
        (12, "http://c.example/", day(3), True, {"last-modified": "now"}, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, revisit boolean, headers map<string,string>, body string")
    found = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {k: (r.response_id, r.state, r.body) for k, r in found.items()} == {
        2: (1, "resolved", "old"), 4: (1, "resolved", "old"), 5: (3, "changed", None), 6: (3, "resolved", "new"),
        7: (None, "missing", None), 8: (None, "missing", None), 9: (None, "missing", None),
        11: (10, "resolved", "home"), 12: (10, "changed", None)}
    assert resolve_revisits(captures.filter("false")).collect() == []
    assert found[2].headers == {"etag": "a", "content-length": "3", "age": "9"}
