import datetime as dt
import random

from tessera.llm import url_filter


def test_entries_count_only_while_they_are_active(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame([("spam", "Bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)),
                                     ("ads", "ok.example/shop", "add", day(1)), ("ads", "ok.example/shop", "add", day(1)), ("ads", "both.example", "add", day(3)),
                                     ("ads", "both.example", "remove", day(3)), (None, None, "add", None)],
                                    "list string, pattern string, action string, changed date")
    pages = [(1, "http://www.bad.example/x", day(4)), (2, "http://www.bad.example:80/x", day(5)), (3, "https://bad.example", day(10)), (4, "https://u@BAD.example./?q", day(25)),
             (5, "http://ok.example/shop/1?x#y", day(2)), (6, "http://ok.example/shopping", day(2)), (7, None, day(2)), (8, "http://bad.example", None),
             (9, "", day(9)), (10, "http://both.example", day(9)), (11, "http://notbad.example", day(6)), (12, "x" * 9000, day(6))]
    captures = spark.createDataFrame([(*p, "?") for p in pages], "page_id bigint, url string, fetched date, list string")
    rows = {r["page_id"]: r for r in url_filter.filter_captures(captures, changes).collect()}
    assert {i: r["lists"] for i, r in rows.items() if r["blocked"]} == {2: ["spam"], 4: ["spam"], 5: ["ads"]} and len(rows) == 12
    assert url_filter.filter_captures(captures, changes.limit(0)).where("blocked").count() == 0


def test_many_captures_against_brute_force(spark):
    rng = random.Random(4)
    day, labels = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n), ["a", "b", "com", "co"]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    path = lambda most: "".join("/" + rng.choice("xyz") for _ in range(rng.randint(0, most)))
    changes = [(rng.choice(["spam", "ads"]), host() + path(2), rng.choice(["add", "remove"]), day(rng.randrange(30))) for _ in range(120)]
    pages = [(i, f"http://{host()}{path(5)}", day(rng.randrange(35))) for i in range(300)]
    pages.append((300, "http://a.com" + "/x" * 24_000 + ".b" * 24_000, day(20)))

    def holds(pattern, url):
        at, _, folders = url.removeprefix("http://").partition("/")
        name, _, start = pattern.partition("/")
        return f"{at}/{folders}/".startswith(pattern + "/") if start else ("." + at).endswith("." + name)

    def active(name, pattern, on):
        known = sorted((d, action) for n, p, action, d in changes if (n, p) == (name, pattern) and d <= on)
        return bool(known) and known[-1][1] == "add"

    entries = {(n, p) for n, p, _, _ in changes}
    expected = {i: sorted({n for n, p in entries if holds(p, url) and active(n, p, on)}) for i, url, on in pages}
    found = url_filter.filter_captures(spark.createDataFrame(pages, "page_id bigint, url string, fetched date"),
                                       spark.createDataFrame(changes, "list string, pattern string, action string, changed date"))
    assert {r["page_id"]: r["lists"] for r in found.collect()} == expected
