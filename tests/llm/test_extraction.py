"""Personal data, licenses, archives and benchmark items against plain versions."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import contamination, licenses, personal_data, warc

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    """The basic kinds straight from their patterns."""
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(CARD, text):
        digits = [int(d) for d in re.sub(r"\D", "", m[0])]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
    order = ["email", "ip", "card", "phone"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab.@-+ 0123459()É\n", max_size=60))
def test_basic_kinds_match_their_patterns(text):
    assert [s[:3] for s in personal_data.spans(text) if s[0] in personal_data.BASE_KINDS] == plain_spans(text)


def test_checksums_and_context_decide(spark):
    # Made-up data: published example numbers of accounts and cards.
    assert [s[0] for s in personal_data.spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert personal_data.spans("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert [s[0] for s in personal_data.spans("SSN 219-09-9999")] == ["ssn"] and personal_data.spans("part 219-09-9999") == []
    rows = [(1, "é 4111 1111 1111 1111"), (1, None), (None, ""), (2, "a" * 2_000_000 + "1" * 500_000)]
    got = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert [len(r.found) for r in got] == [1, 0, 0, 0] and got[0].found[0].start == 2 and got[0].found[0].end == 21


def test_accounts_end_before_the_next_word():
    # Published example numbers, not real accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32"]
    for number in numbers:
        assert [s[:3] for s in personal_data.spans(f"IBAN {number} BIC CODE")] == [("iban", 5, 5 + len(number))]
    text = "REF1 " + " ".join(numbers)
    assert [text[s[1]:s[2]] for s in personal_data.spans(text) if s[0] == "iban"] == numbers


def test_license_notices_are_confirmed_word_by_word(spark):
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore prose."), (2, "This work is licensed under CC BY-SA 4.0."), (3, "A driving license is needed."),
            (4, None), (None, ""), (5, "x " * 300_000 + "Licensed under the Apache License, Version 2.0."), (6, "Licensed under the Apache License, Version 1.1.")]
    got = {r.doc_id: r for r in licenses.find(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()}
    assert got[1].license == "MIT" and rows[0][1][got[1].start: got[1].end] == "Released under the MIT License"
    assert got[2].license == "CC-BY-SA-4.0" and got[5].license == "Apache-2.0" and not got[5].missing
    assert 3 not in got and 4 not in got and None not in got
    assert 6 not in got or got[6].missing == ["2.0"]


def test_wrapped_and_neighbouring_license_notices_are_all_found():
    matcher = licenses.Matcher(licenses.TEMPLATES)
    named = lambda text: [(m["license"], m["start"]) for m in matcher.notices(text, 0.85)]
    for license, wording in [(k, w) for k, v in licenses.TEMPLATES.items() for w in v]:
        for mark in ("", " * ", "# "):
            text = "Some prose.\n\n" + textwrap.fill(wording, 72, initial_indent=mark, subsequent_indent=mark) + f"\n{mark.rstrip()}\nMore prose."
            assert named(text) == [(license, 13 + len(mark))], text
    two = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    assert named(two) == [("MIT", 0), ("Apache-2.0", 32)]
    assert [n for n, _ in named("a b " * 5000 + (two + " word" * 100 + " ") * 9)] == ["MIT", "Apache-2.0"] * 9


def test_names_and_versions_of_other_licenses_are_told_apart():
    matcher = licenses.Matcher(licenses.TEMPLATES)
    named = lambda text: [m["license"] for m in matcher.notices(text, 0.85)]
    gpl, long = licenses.TEMPLATES["GPL-3.0"]
    others = ["Licensed under the Mozilla Public License, Version 2.0.", gpl.replace("version 3", "version 2"), gpl.replace("GNU", "GNU Lesser"),
              long.replace("version 3", "version 2"), long.replace("GNU", "GNU Affero"), "Licensed under CC BY-NC-SA 4.0.", "Licensed under the Apache License, Version 1.1."]
    names = [["MPL-2.0"], ["GPL-2.0"], ["LGPL-3.0"], ["GPL-2.0"], ["AGPL-3.0"], [], []]
    assert [named(t) for t in others] == names
    assert named("\n\n".join([*others, gpl.replace("version 3", "version 3.0")])) == [*sum(names, []), "GPL-3.0"]
    assert named("Licensed under the Eclipse Public License, Version 2.0.") == named(gpl.replace("version 3", "version 1")) == []
    assert named(gpl.replace("version 3", "v3")) == ["GPL-3.0"]


@pytest.mark.parametrize("text, names", [
    ("This project is licensed under the MIT License or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT License.", ["Apache-2.0", "MIT"]),
    ("Licensed under the MIT License, and the GNU General Public License, version 3 and/or the BSD 3-Clause License.", ["MIT", "GPL-3.0", "BSD-3-Clause"]),
    ("Licensed under the MIT License or something else. Licensed under the Mozilla Public License, Version 2.0.", ["MIT", "MPL-2.0"]),
    ("Licensed under the MIT License and the terms of your driving license.", ["MIT"]),
])
def test_licenses_named_together_are_all_found(text, names):
    found = licenses.Matcher(licenses.TEMPLATES).notices(text, 0.85)
    assert [m["license"] for m in found] == names
    assert all(a["end"] <= b["start"] for a, b in zip(found, found[1:])) and text[found[-1]["start"]:found[-1]["end"]].strip()


def test_long_templates_are_found_in_long_paragraphs():
    wording = "Permission to " + " ".join(f"term{i}" for i in range(400))
    found = licenses.Matcher({"Own": [wording]}).notices("a b " * 3000 + wording + " c d" * 3000, 0.85)
    assert [(m["license"], m["start"], m["end"]) for m in found] == [("Own", 12_000, 12_000 + len(wording))]


def test_archive_round_trip_with_revisits(spark, tmp_path):
    big = "ü<p>" * 700_000
    rows = [(1, "http://a", "same"), (5, None, "same"), (3, "http://b", "same"), (2, "http://c", None), (4, "http://d", ""), (7, "http://e", big), (8, "http://f", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write(pages, "page_id", "url", "html", f"file://{tmp_path}/warc", archive_bytes=500)
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read(archives).collect()}
    assert len(got) == len(rows) and all(r.verified for r in got.values())
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].type == "revisit" or bytes(got[i].payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.type == "revisit"} == {1: "urn:page:5", 3: "urn:page:5", 2: "urn:page:4"}
    assert warc.read(warc.write(pages.limit(0), "page_id", "url", "html", f"file://{tmp_path}/none")).count() == 0


def test_damaged_archives_are_reported():
    # Deliberately damaged for the test: the second record is cut short.
    whole = warc.record("urn:page:1", "u", b"one", None, "2026-01-01T00:00:00Z") + warc.record("urn:page:2", "u", b"two" * 99, None, "2026-01-01T00:00:00Z")
    assert [r["verified"] for r in warc.records(io.BytesIO(whole))] == [True, True]
    cut = list(warc.records(io.BytesIO(whole[:-60])))
    assert cut[0]["verified"] and not any(r["verified"] for r in cut[1:])


def test_items_are_found_whole_and_others_left_alone(spark):
    words = [f"term{i}" for i in range(4000)]
    items = [(i, f"{' '.join(words[i * 40: i * 40 + 30])}. {' '.join(words[i * 40 + 30: i * 40 + 40])}") for i in range(40)] + [(98, None), (99, "")]
    filler = " ".join(f"other{i}" for i in range(500))
    question = items[7][1].split(". ")[0]
    rows = [(1, f"{filler} {items[3][1].upper()} {filler}"), (2, filler), (3, f"{filler} {question} {filler}"), (4, None), (None, ""),
            (5, " ".join(reversed(items[5][1].split()))), (6, f"{filler * 300} {items[9][1]} {items[10][1]}"), (6, items[11][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", bench, "item_id", "text").collect()
    assert sorted((r.doc_id, r.item) for r in got) == [(1, 3), (6, 9), (6, 10), (6, 11)]
    none = contamination.find(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", bench.limit(0), "item_id", "text")
    assert none.count() == 0


@pytest.mark.parametrize("text,parts", [("Q one? Answer.", ("Q one? ", "Answer.")), ("Only one.", ("Only one.", "")), ("", ("", ""))])
def test_answer_is_the_last_sentence(text, parts):
    assert contamination.split_answer(text) == parts


def test_items_in_any_script_and_with_short_last_sentences_are_found(spark):
    # Made-up items; the first text of each pair holds the item, the other only its beginning.
    items = ["Сколько весит полный кувшин воды после дождливого утра в горах", "Πόσο ζυγίζει μια γεμάτη κανάτα νερό μετά από ένα βροχερό πρωινό",
             "كم يزن إبريق مليء بالماء بعد صباح ممطر في الجبال البعيدة", "下雨的早晨之后装满水的水壶有多重？请用公斤回答。",
             " ".join(f"word{i}" for i in range(40)) + "? About two."]
    around = [("до ", " после"), ("πριν ", " μετά"), ("قبل ", " بعد"), ("他问道", "然后走了"), ("before ", " after")]
    held = [a + t.removesuffix(" About two.") + b for t, (a, b) in zip(items, around)]
    texts = [*enumerate(held), *((10 + i, t[: len(t) // 2]) for i, t in enumerate(held))]
    got = contamination.find(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text",
                             spark.createDataFrame([*enumerate(items)], "item_id long, text string"), "item_id", "text").collect()
    assert sorted((r.doc_id, r.item) for r in got) == [(i, i) for i in range(5)]
