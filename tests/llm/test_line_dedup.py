"""Passages that repeat across made-up documents go, all other text stays."""

import random

from wharfline.llm.line_dedup import lines_of, remove_repeated_passages, trimmed_lines_of

RND = random.Random(11)


def sentence(n):
    return " ".join("".join(RND.choices("abcdefgh", k=6)) for _ in range(n)) + "."


def lines(count, words=9):
    return "".join(sentence(words) + RND.choice([" ", "\n"]) for _ in range(count))


SCHEMA = "doc_id long, text string, parts string, lines int"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], SCHEMA).repartition(4)
    out = remove_repeated_passages(docs, **options)
    assert out.columns[:4] == docs.columns
    return [r.text for r in sorted(out.collect(), key=lambda r: r.lines)]


def test_passages(spark):
    passage, short, one_line = lines(7), lines(2), sentence(60) + "\n"
    a, b, c, d, e = (lines(6) for _ in range(5))
    rows = [
        (1, a + passage + b), (5, passage + c), (4, d + passage), (2, short + e), (3, short + a.upper()),
        (6, b.upper() + one_line + c.upper()), (7, one_line + d.upper()), (8, a + passage + b), (9, e.upper() + passage + "\n" + passage)]
    want = [a + passage + b, c, d, short + e, short + a.upper(), rows[5][1], d.upper(), "", e.upper() + "\n"]
    assert [t.strip() for t in cleaned(spark, rows)] == [t.strip() for t in want]


def test_a_passage_may_end_its_text(spark):
    one, two = sentence(60), sentence(28) + " " + sentence(28)
    rows = [(1, "Before. " + one), (2, one + "\nAfter."), (3, one + " Later."), (4, two + "\r\nAfter."), (5, "Before. " + two)]
    assert cleaned(spark, rows) == ["Before. " + one, "After.", "Later.", rows[3][1], "Before. "]


def test_short_lines_make_up_passages(spark):
    menu = "".join(f"{sentence(n)[:-1]}\n" for n in [2] * 30 + [1, 3, 1, 1] * 5)
    # Made-up text without spaces.
    chinese, thai = ("".join("".join(chr(RND.randrange(low, high)) for _ in range(12)) + end for _ in range(16)) for low, high, end in [(0x4E00, 0x9000, "。"), (0xE01, 0xE2F, "\n")])
    for passage in (menu, menu.replace("\n", "! "), chinese, thai):
        assert cleaned(spark, [(1, "Own words here.\n" + passage + "The end."), (2, "Other\n" + passage + "More")]) == ["Own words here.\n" + passage + "The end.", "Other\nMore"]
    # A control character in the text changes nothing.
    assert cleaned(spark, [(1, "\x01 own\n" + menu), (2, "\x01\n" + menu + chinese)])[1] == "\x01\n" + chinese
    few = chinese[:26]
    assert cleaned(spark, [(1, few + "\nA"), (2, few + "\nB")]) == [few + "\nA", few + "\nB"]


def test_odd_rows(spark):
    long = lines(300)
    rows = [(None, None), (1, None), (2, ""), (3, "\n\n\n\n" * 50), (3, "\n\n\n\n" * 50), (4, long), (4, long), (None, long), (5, "a. b. " * 5)]
    got = cleaned(spark, rows)
    # A null id comes before all others, so its copy stays; equal rows are treated alike.
    assert got == [None, None, "", rows[3][1], rows[3][1], "", "", long, rows[8][1]]
    assert cleaned(spark, []) == []


def test_removed_passages_are_reported(spark):
    passage = lines(5)
    docs = spark.createDataFrame([(1, passage), (2, "Own words. " + passage)], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs, removed="gone").collect()}
    assert got[1].gone == [] and got[2].gone == [passage] and got[2].text == "Own words. "


def test_trimmed_lines_are_the_lines_without_white_space_at_their_ends(spark):
    # Made up: marks side by side, odd white space, control characters.
    texts = ["", "\n", "a. b! c? d", "a.  b \n\n . c. \n", "a\t\r\nb \x0b. \x0c", "一。二！ 三？", "a\x01b. c\n d", " a.b ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", f"{lines_of('text')} as cut", f"{trimmed_lines_of('text')} as said").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.said == (None if r.text is None else [line.rstrip(" \t\n\v\f\r") for line in r.cut])
        assert r.text is None or "".join(r.cut) == r.text
