import pytest
from pyspark.sql import functions as F

from sparkworks.functions import numbers, text
from sparkworks.operators import text as textops

# Lines with the awkward cases: empty, all spaces, tabs, doubled and
# trailing spaces, form feed, vertical tab, non-ASCII and emoji.
LINES = ["", "   ", "a  b ", " lead", "tab\there", "x\fy\x0bz", "Ünï  cødé 漢字", "emoji 🙂 x", "end.", ".start"]


def py_tokens(line, mode):
    if mode == "whitespace":
        out, cur = [], ""
        for ch in line:
            if ch in " \t\n\r\f":
                if cur:
                    out.append(cur)
                cur = ""
            else:
                cur += ch
        return out + ([cur] if cur else [])
    if mode == "space":
        return line.split(" ")
    if mode == "space_trimmed":
        t = line.rstrip(" ")
        return [] if (t == "" and line != "") else t.split(" ")
    if mode == "regex":
        import re
        return re.split(r"[ \t\n\x0b\f\r]", line)
    if mode == "char":
        return list(line)
    raise ValueError(mode)


def test_word_count_law_sum_equals_tokens(spark):
    df = spark.createDataFrame([(s,) for s in LINES * 3], "value string")
    counts = textops.word_count(df, "value", "whitespace")
    assert counts.agg(F.sum("n")).first()[0] == 3 * sum(len(py_tokens(s, "whitespace")) for s in LINES)
    prefix = {r.word: r.n for r in textops.prefix_word_count(df, "value", "a").collect()}
    assert prefix == {"a": 3}


def test_first_sentence_and_replace(spark):
    df = spark.createDataFrame([("end.",), (".start",), ("none",), ("",), ("a.b.c",)], "value string")
    got = [r[0] for r in df.select(text.first_sentence("value")).collect()]
    assert got == ["end", "", "none", "", "a"]
    df2 = spark.createDataFrame([("http://x HTTP httphttp Http",)], "value string")
    assert df2.select(text.replace_literal("value", "http", "link")).first()[0] == "link://x HTTP linklink Http"


def test_json_string_field(spark):
    # Post records made up for the test, including broken ones.
    raws = ['{"text": "a\\u00e9"}', '{"text": 5}', '{"text": null}', '{"u": 1}', '{"text": "cut', '', '[1]',
            '{"text": "x\\ny"}', '{"text": {"a": 1}}', '{"text":"a"}{"text":"b"}', '{"text":"a"} junk', '{"text":"a"}]', '{"text":"a"}}',
            '{"text":"a"},{"text":"b"}', '{"text":"a","text":"b"}', ' {"text":"a"} ']
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r[0] for r in df.select(text.json_string_field("raw", "text")).collect()]
    assert got == ["aé", None, None, None, None, None, None, "x\ny", None] + 6 * [None] + ["a"]


def test_numbers_never_fail(spark):
    df = spark.createDataFrame([(s,) for s in ["12345", " 42 ", "+7", "-3", "1234-5678", "nil", "", None, "1.5",
                                               "99999999999999999999", "40000\n"]], "z string")
    assert [r[0] for r in df.select(numbers.whole_number("z")).collect()] == [
        12345, 42, 7, -3, None, None, None, None, None, None, None]
    m = spark.createDataFrame([(s,) for s in ["$1,234", "1234.00", "", None, "$", "abc", "$12.5"]], "a string")
    assert [r[0] for r in m.select(numbers.money("a")).collect()] == [1234.0, 1234.0, None, None, None, None, 12.5]


def test_inverted_index_forms(spark):
    lines = spark.createDataFrame([("d1 a b a",), ("d2 b",), ("d3",), ("",)], "value string")
    got = {(r.word, r.id): r.n for r in textops.inverted_index_by_first_token(lines).collect()}
    assert got == {("a", "d1"): 2, ("b", "d1"): 1, ("b", "d2"): 1}
    files = spark.createDataFrame([("f1", "x y x"), ("f2", "y")], "file_name string, value string")
    index = textops.inverted_index(files, "value", "file_name")
    lists = {r.word: [(p.file_name, p.n) for p in r.postings] for r in textops.postings(index).collect()}
    assert lists == {"x": [("f1", 2)], "y": [("f1", 1), ("f2", 1)]}
