import re
import time

import pytest

from sparkworks.llm import surrogates
from sparkworks.llm.surrogates import EITHER, FEMALE, MALE, SURNAMES, Surrogates, checked, luhn, private_documents, replace_personal_data

MADE_UP = Surrogates(b"a key for tests")


@pytest.mark.parametrize("size", [2, 3, 10, 30, 257, 1000])
def test_cycle_reaches_every_value_once(size):
    value, seen = 0, set()
    for _ in range(size):
        value = MADE_UP.next_number(value, size, "x")
        seen.add(value)
    assert seen == set(range(size)) and value == 0


def test_kinds_keep_their_format():
    """Invented people and numbers."""
    text = ("Mail jo.doe+x@mail.example.com or Jo.Doe@mail.example.com from 10.20.30.40, card 4111 1111 1111 1111, account DE89 3704 0044 0532 0130 00, "
            "SSN 078-05-1120, call +49 30 1234567 or (555) 010-4477. Frau Schmidt, Mr. Иван Петров and Anna Schmidt met; version 1.2.3, 2024-05-06, 12345.")
    out, count = MADE_UP.text(text)
    assert count == 11
    shape = re.compile(r"Mail \w\w\.\w{3}\+\w@\w{4}\.\w{7}\.com or [A-Z]\w\.[A-Z]\w\w@(\w{4}\.\w{7})\.com from [\d.]+, card (\d{4} \d{4} \d{4} \d{4}), account (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d), "
                       r"SSN \d{3}-\d\d-\d{4}, call \+49 \d\d \d{7} or \(\d{3}\) \d{3}-\d{4}\. Frau (\w+), Mr\. [А-Я][а-я]{3} [А-Я][а-я]{5} and (\w+) (\w+) met; version 1\.2\.3, 2024-05-06, 12345\.")
    m = shape.fullmatch(out)
    assert m and luhn(m[2]) and checked(m[3])
    assert m[4] == m[6] != "Schmidt" and m[4] in SURNAMES and m[5] in FEMALE and m[5] != "Anna"
    assert out.count(m[1]) == 2
    assert not any(x in out for x in ("doe", "Doe", "4111", "10.20.30.40", "078-05", "010-4477", "Петров"))


def test_words_after_a_name_stay():
    """Invented people."""
    out, count = MADE_UP.text("Mrs Schmidt went home. Dr. Özdemir Çelik spoke. Die Frau ging. Mr 王 明 came.")
    m = re.fullmatch(r"Mrs (\w+) went home\. Dr\. \w{7} \w{5} spoke\. Die Frau ging\. Mr \w \w came\.", out)
    assert m and m[1] in SURNAMES and count == 3
    assert "Schmidt" not in out and "Özdemir" not in out


def test_all_mentions_of_a_name_are_replaced_alike():
    """Invented people."""
    out, count = MADE_UP.text("Anna Schmidt called. Schmidt said that Schmidts car is gone; Anna left.")
    m = re.fullmatch(r"(\w+) (\w+) called\. (\w+) said that (\w+)s car is gone; (\w+) left\.", out)
    assert m and count == 4 and m[2] == m[3] == m[4] != "Schmidt" and m[2] in SURNAMES and m[1] == m[5] != "Anna"
    for name in ("Stefan Becker", "Hans Özdemir", "Carlos de la Cruz", "Anna Maria Schmidt", "John Q. Public", "Prof. Dr. Schmidt", "Dr. J. Schmidt", "Ludwig van Dalen", "John O'Brien"):
        out, count = MADE_UP.text(f"Then {name} went home.")
        assert count == 1 and out.startswith("Then ") and out.endswith(" went home.")
        assert not {"Stefan", "Becker", "Özdemir", "Cruz", "Schmidt", "Public", "Dalen", "Brien"} & set(re.findall(r"\w+", out))
    assert " de la " in MADE_UP.text("Carlos de la Cruz")[0]


def test_no_two_entities_share_a_stand_in():
    for kind, values in {"email": [f"a{i}@b{i % 7}.org" for i in range(300)], "card": [f"{i:016d}" for i in range(300)], "ip": [f"1.2.{i % 9}.{i % 251}" for i in range(300)],
                         "name": [*FEMALE, *MALE, *EITHER, *SURNAMES, "Li", "Bo", "Al", "Jack Li", *(f"{a}{b}" for a in "ABC" for b in "aeiou")]}.items():
        made = {v: MADE_UP.replace(kind, v) for v in values}
        assert len(set(made.values())) == len(made)
        assert all(k != v for k, v in made.items())


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("*", "doc_id as n_replaced")
    out = replace_personal_data(docs, b"k")
    assert out.columns == docs.columns and out.count() == docs.count()
    before, after = (sorted({x for r in d.select("text").collect() for x in re.findall(r"\S+@\S+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+", r.text or "")}) for d in (docs, out))
    assert len(before) == len(after) > 20 and not set(before) & set(after)
    assert out.where("text is null").count() == docs.where("text is null").count() > 0
    assert out.where("n_replaced <=> doc_id").count() == docs.count()
    assert private_documents(spark, odd_dir).where("n_replaced > 0").count() > 20
    assert replace_personal_data(docs.limit(0), b"k").collect() == []


def test_entities_are_tried_only_where_they_can_start(monkeypatch):
    """Invented people and numbers, next to marks and letters that matter for where an entity starts."""
    parts = ["Anna", "Schmidt", "Herr", "Dr.", "van der", "王伟", "é", "𝒶", "_", "-", ".", "+", "(", "v", "AB", "1.2.3.4", "jo.doe@mail.example.com", "@", "4111 1111 1111 1111",
             "DE89 3704 0044 0532 0130 00", "078-05-1120", "+49 30 1234567", "(555) 010-4477", "٣٤"]
    pattern = surrogates.ENTITIES
    for text in [a + x + b + y + c for a in parts for b in parts for c in parts for x, y in (("", ""), (" ", " "), ("", " "))]:
        assert [m.regs for m in surrogates.entities(text)] == [m.regs for m in pattern.finditer(text)], text

    monkeypatch.setattr(surrogates, "ENTITIES", None)  # so that any try would fail
    prose = "The Garden was quiet. Im Haus saß die Katze, Und Niemand kam; x-ray, e.g. this, stays. " * 3
    assert MADE_UP.text(prose) == (prose, 0)


def test_long_unbroken_texts_take_linear_time():
    start = time.process_time()
    for text in ("x" * 1_000_000, "a." * 500_000, "a-B" * 300_000, "1" * 500_000):
        assert MADE_UP.text(text) == (text, 0)
    assert time.process_time() - start < 60


def test_formats_share_a_stand_in():
    """Invented numbers and addresses."""
    for forms in (("4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"), ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"),
                  ("Jo.Doe@Example.com", "jo.doe@example.com"), ("(555) 010-4477", "555-010-4477")):
        found = {"".join(c for c in MADE_UP.text(f"to {form} now")[0].lower() if c.isalnum()) for form in forms}
        assert len(found) == 1 and found != {"".join(c for c in f"to {forms[0]} now".lower() if c.isalnum())}


def test_names_in_any_script():
    """Invented people."""
    for name in ("王伟", "محمد علي", "김민준", "Łukasz Żak", "Peña"):
        out, count = MADE_UP.text(f"Dr {name} came.")
        assert count == 1 and not any(part in out for part in name.split()) and len(out) == len(f"Dr {name} came.")


def test_nouns_after_an_article_stay():
    """Invented people."""
    out, _ = MADE_UP.text("Herr Koch kam. Der Koch kocht. HERR KOCH ging, Koch blieb.")
    assert "Der Koch kocht" in out and "KOCH" not in out and "Koch blieb" not in out


def test_long_keys_differ():
    assert Surrogates(b"k" * 64 + b"1").text("Frau Schmidt")[0] != Surrogates(b"k" * 64 + b"2").text("Frau Schmidt")[0]


def test_forenames_agree_with_titles():
    """Invented people."""
    for text, names in (("Herr Andrea Rossi", EITHER), ("Frau Jean Miller", EITHER), ("Frau Anna Koch", FEMALE), ("Mr Paul Weber", MALE)):
        assert MADE_UP.text(text)[0].split()[1] in names
    lists = [*FEMALE, *MALE, *EITHER, *SURNAMES]
    assert len(lists) == len(set(lists))
