"""Personal data replaced by stand-ins of the same kind.

Every entity is mapped by a keyed permutation of all values of its shape:
digits to digits, letters to letters of the same script and case, marks
unchanged.  One entity gets the same stand-in everywhere, so mentions still
refer to each other.  Two never share one, so people stay distinct: the
permutation is one cycle through the shape's values, and a stand-in that
would collide with another kind of value (a listed forename, a number with a
valid check digit) is passed over for the next on the cycle.  There is no
table of entities to keep or to leak.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm import words as W
from sparkworks.sources.tables import read_table

#: Forenames by gender, each list a domain of its own; a stand-in comes from the same list.
FEMALE = """
    Alice Anna Barbara Carla Carmen Claire Clara Elena Elisabeth Emma Eva Frieda Greta Hanna Helen Ines Isabel Jane Julia Karin Laura Lucy Maria Marie
    Martha Nina Paula Rosa Sarah Sophie Adriana Agnes Alexandra Alicia Alina Amanda Amelia Amélie Ana Angela Angelika Anita Anja Anke Anne Annette
    Antonia Astrid Ayşe Beate Beatrice Beatriz Bettina Birgit Brenda Brigitte Carolina Caroline Catherine Cecilia Céline Chantal Charlotte
    Chloé Christiane Christina Christine Claudia Cristina Cynthia Daniela Deborah Denise Diana Donna Doris Dorothea Dorothy Elizabeth Elke Emily Erika
    Esther Eveline Fatima Fatma Florence Franziska Françoise Gabriela Gabriele Gisela Gloria Hannah Heike Helena Helga Hélène Inge Ingrid Irene Isabella
    Isabelle Jacqueline Janet Janina Jasmin Jennifer Jessica Johanna Josefina Juliane Juliette Jutta Karen Katharina Katherine Kathrin Katja Kerstin
    Kimberly Kristina Lea Lena Léa Linda Lisa Louise Lucía Luise Luisa Magdalena Manon Manuela Margaret Margarita Margot Marina Marlene Marta
    Martina Mary María Mathilde Megan Melanie Melissa Mercedes Michelle Mónica Monika Monique Nadine Nancy Natalia Natalie Nathalie Nicole Nora Olga
    Olivia Pamela Patricia Petra Pilar Rachel Rebecca Regina Renate Rita Rosario Ruth Sabine Sabrina Samantha Sandra Sara Silke Silvia Sofia Sofía
    Sonja Stefanie Stephanie Susan Susanne Svenja Sylvie Tanja Teresa Theresa Ulrike Ursula Ute Valentina Valérie Vanessa Vera Verónica Victoria Virginia
    Virginie Yvonne Zoe Élodie
""".split()
MALE = """
    Adam Albert Anton Bruno Carlos Charles Daniel David Diego Emil Felix Frank George Hans Henry Jack John Jorge Karl Louis Luis Mark Martin Oscar
    Paul Peter Pierre Thomas Victor Aaron Abdul Adrian Ahmed Alain Alan Alberto Alejandro Alexander Alexandre Alfred Ali Alfonso Álvaro Andrew Andreas
    Andrés André Anthony Antoine Antonio Armin Arnaud Arthur Axel Benjamin Benoît Bernard Bernd Bertrand Björn Brandon Brian Cédric Christian Christoph
    Christophe Christopher Claus Dennis Dieter Dietmar Dirk Dominik Donald Douglas Eduardo Edward Emmanuel Enrique Eric Erik Ernst Étienne
    Eugen Fabian Federico Fernando Florian François Francisco Franz Frédéric Friedrich Fritz Gabriel Gary Georg Georges Gerald Gerhard Gilles Gonzalo
    Gregory Guillaume Guillermo Günter Günther Gustav Harald Hartmut Heinrich Heinz Helmut Herbert Hermann Holger Horst Hugo Ibrahim Ignacio Ivan Jacob
    Jacques Jaime James Jason Javier Jeffrey Jens Jeremy Jérôme Jesús Joachim Joaquín Johann Johannes Jonas Jonathan Joseph José Joshua Juan Julien
    Julio Julian Jürgen Justin Kenneth Kevin Klaus Konrad Kurt Lars Laurent Lawrence Leon Lorenzo Lothar Luc Lucas Ludwig Lukas Manfred Manuel Marc
    Marcel Marco Marcos Mario Markus Mateo Mathieu Matthew Matthias Maurice Max Maximilian Mehmet Michael Michel Miguel Mohamed Mohammed Moritz Mustafa
    Nicholas Nicolas Nicolás Nikolaus Norbert Olaf Oliver Olivier Omar Otto Pablo Pascal Patrick Pedro Philip Philipp Philippe Rafael Rainer Ralf Ramón
    Raymond Raúl Reinhard René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rudolf Ryan Samuel Santiago Scott Sebastian Sébastien
    Sergio Siegfried Simon Stefan Stephan Stephen Steven Sven Théo Thierry Thorsten Tim Timothy Tobias Torsten Udo Ulrich Uwe Vicente Vincent Volker
    Walter Werner Wilhelm William Wolfgang Xavier Yusuf Yves
""".split()
#: Forenames of either gender: their stand-ins are too, so they agree with "Frau" and with "Herr".
EITHER = "Alexis Andrea Ashley Camille Claude Daniele Dominique Jan Jean Joan Kai Marion Nicola Robin Sascha Simone".split()
#: Common surnames, which stand in for each other; rarer ones become new words.
SURNAMES = """
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann Koch Bauer Richter Klein Wolf Schröder Neumann Schwarz Zimmermann Braun
    Krüger Hofmann Hartmann Lange Schmitt Krause Meier Lehmann Schmid Schulze Maier Köhler König Huber Kaiser Fuchs Weiß Scholz
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Thompson White Harris Clark Lewis Robinson Walker Young
    Wright Hill Green Baker Nelson Carter Mitchell Roberts Turner Phillips Campbell Parker Evans Edwards Collins Stewart Morris Murphy Cook Rogers
    Dubois Durand Leroy Moreau Lefebvre Garcia Fournier Girard Bonnet Dupont Lambert Fontaine Rousseau Blanc Guerin Chevalier Gauthier Perrin Mercier Lemaire
    García Rodríguez González Fernández López Martínez Sánchez Pérez Gómez Díaz Hernández Álvarez Moreno Muñoz Romero Alonso Gutiérrez Navarro Torres Domínguez
""".split()
FEMALE_TITLES, MALE_TITLES, TITLES = "Mrs Ms Miss Frau Mme Madame Sra Señora".split(), "Mr Herr Monsieur Sr Señor".split(), "Dr Prof".split()

#: Alphabets that letters keep to: by script, case and, in Latin, vowels apart so that names stay readable.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü",
             "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
             "ãåæçčćďđěęėğįıłńňñøőœõřšśşșťțůűųūýźżžßąăāēīōģķļņ", "ÃÅÆÇČĆĎĐĚĘĖĞĮİŁŃŇÑØŐŒÕŘŠŚŞȘŤȚŮŰŲŪÝŹŻŽĄĂĀĒĪŌĢĶĻŅ",
             # Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
             *("".join(map(chr, range(first, last + 1))) for first, last in (
                 (0x5D0, 0x5EA), (0x627, 0x64A), (0x915, 0x939), (0xE01, 0xE2E), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))))
PLACE = {c: (a, i) for a, letters in enumerate(ALPHABETS) for i, c in enumerate(letters)}

_NAME = r"[^\W\d_]+(?:-[^\W\d_]+)?"
_LOWER = [c for c in map(chr, range(sys.maxunicode + 1)) if c.islower()]
#: Ahead of a letter that is a capital, or of a script without case.  Characters beyond U+FFFF are
#: compared one by one, so they have a set of their own that others skip.
_CAPITAL = "(?![{}]|(?=[\U00010000-\U0010FFFF])[{}])".format(*("".join(c for c in _LOWER if (c > "\uFFFF") == rare) for rare in (False, True)))
#: Titles that are ordinary words too: only a capital makes the next word a name.
_NOUNS = "Miss|Frau|Madame|Señora|Herr|Monsieur|Señor"
_TITLES = "|".join([*FEMALE_TITLES, *MALE_TITLES, *TITLES])
_SORTED = sorted(FEMALE + MALE + EITHER, key=lambda n: (n[0], -len(n), n))
#: By first letter, so that most words are passed over at once.
_FORENAMES = "|".join(f"{first}(?:{'|'.join(n[1:] for n in names)})" for first, names in groupby(_SORTED, itemgetter(0)))
#: A further forename or an initial, ahead of the surname.
_FIRST = rf"(?:(?:(?:{_FORENAMES})\b|{_CAPITAL}[^\W\d_]\.)\x20)"
#: Words that lead a surname and stay as they are.
_PARTICLES = r"(?:(?:de\x20l[ao]s?|de|del|della|di|da|dos|das|du|van\x20de[nr]?|van|von\x20de[nr]|von\x20und\x20zu|von|bin|ibn)\x20)"
PARTICLES = frozenset("de la las los lo del della di da dos das du van den der von und zu bin ibn".split())
_SURNAME = rf"(?:[DLOdl]['’])?{_CAPITAL}(?:[^\W\d_]{{2,}}|[^\W\d_a-zA-Z])(?:-[^\W\d_]+)?"
_WORD = re.compile(r"[^\W\d_]+")
#: A word that may mention a name again; after a German article it is a noun, as in "der Koch".
_CAPITALISED = re.compile(rf"(?<!\w)(?=[^\W\d_]){_CAPITAL}" + "".join(rf"(?<!\b{a}\x20)" for a in "der Der die Die das Das dem den des ein Ein eine Eine einen einem".split()) + r"[^\W\d_]+\b")
ENTITIES = re.compile(rf"""
    (?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:\x20?[A-Z0-9]{{4}}){{3,7}}(?:\x20?[A-Z0-9]{{1,3}})?\b)
  | (?P<card>(?<![\w.])\d{{4}}(?:[\x20-]?\d{{4}}){{2}}[\x20-]?\d{{1,7}}(?!\w))
  | (?P<ssn>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+\d{{1,3}}[\x20.-]?)(?:\(?\d{{1,4}}\)?[\x20.-]?){{2,5}}\d{{2,4}}(?!\w)|(?<![\w+(])\(?\d{{3}}\)?[\x20.-]\d{{3}}[\x20.-]\d{{4}}(?!\w))
  | (?=[A-ZÀ-Þ])\b(?:
        (?!(?:{_NOUNS})\x20(?!{_CAPITAL}|{_PARTICLES}))(?:(?:{_TITLES})\b\.?\x20)+(?P<named>{_FIRST}*{_PARTICLES}?{_NAME}(?:\x20{_PARTICLES}?{_SURNAME})?)
      | (?P<forename>{_FORENAMES})(?:-(?:{_FORENAMES}))?\x20{_FIRST}*{_PARTICLES}?{_SURNAME})
""", re.VERBOSE)
#: Where an entity other than an e-mail address can start: at a number, a title or a forename.
_START = re.compile(rf"(?=[A-ZÀ-Þ\d+(])(?:(?<!\d)(?=[\d+(])|(?<!\w)(?=[A-Z]{{2}}\d|(?:{_TITLES}|{_FORENAMES})\b))")
_USER = re.compile(r"(?<![\w.+-])[\w.+-]++@")
LISTED = frozenset(FEMALE + MALE + EITHER + SURNAMES)


def entities(text: str) -> Iterator[re.Match]:
    """The matches of ``ENTITIES`` in order, which is tried only where one can start."""
    starts = [m.start() for m in _START.finditer(text)]
    if "@" in text:
        starts = sorted({*starts, *(m.start() for m in _USER.finditer(text))})
    end = 0
    for start in starts:
        if start >= end and (m := ENTITIES.match(text, start)):
            yield m
            end = m.end()


class Surrogates:
    """Stand-ins under one secret key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()  # every byte of a long key counts
        self.replace = lru_cache(1 << 16)(self._replace)

    def _cipher(self, value: int, size: int, tweak: str, turns: Iterable[int]) -> int:
        """A Feistel cipher on the two halves of a number, repeated until the result is below ``size``."""
        half = (size.bit_length() + 1) // 2
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in turns:
                seed = hashlib.blake2b(f"{turn} {right} {size} {tweak}".encode(), key=self.key, digest_size=32).digest()
                left, right = right, left ^ int.from_bytes(seed * (half // 256 + 1), "big") & mask
            value = right << half | left  # halves swapped, so that turns in reverse undo it
            if value < size:
                return value

    def next_number(self, value: int, size: int, tweak: str) -> int:
        """The number after ``value`` on a keyed cycle through all below ``size``."""
        place = (self._cipher(value, size, tweak, range(8)) + 1) % size
        return self._cipher(place, size, tweak, range(7, -1, -1))

    def same_shape(self, text: str, tweak: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """Another value with the same marks, scripts and cases that fits as ``text`` does."""
        places = [PLACE.get(c) for c in text]
        if not any(places):
            return text
        shape = tweak + "".join(c if p is None else chr(0xE000 + p[0]) for c, p in zip(text, places, strict=True))
        number, size = 0, 1
        for p in filter(None, places):
            number, size = number * len(ALPHABETS[p[0]]) + p[1], size * len(ALPHABETS[p[0]])
        while True:
            number = rest = self.next_number(number, size, shape)
            out = list(text)
            for i in reversed([i for i, p in enumerate(places) if p]):
                letters = ALPHABETS[places[i][0]]
                rest, at = divmod(rest, len(letters))
                out[i] = letters[at]
            if fits("".join(out)):
                return "".join(out)

    def same_format(self, text: str, tweak: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """Another value, the same one however ``text`` is spaced and marked."""
        changed = iter(self.same_shape("".join(c for c in text if c.isalnum()), tweak, fits))
        return "".join(next(changed) if c.isalnum() else c for c in text)

    def any_case(self, text: str, tweak: str) -> str:
        """Another value, the same one whatever the case of ``text``."""
        changed = self.same_shape("".join(c.lower() if len(c.lower()) == 1 else c for c in text), tweak)
        return "".join(new.upper() if old.isupper() else new for old, new in zip(text, changed, strict=True))

    def name(self, word: str) -> str:
        """A forename of the same gender, a common surname, or a word of the same script and case."""
        for names in (FEMALE, MALE, EITHER, SURNAMES):
            if word in names:
                return names[self.next_number(names.index(word), len(names), names[0])]
        return self.same_shape(word, "name", lambda w: w not in LISTED)

    def _replace(self, kind: str, text: str) -> str:
        if kind == "name":
            return _WORD.sub(lambda m: m[0] if m[0] in PARTICLES else self.name(m[0]), text)
        if kind == "email":
            user, _, host = text.partition("@")
            *labels, top = host.split(".")  # people of one host stay together
            return f"{self.any_case(user, kind)}@{'.'.join([*(self.any_case(x, 'host') for x in labels), top])}"
        if kind == "ip":
            number = self.next_number(int.from_bytes(map(int, text.split("."))), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4)))
        if kind == "card":
            return self.same_format(text, kind, lambda x: luhn(x) == luhn(text))
        if kind == "iban":
            return text[:2] + self.same_format(text[2:], text[:2], lambda x: checked(text[:2] + x) == checked(text))
        country = re.match(r"\+\d{1,2}", text) if kind == "phone" else None
        start = country.end() if country else 0
        return text[:start] + self.same_format(text[start:], kind)

    def text(self, text: str) -> tuple[str, int]:
        """The text with stand-ins, and how many.

        Every part of a name that the text holds in full is replaced wherever
        it stands alone, also with a genitive s."""
        found = list(entities(text))
        names = {w for m in found if m["named"] or m["forename"] for w in _WORD.findall(m["named"] or m[0]) if len(w) > 1 and not w[0].islower()}
        out, at, count = [], 0, len(found)

        def mention(m: re.Match) -> str:
            nonlocal count
            name = m[0] if m[0] in names else m[0][:-1] if m[0].endswith("s") and m[0][:-1] in names else ""
            if not name and m[0].isupper() and m[0].capitalize() in names:
                count += 1
                return self.replace("name", m[0].capitalize()).upper()
            count += bool(name)
            return self.replace("name", name) + m[0][len(name):] if name else m[0]

        for m in found:
            between = text[at:m.start()]
            out.append(_CAPITALISED.sub(mention, between) if names else between)
            if m["named"]:
                out += m[0][:m.start("named") - m.start()], self.replace("name", m["named"])
            else:
                out.append(self.replace("name" if m["forename"] else m.lastgroup, m[0]))
            at = m.end()
        out.append(_CAPITALISED.sub(mention, text[at:]) if names else text[at:])
        return "".join(out), count


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def checked(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with stand-ins in ``text`` and all other columns as they were.

    Finds e-mail and network addresses, card, bank, social-security and phone
    numbers, names after a title or with a listed forename, and other mentions of
    these names in the same text.  The same key
    gives the same stand-ins in every run and table.  Null stays null, and
    repeated rows stay alike."""
    return W.unpack(_replaced(W.pack(docs), key, ("row",)), docs)


def _replaced(docs: DataFrame, key: bytes, keep: tuple[str, ...]) -> DataFrame:
    def start():
        surrogates = Surrogates(key)

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            done = [(None, 0) if t is None else surrogates.text(t) for t in rows.column("text").to_pylist()]
            return [t for t, _ in done], [n for _, n in done]

        return compute

    return W.map_texts(docs, start, "text string, n_replaced long", keep)


def corpus_key() -> bytes:
    """The secret in the environment variable SURROGATE_KEY; without one, a
    public key that is fit for trials only."""
    return os.environ.get("SURROGATE_KEY", "for trials only").encode()


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text with stand-ins for personal data, and their number."""
    return _replaced(read_table(spark, base_dir, "documents"), corpus_key(), ("doc_id",))
