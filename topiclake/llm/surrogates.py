"""Replacement of personal data and secrets by realistic surrogates.

Each detected entity becomes another value of the same type and format. The
values of one format form a single keyed cycle, and an entity is replaced by the
next value on it that passes the same checks (card numbers keep a right check
digit, names their gender, script and letter case). So, for one key, the same
entity gets the same surrogate in every document, different entities of a type
get different ones, and nothing is replaced by itself unless no other value
exists. That holds by construction, without a table of all entities.

Names are known by the title before them. Wherever else a text has such a name, with or
without the title, it gets the same surrogate. A person whom a text never gives a title
is not found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from topiclake.llm.textarrays import columns_of, slices

#: Given names by gender and script; surrogates stay within a list.
GIVEN_NAMES = {
    ("f", "latin"): ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nina", "Paula", "Sofia", "Vera"],
    ("m", "latin"): ["Adam", "Bruno", "David", "Felix", "Jonas", "Lukas", "Martin", "Oscar", "Simon", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга"],
    ("m", "cyrillic"): ["Антон", "Борис", "Иван", "Олег", "Павел", "Сергей"],
}
#: Titles that announce a name, with the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Г-н": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Г-жа": "f"}

_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+"
#: What counts as an entity, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "hex_secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})(?![A-Za-z0-9])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?!\w)|(?<![\w(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9])",
    "name": rf"(?<=\b)(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without any of these holds no entity, which is quick to see.
_HINT = re.compile(rf"[@0-9]|AKIA|[a-f]{{32}}|(?:{'|'.join(TITLES)})\b")

_DIGITS, _LOWER, _UPPER, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


def check_digit_holds(text: str) -> bool:
    """Whether the digits of a card number pass the Luhn check."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


class Surrogates:
    """Replaces entities under one key; keeps the surrogates it has found."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.known: dict[tuple[str, str], str] = {}

    def _shift(self, salt: str, number: int, size: int, step: int) -> int:
        """Walk ``step`` places along the keyed cycle of ``0 .. size - 1``."""
        return self._order(salt, (self._order(salt, number, size, False) + step) % size, size, True)

    def _order(self, salt: str, number: int, size: int, back: bool) -> int:
        """A keyed permutation: four Feistel rounds, repeated until the result is below ``size``."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = number >> half, number & mask
            for r in reversed(range(4)) if back else range(4):
                if back:
                    left, right = right ^ self._round(salt, r, left, mask), left
                else:
                    left, right = right, left ^ self._round(salt, r, right, mask)
            number = left << half | right
            if number < size:
                return number

    def _round(self, salt: str, r: int, value: int, mask: int) -> int:
        data = f"{salt}:{r}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key[:64], digest_size=32).digest()) & mask

    def _same_format(self, kind: str, text: str, alphabets: Callable[[str], str], check: Callable[[str], object] = len) -> str:
        """The next value on the cycle of all strings with ``text``'s format whose ``check`` agrees."""
        sets = [alphabets(c) for c in text]
        size, number = 1, 0
        for c, letters in zip(text, sets):
            if letters:
                size, number = size * len(letters), number * len(letters) + letters.index(c)
        salt = kind + "".join(letters[0] if letters else c for c, letters in zip(text, sets))
        wanted = check(text)
        while size > 1:
            number = self._shift(salt, number, size, 1)
            rest, out = number, []
            for c, letters in zip(reversed(text), reversed(sets)):
                if letters:
                    rest, place = divmod(rest, len(letters))
                    c = letters[place]
                out.append(c)
            found = "".join(reversed(out))
            if check(found) == wanted:
                return found
        return text

    def _name(self, text: str) -> str:
        title, *names = text.split(" ")
        gender = TITLES[title.rstrip(".")]
        out = [title]
        for place, name in enumerate(names):
            script = "cyrillic" if "А" <= name[0] <= "я" or name[0] == "Ё" else "latin"
            listed = GIVEN_NAMES[gender, script]
            given = place == 0 and len(names) > 1
            if given and name in listed:
                out.append(listed[self._shift(f"{gender}{script}", listed.index(name), len(listed), 1)])
            else:
                letters = ("абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ") if script == "cyrillic" else (_LOWER, _UPPER)
                keep = set(GIVEN_NAMES["f", script] + GIVEN_NAMES["m", script])
                # A given name keeps its last letter, which mostly tells the gender.
                body, end = (name[:-1], name[-1]) if given and len(name) > 2 else (name, "")
                out.append(self._same_format(f"name{end}", body, lambda c: next((s for s in letters if c in s), ""), lambda n: n + end in keep) + end)
        return " ".join(out)

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of one entity."""
        if (kind, text) in self.known:
            return self.known[kind, text]
        plain = lambda c: next((s for s in (_DIGITS, _LOWER, _UPPER) if c in s), "")
        digits = lambda c: _DIGITS if c in _DIGITS else ""
        if kind == "email":
            user, host = text.split("@")
            name, end = host.rsplit(".", 1)  # people of one host stay together
            found = f"{self._same_format('user', user, plain)}@{self._same_format('host', name, plain)}.{end}"
        elif kind == "access_key":
            found = "AKIA" + self._same_format(kind, text[4:], lambda c: _DIGITS + _UPPER)
        elif kind == "hex_secret":
            found = self._same_format(kind, text, lambda c: _HEX)
        elif kind == "card":
            found = text[0] + self._same_format(kind + text[0], text[1:], digits, lambda s: check_digit_holds(text[0] + s))
        elif kind == "phone":
            country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
            start = country.end() if country else 0
            found = text[:start] + self._same_format(kind + text[:start], text[start:], digits, lambda s: re.search(r"[( .-]0", s) is None)
        elif kind == "ip":
            parts = [int(p) for p in text.split(".")]
            number = int.from_bytes(bytes(parts))
            while True:
                number = self._shift(kind, number, 1 << 32, 1)
                found = ".".join(map(str, number.to_bytes(4)))
                if (0 < number >> 24 < 224) == (0 < parts[0] < 224):
                    break
        elif kind == "name":
            found = self._name(text)
        else:
            found = self._same_format(kind, text, digits)
        if len(self.known) > 200_000:
            self.known.clear()
        self.known[kind, text] = found
        return found

    def clean(self, text: str) -> tuple[str, int]:
        """``text`` with every entity replaced, and how many there were."""
        if not _HINT.search(text):
            return text, 0
        people: dict[str, str] = {}

        def replaced(found: re.Match) -> str:
            surrogate = self.replace(found.lastgroup, found[0])
            if found.lastgroup == "name":
                people.update(zip(found[0].split(" ")[1:], surrogate.split(" ")[1:]))
            return surrogate

        done, count = _ENTITY.subn(replaced, text)
        if not people:
            return done, count
        # The names are known now; the text is read again, and bare mentions are replaced beside the entities.
        names = "|".join(map(re.escape, people))
        again = re.compile(rf"{_ENTITY.pattern}|(?<!\w)(?P<mention>{names})(?!\w)")
        return again.subn(lambda m: people[m[0]] if m.lastgroup == "mention" else self.replace(m.lastgroup, m[0]), text)


def replace_personal_data(documents: DataFrame, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``n_replaced`` for every row.

    Texts without entities come back unchanged, null ones as null. Keep ``key``
    secret: whoever has it can undo the replacement. Repeated rows give equal
    results. Columns named in ``carry`` come along; others are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in slices(batches):
            done = [(None, 0) if text is None else surrogates.clean(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array([d[0] for d in done], pa.string()),
                                   "n_replaced": pa.array([d[1] for d in done], pa.int64()),
                                   **{c: batch.column(c) for c in carry}})

    return documents.select("doc_id", "text", *carry).mapInArrow(
        run, "doc_id long, text string, n_replaced long" + columns_of(documents, carry))
