"""Replacing personal data and secrets with surrogates of the same kind.

A surrogate has the shape of the original: digits stay digits, vowels vowels and
consonants consonants of the same alphabet and case, and punctuation stays. Known
given names become names of the same gender and script, and card and account numbers
keep valid check digits. Replacement is a keyed permutation of everything with the same shape. So one
original has one surrogate wherever it occurs, and two originals never share one, without a table of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by gender and script; a name is replaced by another of its list.
GIVEN_NAMES = {
    "female, Latin": "Alice Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Isabel Jennifer Jessica Julia Karen Katharina "
                     "Laura Linda Lucia Margaret Maria Marie Mary Nancy Olivia Patricia Sarah Sophie Susan Ursula",
    "male, Latin": "Andrew Antonio Carlos Charles Daniel David Edward François Fernando Hans James Javier Jean John José Joseph Jürgen "
                   "Klaus Luis Manuel Mark Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
    "female, Cyrillic": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "male, Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
}
#: Forms of address that a surname or full name follows.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Г-н", "Г-жа"]
#: Symbols that may replace each other; capitals follow their small letters.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäöü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]

_NAMES = {name: (kind, names) for kind, text in GIVEN_NAMES.items() for names in [text.split()] for name in names}
#: Capitalised words that start a sentence after a name rather than belong to it.
SENTENCE_STARTS = ["A", "An", "And", "But", "He", "If", "In", "It", "On", "She", "That", "The", "They", "This", "We", "When", "You"]
_CAPITALISED = rf"(?!(?:{'|'.join(SENTENCE_STARTS)})\b)" r"[^\W\d_a-zà-öø-ÿа-яα-ω][^\W\d_]+"
PATTERNS = {
    "secret": r"""(?:(?i:api[_-]?key|passwd|password|secret|token)|(?:(?<![^\W\d_])|(?<=[a-z])(?=[A-Z]))(?i:access[_-]?key|auth|key|pwd))"""
              r"""(?:\\?["'])?\s*[=:]\s*(?:\\?["'])?(?![A-Za-z_]+(?:\.[A-Za-z_]+)+(?![^\s();,]))(?P<secret>[^\s"']{8,})"""
              r"|(?P<key>(?<!\w)(?:AKIA[0-9A-Z]{16}|(?:ghp|sk|pk|xox[bp])[_-][\w-]{16,}|[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w))",
    "email": r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "account": r"(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w))",
    "address": r"(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))",
    "card": r"(?P<card>(?<![\w.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w]|[.,]\d))",
    "number": r"(?P<number>(?<!\w)\d{3}-\d{2}-\d{4}(?!\w))",
    "phone": r"(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w))",
    "name": rf"\b(?:{'|'.join(map(re.escape, TITLES))})\b\.? +(?P<name>{_CAPITALISED}(?: {_CAPITALISED})*)"
            rf"|(?P<person>\b(?:{'|'.join(_NAMES)})(?: {_CAPITALISED})+)",
}
ENTITIES = re.compile("|".join(PATTERNS.values()))
#: A text can only hold an entity if it has one of these characters or words; most have neither and are not searched.
SIGNS = re.compile(r"""[\d@]|[=:]\s*(?:\\?["'])?[^\s"']{8}|AKIA|(?:ghp|sk|pk|xox[bp])[_-]|[a-f]{32}|[A-F]{32}""")
SIGN_WORDS = {w for title in TITLES for w in re.findall(r"\w+", title)} | set(_NAMES)
WORDS = re.compile(r"\w+")
HEX, HEX_TEXT = "0123456789abcdef", re.compile(r"(?=.*[a-fA-F])(?:[0-9a-f]{16,}|[0-9A-F]{16,})")


def check_sum(card: str) -> int:
    """Luhn sum of a card number; a multiple of ten if the number is valid."""
    digits = [int(c) for c in card if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(d // 5 + 2 * d % 10 for d in digits[1::2])


def remainder(account: str) -> int:
    """Remainder by 97 of an international account number; 1 if the number is valid."""
    text = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


#: Numbers of these kinds count only with valid check digits; others are order numbers, ISBNs and the like.
VALID = {"card": lambda text: check_sum(text) % 10 == 0, "account": lambda text: remainder(text) == 1}


class Permutation:
    """Keyed permutation of the strings of each shape."""

    def __init__(self, key: bytes):
        self._key = key

    def _number(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=self._key, digest_size=8).digest(), "big")

    def text(self, kind: str, text: str) -> str:
        """Replace every symbol within its alphabet, depending on all the others.

        Each step shifts one symbol by a keyed hash of the rest, which can be undone,
        so different texts of a shape stay different. Long hexadecimal numbers stay such
        numbers, and nothing else becomes one.
        """
        number = bool(HEX_TEXT.fullmatch(text))
        alphabets = [HEX] if number else ALPHABETS
        text = self._shifted(kind, text, alphabets)
        while bool(HEX_TEXT.fullmatch(text)) != number:
            text = self._shifted(kind, text, alphabets)
        return text

    def _shifted(self, kind: str, text: str, alphabets: list[str]) -> str:
        found = [(i, alphabet) for i, c in enumerate(text) for alphabet in alphabets if c.lower() in alphabet]
        symbols = [alphabet.index(text[i].lower()) for i, alphabet in found]
        shape = [alphabets.index(a) for _, a in found]
        for turn in range(3):
            for k, (_, alphabet) in enumerate(found):
                rest = self._number(kind, shape, turn, k, symbols[:k], symbols[k + 1:])
                symbols[k] = (symbols[k] + rest) % len(alphabet)
        out = list(text)
        for (i, alphabet), symbol in zip(found, symbols):
            out[i] = alphabet[symbol].upper() if text[i].isupper() and alphabet[symbol] != "ß" else alphabet[symbol]
        return "".join(out)

    def address(self, text: str) -> str:
        """Another IPv4 address: the two halves are mixed in turn."""
        a, b, c, d = map(int, text.split("."))
        left, right = a << 8 | b, c << 8 | d
        for turn in range(4):
            left, right = right, left ^ self._number("address", turn, right) & 0xFFFF
        return f"{left >> 8}.{left & 255}.{right >> 8}.{right & 255}"

    def card(self, text: str) -> str:
        """Another valid card number of the same kind: the first digit stays and the last one is the check digit."""
        body = text[0] + self.text("card" + text[0], text[1:-1])
        return body + str(-check_sum(body + "0") % 10)

    def account(self, text: str) -> str:
        """Another valid account number of the same country."""
        country, body = text[:2], self.text("account" + text[:2], text[4:])
        return f"{country}{98 - remainder(country + '00' + body):02d}{body}"

    def surname(self, word: str) -> str:
        """Another word of the same shape that is no listed given name: the permutation goes on until it leaves the lists."""
        word = self.text("name", word)
        while _listed(word):
            word = self.text("name", word)
        return word

    def given_name(self, name: str) -> str:
        kind, names = _NAMES[name]
        order = sorted(names, key=lambda n: self._number(kind, n))
        return order[(order.index(name) + 1) % len(order)]


def _listed(word: str) -> str | None:
    """The given name that a word is, in its listed spelling."""
    return next((name for name in (word, word.capitalize()) if name in _NAMES), None)


class Surrogates:
    """Finds entities in a text and replaces them."""

    def __init__(self, key: bytes):
        self._permute = Permutation(key)
        self._kinds: dict[str, Callable[[str], str]] = {
            "address": self._permute.address, "card": self._permute.card, "account": self._permute.account, "email": self._email, "name": self._name, "person": self._name,
            "phone": self._phone}

    def _email(self, text: str) -> str:
        """Letters and digits change up to the top-level domain; case does not tell addresses apart."""
        body, dot, top = text.lower().rpartition(".")
        return self._permute.text("email", body) + dot + top

    def _phone(self, text: str) -> str:
        """The country code stays."""
        code = re.match(r"(?:\+\d{1,3}\b)?", text)[0]
        return code + self._permute.text("phone" + code, text[len(code):])

    def _name(self, text: str) -> str:
        """Word by word, so that a part alone still refers to the same person, in capitals too."""
        return " ".join(map(self._name_part, text.split(" ")))

    def _name_part(self, word: str) -> str:
        given = _listed(word)
        if given is None:
            return self._permute.surname(word)
        return self._permute.given_name(given).upper() if word.isupper() else self._permute.given_name(given)

    def of(self, kind: str, text: str) -> str:
        make = self._kinds.get(kind)
        return make(text) if make else self._permute.text(kind, text)

    def entities(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and kind of each entity, in order and without overlaps.

        Once a text names a person, each part of the name counts wherever else it stands in that text.
        """
        if not SIGNS.search(text) and SIGN_WORDS.isdisjoint(WORDS.findall(text)):
            return
        found = [(*match.span(match.lastgroup), match.lastgroup) for match in ENTITIES.finditer(text)
                 if match.lastgroup not in VALID or VALID[match.lastgroup](match[match.lastgroup])]
        parts = {part for start, stop, kind in found if kind in ("name", "person") for part in text[start:stop].split(" ")}
        parts |= {part.upper() for part in parts}
        end = 0
        for start, stop, kind in [*found, (len(text), len(text), "")]:
            if parts:
                yield from ((*word.span(), "name") for word in WORDS.finditer(text, end, start) if word[0] in parts)
            if kind:
                yield start, stop, kind
            end = stop

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many entities it had."""
        out, end, count = [], 0, 0
        for start, stop, kind in self.entities(text):
            out += [text[end:start], self.of(kind, text[start:stop])]
            end, count = stop, count + 1
        return "".join(out) + text[end:], count


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace every entity in the whole ``text`` of every row and count them in ``n_entities``.

    Found are e-mail and IP addresses, phone, card, account and social security
    numbers, secrets, and names after a title or with a known given name, along with
    every other mention of their parts in the same text. The same
    ``key`` gives the same surrogates on every run; without it they cannot
    be traced back. Texts without entities, null ones included, stay as
    they are; so do all other columns (a clashing ``n_entities`` is replaced).
    """
    @F.arrow_udf("text string, n_entities int")
    def replaced(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surrogates = Surrogates(key)
        for column in columns:
            found = [surrogates.replace(text or "") for text in column.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([t if n else None for t, n in found], pa.string()),
                                              pa.array([n for _, n in found], pa.int32())], ["text", "n_entities"])

    columns = [c for c in docs.columns if c not in ("n_entities", "_replaced")]
    text = F.coalesce("_replaced.text", "text").alias("text")
    return docs.select(*[F.col(f"`{c}`") for c in columns], replaced.asNondeterministic()(F.col("text").cast("string")).alias("_replaced")).select(
        *[text if c == "text" else F.col(f"`{c}`") for c in columns], "_replaced.n_entities")
