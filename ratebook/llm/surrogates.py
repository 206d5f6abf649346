"""Replacing personal data and secrets in texts by made-up values of the same kind.

A surrogate is drawn from a keyed hash of the value it replaces, so a value gets the same one
in all documents, and nobody without the key can go back. It keeps the format: separators,
lengths, upper and lower case, a card number's check digit, a name's gender and script. All
values of the corpus are compared, so that no two share a surrogate and none is a real value.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed, read_documents
from ratebook.operators.joins import broadcast_if_small

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
DIGITS = "0123456789"
CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
# What can stand between two digits of an international phone number.
BETWEEN = r"(?:[ \u00a0\u202f./-]| ?[()] ?| [/-] |\) ?\()?"
# Kinds of values, the characters of which a text must have one for a match, and their patterns.
# The group "value" is replaced. Earlier kinds win where matches overlap.
PATTERNS = (
    ("secret", "=:", re.compile(
        r"\b(?:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s*[=:]\s*[\"']?"
        r"(?P<value>[\w+/.~-]{6,})", re.I)),
    ("access_key", "A", re.compile(r"\b(?:AKIA|ASIA)(?P<value>[0-9A-Z]{16})\b")),
    ("email", "@", re.compile(
        r"(?<![\w.+-])(?P<value>[\w.+-]*\w[+-]?@(?:[\w-]+\.)+[^\W\d_]{2,})")),
    # Bank accounts: country, check digits and up to 30 more signs, in fours or without blanks.
    ("iban", DIGITS, re.compile(
        r"(?<![\w.+-])(?P<value>[A-Z]{2}\d\d(?=(?: ?[A-Z]{0,4}\d){8})(?: ?[A-Z\d]{4}){2,7}"
        r"(?: ?[A-Z\d]{1,3})?)(?![\w-])")),
    ("card", DIGITS, re.compile(
        r"(?<![\w.+-])(?P<value>[1-9](?:\d{12,18}|\d{3}[ -]\d{6}[ -]\d{4,5}|\d{5}[ -]\d{13}"
        r"|\d{3}[ -]\d{4}[ -]\d{5}|\d{3}(?:[ -]\d{4}){2,3}[ -]\d{1,3}))(?![\w-])")),
    ("card", DIGITS, re.compile(r"(?<![\d.-])(?P<value>(?:\d{4}[ -]?){3}\d{4})(?![\d-])")),
    # With a calling code: of known length in some countries, in any grouping.
    ("phone", "+0", re.compile(
        rf"(?:(?<!\w)\+ ?|(?<![\w.+-])00 ?(?=[2-9](?:{BETWEEN}\d){{9}}))"
        rf"(?:(?P<ten>[17])|(?P<nine>3[34])|{CALLING_CODE}){BETWEEN}(?:\(?0\) ?)?"
        rf"(?P<value>\(?\d(?(ten)(?:{BETWEEN}\d){{9}}|(?(nine)(?:{BETWEEN}\d){{8}}"
        rf"|(?:{BETWEEN}\d){{4,11}})))(?!\w)")),
    ("phone", DIGITS, re.compile(
        r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?P<value>\(\d{3}\) ?\d{3}[ .-]?\d{4}"
        r"|\d{3}([ .-])\d{3}\2\d{4}|(?<=[\d .-])\d{10})(?![\w-])")),
    # National forms: French, German and British with a zero before the area, Spanish without.
    ("phone", DIGITS, re.compile(
        r"(?<![\w.-])(?P<value>0[1-9](?:[ .-]?\d\d){4}|0 ?8\d\d(?:[ .]\d{3}){2}|0[1-9]\d{8,10}"
        r"|(?=(?:\D{0,3}\d){8})\(?0[1-9]\d{1,4}(?:\) ?| ?[/-] ?| )\d{2,9}(?:[ -]\d{2,5}){0,3}"
        r"|[6-9]\d\d(?:[ -]?\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}"
        r"|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2})(?![\w-]|[.,]\d)")),
    ("social", DIGITS, re.compile(r"(?<![\w-])(?P<value>\d{3}-\d{2}-\d{4})(?![\w-])")),
    ("address", ".", re.compile(
        rf"(?<![\w.])(?P<value>(?:{OCTET}\.){{3}}{OCTET})(?!\.?\w)")),
)
# Titles that announce a name, by the gender they tell.
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "г-н"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "г-жа")}
NAMED = re.compile(r"\b(?P<title>" + "|".join(TITLES["m"] + TITLES["f"]) + r")\.? "
                   r"(?P<names>[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?)")
CAPITALIZED = re.compile(r"\b[^\W\d_a-zа-я][^\W\d_]+")
# Given names by gender and script, and syllables of which family names are made.
GIVEN = {
    "m_latin": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Simon",
    "f_latin": "Alma Bella Clara Diana Emma Flora Greta Helena Ida Julia Laura Marta Nora Vera",
    "m_cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел",
    "f_cyrillic": "Алла Вера Галина Дарья Елена Зоя Ирина Лидия Мария Нина Ольга София",
}
SYLLABLES = {"latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro ta te to",
             "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро та то"}
FAMILY_ENDINGS = {"m_latin": "rin", "f_latin": "rin", "m_cyrillic": "ров", "f_cyrillic": "рова"}

MENTIONS = "array<struct<kind string, value string>>"
REPLACED = "text string, n_replaced int, replaced map<string,int>"


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of each value in a text, by position.

    Spellings of one value have one normal form: numbers without separators, addresses in lower
    case, and each part of a name by itself, so that a later mention by family name agrees.
    """
    found, taken = [], []
    for kind, needed, pattern in PATTERNS:
        if not any(char in text for char in needed):
            continue
        for match in pattern.finditer(text):
            start, end = match.span("value")
            if all(end <= low or start >= high for low, high in taken):
                value = match["value"]
                if kind in ("card", "phone", "social"):
                    value = re.sub(r"\D", "", value)
                if kind == "iban":
                    value = value.replace(" ", "")
                # Numbers of other lengths than most cards have are cards only if they check.
                if kind == "card" and len(value) != 16 and check_digit(value[:-1]) != value[-1]:
                    continue
                taken.append((start, end))
                if kind == "phone" and value[0] == "0":  # not dialled after a calling code
                    start, value = text.index("0", start) + 1, value[1:]
                found.append((start, end, kind, value.lower() if kind == "email" else value))
    if any(title in text for titles in TITLES.values() for title in titles):
        names = {}
        for match in NAMED.finditer(text):
            gender = "m" if match["title"] in TITLES["m"] else "f"
            parts = list(re.finditer(r"\S+", match["names"]))
            for part in parts:
                start = match.start("names") + part.start()
                script = "cyrillic" if "Ѐ" <= part[0][0] <= "ӿ" else "latin"
                kind = "family" if part is parts[-1] else "given"
                kind, value = f"{kind}_{gender}_{script}", part[0].capitalize()
                names.setdefault(value, kind)
                taken.append((start, start + len(part[0])))
                found.append((start, start + len(part[0]), kind, value))
        # The same people without their titles.
        for match in CAPITALIZED.finditer(text) if names else ():
            kind, (start, end) = names.get(match[0].capitalize()), match.span()
            if kind and all(end <= low or start >= high for low, high in taken):
                found.append((start, end, kind, match[0].capitalize()))
    return sorted(found)


def draws(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers from 0 to 65535 that depend on all arguments."""
    for block in count():
        seed = f"{kind}\0{value}\0{attempt}\0{block}".encode()
        drawn = hashlib.blake2b(seed, key=key[:64]).digest()
        yield from (drawn[i] << 8 | drawn[i + 1] for i in range(0, 64, 2))


def like(text: str, numbers: Iterator[int]) -> str:
    """A text with digits for digits and letters for letters; hexadecimal stays hexadecimal."""
    letters = "abcdef" if re.fullmatch(r"[\da-fA-F]+", text) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(
        str(next(numbers) % 10) if char.isdigit() else char if not char.isalpha()
        else (letters.upper() if char.isupper() else letters)[next(numbers) % len(letters)]
        for char in text)


def check_digit(number: str) -> str:
    """The Luhn check digit that completes a card number."""
    doubled = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(number)))
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def account_check(account: str, country: str) -> str:
    """The two check digits of an international account number."""
    digits = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(digits) % 97:02d}"


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up value, in normal form, for a value of a kind. Later attempts give others."""
    numbers = draws(key, kind, value, attempt)
    if kind == "email":
        name, host = value.rsplit("@", 1)
        longer = str(next(numbers)) * attempt  # room for more, should short names run out
        return f"{like(name, numbers)}{longer}@{like(host.split('.')[0], numbers)}.example.com"
    if kind == "address":
        return ".".join(str(1 + next(numbers) % 223) for _ in range(4))
    if kind == "card":
        body = value[0] + like(value[1:-1], numbers)
        valid = check_digit(value[:-1]) == value[-1]
        return body + (check_digit(body) if valid else str(next(numbers) % 10))
    if kind == "iban":
        body = like(value[4:], numbers).upper()
        valid = account_check(value[4:], value[:2]) == value[2:4]
        return value[:2] + (account_check(body, value[:2]) if valid
                            else like(value[2:4], numbers)) + body
    if kind == "phone":
        return str(2 + next(numbers) % 8) + like(value[1:], numbers)
    if kind.startswith("given"):
        names = GIVEN[kind.removeprefix("given_")].split()
        return "-".join(names[next(numbers) % len(names)] for _ in range(1 + attempt // 4))
    if kind.startswith("family"):
        syllables = SYLLABLES[kind.rsplit("_", 1)[1]].split()
        made = "".join(syllables[next(numbers) % len(syllables)] for _ in range(3 + attempt // 4))
        return made.capitalize() + FAMILY_ENDINGS[kind.removeprefix("family_")]
    return like(value, numbers)


def in_format(mention: str, made: str) -> str:
    """A made-up value spelt as the mention is: its separators, or all in upper case."""
    if made.isalnum() and any(char.isdigit() for char in made):
        signs = iter(made)
        return re.sub(r"[^\W_]", lambda _: next(signs), mention)
    return made.upper() if mention.isupper() else made


def _surrogates(key: bytes, values: DataFrame) -> DataFrame:
    """For each (kind, value): the attempt whose surrogate no other value has or is."""

    def made(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    make = F.arrow_udf(made, "string").asNondeterministic()
    chosen = checkpointed(values.withColumn("attempt", F.lit(0)).withColumn(
        "made", make("kind", "value", "attempt")))
    real = values.select("kind", F.col("value").alias("made"), F.lit(True).alias("real"))
    while True:
        # Who came first keeps a surrogate; a later attempt must not push it out.
        first = chosen.groupBy("kind", "made").agg(F.min(F.struct("attempt", "value"))["value"]
                                                   .alias("owner"))
        judged = chosen.join(first, ["kind", "made"]).join(real, ["kind", "made"], "left")
        clashes = checkpointed(judged.where("real OR owner != value").select(
            "kind", "value", (F.col("attempt") + 1).alias("attempt")))
        if clashes.isEmpty():
            return chosen
        chosen = checkpointed(chosen.join(clashes, ["kind", "value"], "left_anti").unionByName(
            clashes.withColumn("made", make("kind", "value", "attempt"))))


def replace_private(docs: DataFrame, text_col: str = "text", into: str = "private",
                    key: bytes | None = None) -> DataFrame:
    """Add the struct ``into``: the text with surrogates, and how many of each kind it has.

    Found are email and network addresses, phone numbers (international, and national ones of
    North America, Britain, France, Germany and Spain), card and social security numbers,
    passwords, tokens and access keys, account numbers (IBAN), and names: those after a title, and
    wherever else the same text has them. Names that never follow a title stay. A null text
    stays null, with no replacements. Runs with the same ``key`` (at most 64 bytes count) agree;
    by default each run draws its own.
    """
    key = key or secrets.token_bytes(32)

    def listed(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "value": value}
                          for _, _, kind, value in mentions(text.as_py() or "")]
                         for text in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    def replaced(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rows = []
        for text, later in zip(texts, retries):
            text, parts, at, kinds = text.as_py(), [], 0, {}
            attempts = {(x["kind"], x["value"]): x["attempt"] for x in later.as_py() or ()}
            for start, end, kind, value in mentions(text or ""):
                made = surrogate(key, kind, value, attempts.get((kind, value), 0))
                parts += [text[at:start], in_format(text[start:end], made)]
                at = end
                name = kind.split("_")[0] if kind[-5:] == "latin" or "cyr" in kind else kind
                kinds[name] = kinds.get(name, 0) + 1
            rows.append({"text": "".join(parts) + text[at:] if parts else text,
                         "n_replaced": sum(kinds.values()), "replaced": list(kinds.items())})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_replaced", pa.int32()),
                                         ("replaced", pa.map_(pa.string(), pa.int32()))]))

    # Texts stand for themselves by their hash, as ids may be null or repeated.
    found = checkpointed(docs.select(
        F.xxhash64(text_col).alias("text_key"),
        F.explode(F.arrow_udf(listed, MENTIONS).asNondeterministic()(F.col(text_col)))
        .alias("mention")).select("text_key", "mention.*").distinct())
    # Almost all values keep their first surrogate; only the others are joined to the texts.
    later = _surrogates(key, found.select("kind", "value").distinct()).where("attempt > 0")
    retries = checkpointed(found.join(later, ["kind", "value"]).groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("retries")))
    # In a struct the input's columns can have any names.
    joined = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("text_key")).join(
        broadcast_if_small(retries, 10_000), "text_key", "left")
    return joined.select(
        *[F.col("row")[name].alias(name) for name in docs.columns if name != into],
        F.arrow_udf(replaced, REPLACED).asNondeterministic()(
            F.col("row")[text_col], F.col("retries")).alias(into))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return replace_private(docs).select("doc_id", "private.*")
