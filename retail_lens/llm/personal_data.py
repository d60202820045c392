"""Find personal data in documents with Spark's own functions only.

Patterns propose spans, checksums and ranges confirm them, and words shortly before a span raise its
score.  The patterns never give back what a run has matched (possessive quantifiers) and only start
where a run starts, so their time is proportional to the text even for endless runs of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words are looked for.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how spans look, what confirms them and which words go with them."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _valid_iban(value: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, is 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        return F.when(char < "A", (rest * 10 + F.ascii(char) - 48) % 97).otherwise((rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(step(rest, char))) == 1


#: Characters of an IBAN by the country codes that use this length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

#: Two letters, two digits and as many further characters as the country has, each after a space or not.
_IBAN = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{size - 4}}}"
                 for size, codes in IBAN_LENGTHS.items())

_RANGE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

#: A card number as it is usually written: in four groups of four digits or in one piece.
_CARD = r"(?:[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}|[0-9]{13,19}+)(?![0-9])"

#: What stands before the value of a key, token or password.
_NAMED = r"(?i:token|secret|passw(?:or)?d|key)[\x22\x27]?\x20{0,2}[=:]\x20{0,2}[\x22\x27]?"

#: In the order in which spans with one start are listed.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda v: v.rlike(rf"^{_RANGE}(?:\.{_RANGE}){{3}}$"), 0.6, r"\bip\b|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "", _valid_card, 0.7, "card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "",
         _valid_iban, 0.8, "iban|account|bank|transfer|konto"),
    # Numbers side by side look like one long number to the kind above, so each is tried alone.
    Kind("adjoining_card", rf"(?<![0-9])(?:(?<=[0-9][\x20-]){_CARD}|{_CARD}(?=[\x20-][0-9]))", "",
         _valid_card, 0.6, "card|visa|master|credit|pay"),
    Kind("secret", rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{{16}})(?<={_NAMED})[A-Za-z0-9_+/-]++", "",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"), 0.8, "token|secret|password|api"),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column, block: int = 64) -> Column:
    """Sum of the array's elements up to and including each one, in blocks to stay fast for long arrays."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def within(own: Column, before: Column) -> Column:
        return F.transform(own, lambda x, i: before[(i / block).cast("int")] + total(
            F.slice(own, (i / block).cast("int") * block + 1, i % block + 1)))

    blocks = F.sequence(F.lit(0), (F.size(numbers) / block).cast("int"))
    sums = F.transform(blocks, lambda b: total(F.slice(numbers, b * block + 1, F.lit(block))))
    before = _with(sums, lambda s: F.transform(s, lambda x, i: total(F.slice(s, F.lit(1), i))))
    return _with(before, lambda b: within(numbers, b))


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """All confirmed spans of one kind: the text between matches gives their places."""
    def place(found: Column) -> Column:
        matches, gaps = found["matches"], found["gaps"]
        lengths = F.transform(matches, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("bigint"))
        ends = _with(lengths, lambda own: running_totals(own))
        return _with(ends, lambda end: F.transform(matches, lambda m, i: F.struct(
            (end[i] - F.length(m)).alias("start"), F.lit(number).alias("number"), end[i].alias("end"),
            F.lit(kind.name).alias("kind"), m.alias("value"),
            F.when(F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).rlike(kind.context), (1 + kind.score) / 2)
            .otherwise(kind.score).alias("score"))))

    pattern = F.lit(kind.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    confirmed = _with(matches, lambda m: F.when(F.exists(m, kind.valid), F.filter(
        _with(F.struct(m.alias("matches"), F.split(text, kind.pattern, -1).alias("gaps")), place),
        lambda span: kind.valid(span["value"]))))
    return F.coalesce(F.when(F.contains(text, F.lit(kind.needs)), confirmed), F.array())


def personal_data(docs: DataFrame, keep: list[str], *, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """The ``keep`` columns of every document with ``spans``, its personal data.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``, ``value`` and ``score``
    (0 to 1); ``number`` is the kind's place in ``kinds``.  Spans come by start, then kind.  Those of
    one kind never overlap; those of different kinds may.  NULL and empty texts have none.  Rows are
    never moved or merged; a kept column named ``spans`` gives way.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spans = F.array_sort(F.concat(*[_spans(whole, i, k) for i, k in enumerate(kinds)]))
    return docs.select(*[F.col(f"`{c}`") for c in keep if c != "spans"], spans.alias("spans"))
