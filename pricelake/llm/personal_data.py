"""Personal data in texts: found by patterns, confirmed by checksums and context.

Everything is built-in DataFrame functions.  A pattern proposes matches; a rule per
kind confirms them: Luhn's checksum for payment cards, the remainder of 97 for bank
accounts, number ranges for addresses and the count of digits for phones.  Words
shortly before a match ("card", "tel", ...) raise its score, and decide on kinds whose
checksum alone isn't proof enough.

Spark gives the matches of a pattern but not their places.  Splitting a text by the
same pattern gives what lies between them, so lengths add up to places, and the end
of each part in between is the context.

The patterns read a text once: possessive quantifiers and look-behinds keep the
engine from trying a long run of letters or digits again from each of its characters.
They find the same matches as the plain forms beside them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
GROUP = 128  # matches whose places are found together


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes Luhn's checksum."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether a bank account number (country, check digits, number) leaves 1 by 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _card(match: Column, context: Column) -> Column:
    return F.length(_digits(match)).between(16, 19) & luhn(_digits(match))


def _short_card(match: Column, context: Column) -> Column:
    return F.length(_digits(match)).between(13, 15) & context & luhn(_digits(match))


def _address(match: Column, context: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _phone(match: Column, context: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _account(match: Column, context: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & mod_97(account)


class Kind(NamedTuple):
    """A sort of personal data; ``hint`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: str
    words: str
    score: float
    confirm: Callable[[Column, Column], Column] | None = None


_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){%s}+(?![ -]?[0-9])"
KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "mail|contact|write|reach", 0.9),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\bip\b|address|host|server", 0.6, _address),
    # [0-9]([ -]?[0-9])+ of 16 to 19 digits
    Kind("card", _CARD % "15,18", "", "card|visa|credit|debit|payment|karte|carte|tarjeta", 0.8, _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", r"phone|\btel|call|mobile|fax", 0.7, _phone),
    Kind("short_card", _CARD % "12,14", "", "card|visa|credit|debit|amex|karte|carte|tarjeta", 0.5, _short_card),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         "", r"iban|account|bank|konto|compte|cuenta", 0.9, _account),
)


def _proposals(text: Column, kind: Kind) -> Column:
    """What comes before each match, and the match; a last row has the text's end and null."""
    return F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
    )


def _possible(text: Column, kind: Kind) -> Column:
    return (text.contains(kind.hint) if kind.hint else F.lit(True)) & text.rlike(kind.pattern)


def _context(before: Column, kind: Kind) -> Column:
    return F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.words)


def _confirmed(row: Column, kind: Kind) -> Column:
    return kind.confirm(row["match"], _context(row["before"], kind)) if kind.confirm else F.lit(True)


def _score(row: Column, kind: Kind) -> Column:
    """How sure a confirmed match is, from 0 to 1."""
    return F.lit(kind.score) + F.when(_context(row["before"], kind), 0.1).otherwise(0.0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: Kind) -> Column:
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def size(row: Column) -> Column:
        return F.length(row["before"]) + F.length(row["match"])

    def add(state: Column, row: Column) -> Column:
        start, end = state["at"] + F.length(row["before"]), state["at"] + size(row)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), _score(row, kind).alias("score"))
        found = F.when(_confirmed(row, kind), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def in_group(group: Column, at: Column) -> Column:
        return F.aggregate(group, F.struct(at.alias("at"), none.alias("found")), add, lambda state: state["found"])

    def begins(groups: Column) -> Column:
        """Where each group begins; the last number is the end of all."""
        sizes = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda n, row: n + size(row)))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda ends, n: F.array_append(ends, F.element_at(ends, -1) + n))

    # Appending copies a list, so long lists of matches are placed in groups.
    matches = F.filter(_proposals(text, kind), lambda row: row["match"].isNotNull())
    groups = _bound(matches, lambda rows: F.transform(
        F.sequence(F.lit(1), F.size(rows), F.lit(GROUP)), lambda first: F.slice(rows, first, GROUP)))
    found = _bound(groups, lambda groups: F.flatten(F.zip_with(
        groups, F.slice(begins(groups), F.lit(1), F.size(groups)), in_group)))
    return F.when(_possible(text, kind), found).otherwise(none)


def find(text: Column) -> Column:
    """All confirmed spans of ``text`` by kind, then place.

    An array of structs: ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``score``.  Matches of one kind don't overlap; those of different kinds may.  A null
    or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def _redacted(text: Column, kind: Kind, least_score: float) -> Column:
    def written(row: Column) -> Column:
        sure = _confirmed(row, kind) & (_score(row, kind) >= least_score)
        tag = F.when(sure, F.lit(f"[{kind.name.upper()}]")).otherwise(row["match"])
        return F.concat(row["before"], F.when(row["match"].isNull(), "").otherwise(tag))

    replaced = F.array_join(F.transform(_proposals(text, kind), written), "")
    return F.when(_possible(text, kind), replaced).otherwise(text)


def redact(docs: DataFrame, text_column: str = "text", least_score: float = 0.0) -> DataFrame:
    """``docs`` with confirmed personal data in the text replaced by its kind, as in ``[EMAIL]``.

    Matches below ``least_score`` stay.  Kinds are replaced one after the other, accounts and
    cards first, since a phone number's pattern can match a part of them.  A null text stays null.
    """
    by_name = {kind.name: kind for kind in KINDS}
    for name in ("email", "iban", "card", "short_card", "phone", "ip"):
        docs = docs.withColumn(text_column, _redacted(F.col(text_column), by_name[name], least_score))
    return docs
