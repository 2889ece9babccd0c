"""Personal data in texts: where it lies, and texts without it.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the
``://`` of addresses and words that announce an account.  From each anchor a
small parser expands to the whole item and validates it, so the time spent
outside the pass depends on the anchors and not on the text's length.
"""

import functools
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Kinds of items, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
SPANS = "array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")
IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[\s:#]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
CUES = {"IBAN": "iban", "iban": "iban", "account": "account", "Account": "account", "ACCOUNT": "account"}


@functools.cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for key, kind in {"@": "email", "+": "phone", "://": "login", **dict.fromkeys("0123456789", "digit"), **CUES}.items():
        found.add_word(key, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, by start and then kind.

    Items of one kind never overlap: an expansion that used up a piece of text
    bars it for later anchors of its kind, also where validation failed.
    """
    found, free = [], dict.fromkeys(("email", "ip", "card", "phone"), 0)
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                match = FOUR_PARTS.match(text, last)
                free["ip"] = (match or DIGITS.match(text, last)).end()
                if match and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                    found.append(("ip", last, match.end()))
            if last >= free["card"]:
                match = GROUPED_DIGITS.match(text, last)
                free["card"] = match.end() if match else last + 1
                if match and match.end() - last < 40:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", last, match.end()))
        elif anchor == "email":
            if match := DOMAIN.match(text, last + 1):
                start = last
                while start > free["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < last:
                    free["email"] = match.end()
                    found.append(("email", start, match.end()))
        elif anchor == "phone":
            if last >= free["phone"] and (match := PHONE.match(text, last)):
                free["phone"] = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found.append(("phone", last, match.end()))
        else:
            pattern = {"login": LOGIN, "iban": IBAN, "account": ACCOUNT}[anchor]
            match = pattern.match(text, last + 1)
            if match and (anchor != "iban" or _valid_iban(match[1])):
                found.append((anchor, *match.span(1)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def spans_batch(texts: pa.Array) -> pa.Array:
    rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, _SPANS)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a whole text: kind, start and end in code points.

    Kinds: email, ip, card (passes the Luhn check), phone, login (user and
    password in an address), iban (passes its check) and account (a number
    after that word).  A null text has none.
    """

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        from domlake.llm.personal_data import spans_batch

        return spans_batch(texts)

    return find(text)


def mask(text: str, found: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that overlap become one."""
    out, at = [], 0
    for kind, start, end in found:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(text: Column) -> Column:
    """A text with its personal data replaced by the names of their kinds; null stays null."""

    @arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        from domlake.llm.personal_data import mask, spans

        return pa.array([t and mask(t, spans(t)) for t in texts.to_pylist()], pa.string())

    return clean(text)


def digest(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of some kinds as text: ``kind:start:end``, joined by commas."""
    chosen = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
