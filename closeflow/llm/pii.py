"""Personal data in texts: patterns propose spans, checksums and nearby words confirm them.

Everything runs as Spark expressions. A pattern splits the text; the lengths of the matches
and of what lies between them give each match's place, in code points.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import unused

_LOCAL = "A-Za-z0-9._%+-"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_KNOWN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
#: Codes that are not listed are followed as far as an IBAN can run.
_UNKNOWN = rf"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
#: Patterns by kind, in the order in which equal starts are listed. Possessive repeats and the
#: rule that a match starts at the start of its run (or right behind the last match) change no
#: match; they keep long runs of digits or letters from costing the square of their length.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=((?:{_KNOWN}|{_UNKNOWN})(?![A-Za-z0-9])))[A-Z]",
    "number": r"(?<![A-Za-z0-9.+-])[0-9]{3}[\x20-]?[0-9]{2,3}[\x20-]?[0-9]{3,4}(?![A-Za-z0-9-])",
}
#: Kinds whose pattern looks ahead at the match, its first group, and only takes its first character.
#: So a look-alike that fails its check does not hide a match that starts inside it.
AHEAD = {"iban"}
#: A kind is only looked for in texts that hold this.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: Words near a span that make it likelier, and characters looked at before it.
CONTEXT = {
    "iban": "iban|account|konto|compte|cuenta|bank",
    "number": "ssn|social security|passport|tax id|steuer|ausweis|passeport|pasaporte|dni|phone|telefon|mobile",
}
NEAR = 40


class Rule(NamedTuple):
    """Score of a match that passes its check, what context adds, and the score that counts."""

    base: float
    context: float
    enough: float


#: The first four kinds stand on their check alone. An IBAN does with its checksum; a bare
#: number needs a telling word before it.
RULES = {"email": Rule(1, 0, 1), "ip": Rule(1, 0, 1), "card": Rule(1, 0, 1), "phone": Rule(1, 0, 1), "iban": Rule(0.8, 0.2, 0.6), "number": Rule(0.3, 0.5, 0.6)}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when((F.length(digits) - i) % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN passes its checksum: rearranged, letters as numbers, the rest by 97 is 1."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _passes(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.when(n.between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "iban":
        return mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, rank, end, kind) of the matches of one kind that count."""
    pattern, rank, rule = PATTERNS[kind], list(PATTERNS).index(kind), RULES[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(kind in AHEAD)))
    between = F.split(text, pattern, -1)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("size"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def place(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"))
        keep = x["match"].isNotNull() & F.coalesce(_passes(kind, x["match"]), F.lit(False))
        taken = begin + F.when(x["match"].isNotNull(), 1).otherwise(0) if kind in AHEAD else end
        return F.struct(taken.alias("at"), F.when(keep, F.array_append(done["found"], span)).otherwise(done["found"]).alias("found"))

    found = F.aggregate(lengths, start, place)["found"]
    if kind in CONTEXT:
        before = lambda s: F.substring(text, F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR)))
        score = lambda s: rule.base + F.when(F.lower(before(s)).rlike(CONTEXT[kind]), rule.context).otherwise(0.0)
        found = F.filter(found, lambda s: score(s) >= rule.enough)
    spans = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    likely = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
    return F.when(likely & text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))


def find_spans(docs: DataFrame, into: str = "_spans") -> DataFrame:
    """Add the spans of personal data in `text` to each document, sorted by start, then kind.

    A span is (start, rank, end, kind), in code points, end exclusive. Null and empty texts
    have none. Spans of different kinds may overlap. Documents keep all their columns.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn(into, F.array_sort(F.flatten(F.array(*[_spans(text, kind) for kind in PATTERNS]))))


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame) -> DataFrame:
    """Put the kind of each span, such as <email>, in its place. Of overlapping spans the first stays,
    and reaches to the end of those that overlap it. Null texts stay null, repeated rows are masked each,
    and all other columns are kept. An empty table gives no rows."""
    spans = unused(docs, "_spans")
    found = find_spans(docs, spans)
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))).alias("parts"))
        return F.when(s["start"] >= done["at"], new).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts")))

    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, put, finish)).otherwise(text)
    return found.withColumn("text", masked).drop(spans)
