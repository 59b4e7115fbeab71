"""Personal data: patterns propose spans, checksums confirm them, words near them adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import let

# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """As many characters as the country's numbers have, whatever follows, in groups of four or without spaces."""
    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length(*x) for x in IBAN_COUNTRIES.items())})(?![A-Za-z0-9])"


# The patterns never back up over what they have read (``++``), and a match starts only where a
# run of its characters starts, so the time to search a text is in proportion to its length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban_pattern(),
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

# A text without this has no match of the kind.
HINTS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}

# Score of a confirmed span before its context is read, and words that raise it.
BASE_SCORES = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server|login",
    "card": "card|visa|mastercard|amex|payment|credit|debit",
    "phone": "phone|tel|call|mobile|fax|whatsapp",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|tax",
}
CONTEXT_LENGTH = 40
CONTEXT_BONUS = 0.3
# Kinds without a checksum that need their context to count at all.
MIN_SCORE = 0.5

_FOUND = "array<struct<start:int,end:int,value:string,near:string>>"


def _contexts(matches: Column, before: bool) -> Column:
    """The characters before each match, or after it if the matches come last first.

    Each match has its ``value`` and the ``gap`` to the one met before. Matches with no letter
    between them are a list, whose members share what stands before or after all of it.
    """
    def joined(far: Column, near: Column) -> Column:
        return F.right(F.concat(far, near), F.lit(CONTEXT_LENGTH)) if before else F.left(F.concat(near, far), F.lit(CONTEXT_LENGTH))

    def step(a: Column, x: Column) -> Column:
        listed = (F.size(a["found"]) > 0) & (F.length(x["gap"]) <= CONTEXT_LENGTH) & ~x["gap"].rlike(r"\p{L}")
        own = F.when(listed, F.get(a["found"], F.size(a["found"]) - 1)).otherwise(joined(a["read"], x["gap"]))
        return F.struct(joined(joined(a["read"], x["gap"]), x["value"]).alias("read"), F.concat(a["found"], F.array(own)).alias("found"))

    start = F.struct(F.lit("").alias("read"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(matches, start, step, lambda a: a["found"])


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind with their places in code points and the characters near them."""
    pattern = F.lit(PATTERNS[kind])
    values = F.regexp_extract_all(text, pattern, F.lit(0))

    def pairs(v: Column, gaps: Column) -> Column:
        return F.zip_with(v, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def with_gaps(v: Column, gaps: Column) -> Column:
        def step(a: Column, x: Column) -> Column:
            start = a["at"] + F.length(x["gap"])
            end = start + F.length(x["value"])
            return F.struct(end.alias("at"), F.concat(a["found"], F.array(F.struct(
                start.alias("start"), end.alias("end"), x["value"].alias("value"), F.lit("").alias("near")))).alias("found"))

        forward = pairs(v, F.slice(gaps, F.lit(1), F.size(v)))
        backward = F.reverse(pairs(v, F.slice(gaps, F.lit(2), F.size(v))))
        near = F.zip_with(_contexts(forward, True), F.reverse(_contexts(backward, False)), lambda a, b: F.concat_ws("\n", a, b))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
        return F.zip_with(F.aggregate(forward, start, step, lambda a: a["found"]), near, lambda x, n: x.withField("near", n))

    def placed(v: Column) -> Column:
        return F.when(F.size(v) == 0, F.array().cast(_FOUND)).otherwise(
            let(F.split(text, pattern, -1), lambda gaps: with_gaps(v, gaps)))

    found = let(values, placed)
    if kind in HINTS:
        return F.when(F.contains(text, F.lit(HINTS[kind])), found).otherwise(F.array().cast(_FOUND))
    return found


def _iban_valid(value: Column) -> Column:
    """The mod-97 check: the number with its first four characters last leaves a remainder of 1."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def step(a: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (a * 10 + code - 48) % 97).otherwise((a * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _iban_valid(value)
    if kind == "national_id":
        return ~value.rlike(r"^(?:000|666|9..)-|-00-|-0000$")
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of a kind with their scores."""
    def scored(x: Column) -> Column:
        near = F.lower(x["near"]).rlike(rf"\b(?:{CONTEXT_WORDS[kind]})")
        score = F.lit(BASE_SCORES[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    spans = F.transform(F.filter(_matches(text, kind), lambda x: _valid(kind, x["value"])), scored)
    return spans if BASE_SCORES[kind] >= MIN_SCORE else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def spans_in(text: Column) -> Column:
    """All spans of personal data in a text, an array of ``kind, start, end, score`` by kind and start."""
    return F.concat(*[_spans(text, kind) for kind in PATTERNS])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each whole text.

    Kinds are email, ip, card (Luhn), phone, iban (mod-97) and national_id. Spans of one
    kind never overlap; spans of different kinds may. ``start`` and ``end`` count code
    points, end exclusive. The score rises when a word that names the kind stands in the
    40 characters before or after the span, or before or after the list it stands in; a
    national id counts only with such a word.

    Returns ``doc_id, text, spans`` with ``spans`` an array of ``kind, start, end, score``
    by kind and start; empty for a null or empty text. Repeated rows each get their own
    result. Other columns are ignored.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .select("doc_id", "text", spans_in(F.coalesce("text", F.lit(""))).alias("spans")))


def redacted(text: Column) -> Column:
    """The text with all personal data replaced by its kind in brackets.

    Overlapping spans become one. A null text stays null.
    """
    return let(spans_in(text), lambda spans: _masked(text, spans))


def _masked(text: Column, spans: Column) -> Column:
    area = "array<struct<start:int,end:int,kind:string>>"
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def join(a: Column, s: Column) -> Column:
        last = F.get(a, F.size(a) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return (F.when((F.size(a) > 0) & (s["start"] < last["end"]),
                       F.concat(F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(a, F.array(s))))

    def rebuilt(areas: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            begin = F.coalesce(F.get(areas, i - 1)["end"], F.lit(0))
            return F.concat(F.substr(text, begin + 1, s["start"] - begin), F.lit("["), F.upper(s["kind"]), F.lit("]"))

        return F.concat(F.array_join(F.transform(areas, piece), ""),
                        F.substr(text, F.get(areas, F.size(areas) - 1)["end"] + 1))

    return F.when(F.coalesce(F.size(spans), F.lit(0)) <= 0, text).otherwise(
        let(F.aggregate(ordered, F.array().cast(area), join), rebuilt))


def span_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined; only the given kinds, if any are."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
