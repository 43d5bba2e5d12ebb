"""Personal data in texts: spans proposed by patterns, confirmed by checksums and context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.line_frequency import bind

# Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers in one piece or in groups of four. They end at their country's length,
    so that words and numbers behind them aren't taken in; other countries' may have any length."""
    def of_length(n: int, countries: str) -> str:
        groups, rest = divmod(n - 4, 4)
        last = rf"\x20[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries})[0-9]{{2}}(?:[A-Z0-9]{{{n - 4}}}|(?:\x20[A-Z0-9]{{4}}){{{groups}}}{last})"

    known = "|".join(ACCOUNT_LENGTHS.values())
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?:\x20[A-Z0-9]{{4}}){{2,7}}(?:\x20[0-9]{{1,3}})?)"
    choices = "|".join([of_length(n, countries) for n, countries in ACCOUNT_LENGTHS.items()] + [other])
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{choices})(?![A-Za-z0-9])"


# Possessive quantifiers and the look-behinds keep the search linear on long runs of
# letters or digits; they don't change which matches are found.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": account_pattern(),
    "short_card": r"[0-9](?:[\x20-]?[0-9])++",
}
KINDS = tuple(PATTERNS)
# How sure a confirmed match is without context, and the words nearby that make it surer.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "short_card": 0.4}
CONTEXT = {
    "email": "mail|contact",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|debit|payment",
    "phone": r"phone|\btel\b|call|mobile|fax",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "short_card": "card|visa|amex|diners|credit|debit",
}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
GROUP = 64  # matches whose positions are made together
ALWAYS_KEPT = ("email", "ip", "card", "phone")
BYTE_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of payment card numbers, for a text of digits."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The checksum of international bank account numbers: letters count as 10 to 35, the first four characters go last."""
    moved = F.concat(F.substring(account, 5, 1000), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    n = F.length(digits(match))
    if kind == "ip":
        return match.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(digits(match))).otherwise(False)
    if kind == "short_card":
        return F.when(n.between(13, 15), passes_luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(8, 15)
    if kind == "iban":
        return passes_mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def running(values: Column, start: Column, length) -> Column:
    """Where each of some values begins when they lie one after another from ``start`` on."""
    return F.aggregate(values, F.struct(start.alias("at"), F.array().cast("array<int>").alias("starts")),
                       lambda acc, x: F.struct((acc["at"] + length(x)).alias("at"), F.array_append(acc["starts"], acc["at"]).alias("starts")))["starts"]


def match_starts(lengths: Column) -> Column:
    """Positions of matches, given as (gap before it, match) in characters. Appending to an array copies
    it, so the positions are made in groups: of the groups first, then of the matches in each."""
    def of_groups(groups: Column) -> Column:
        def size(group: Column) -> Column:
            return F.aggregate(group, F.lit(0), lambda n, x: n + x["gap"] + x["match"])

        inner = F.zip_with(groups, running(groups, F.lit(0), size), lambda group, start: running(group, start, lambda x: x["gap"] + x["match"]))
        return F.zip_with(F.flatten(inner), F.flatten(groups), lambda start, x: start + x["gap"])

    def grouped(all_lengths: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_lengths), F.lit(1)), F.lit(GROUP))
        return bind(F.transform(firsts, lambda first: F.slice(all_lengths, first, F.lit(GROUP))), of_groups)

    return bind(lengths, grouped)


def spans_of_kind(text: Column, kind: str, threshold: float) -> Column:
    """The confirmed spans of one kind. Between the matches lie the pieces that
    splitting at the same pattern returns, so their lengths give the positions."""
    pattern = PATTERNS[kind]

    def located(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        lengths = F.arrays_zip(F.transform(gaps, lambda g: F.length(g)).alias("gap"),
                               F.transform(matches, lambda m: F.length(m)).alias("match"))
        starts = match_starts(F.slice(lengths, F.lit(1), F.size(matches)))
        return F.arrays_zip(starts.alias("start"), matches.alias("match"))

    def scored(found: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), found["start"] + 1 - CONTEXT_CHARS), F.least(found["start"], F.lit(CONTEXT_CHARS)))
        behind = F.substring(text, found["start"] + F.length(found["match"]) + 1, F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit("\n"), behind))
        score = F.lit(SCORES[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), found["start"].alias("start"),
                        (found["start"] + F.length(found["match"])).alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    def spans(matches: Column) -> Column:
        kept = F.transform(F.filter(bind(matches, located), lambda f: confirmed(kind, f["match"])), scored)
        return kept if kind in ALWAYS_KEPT else F.filter(kept, lambda s: s["score"] >= threshold)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(matches, lambda m: F.when(F.exists(m, lambda x: confirmed(kind, x)), spans(m).cast(SPAN_TYPE))
                .otherwise(F.array().cast(SPAN_TYPE)))


def personal_spans(text: Column, threshold: float = 0.5) -> Column:
    """All spans of personal data in a text, as an array of (kind, start, end, score)
    ordered by kind and start; positions are code points, ends exclusive.

    E-mail addresses, network addresses, card numbers of 16 to 19 digits and phone
    numbers always count once their checks hold. Bank accounts and shorter card numbers
    also need ``threshold``, which words nearby can lift them over. Null and empty texts have no spans.
    Spans of different kinds may overlap.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[spans_of_kind(whole, kind, threshold) for kind in KINDS])


def with_personal_spans(docs: DataFrame, text_col: str = "text", out: str = "personal_spans") -> DataFrame:
    """The documents with the column ``out`` (replaced if present) holding their spans."""
    return docs.withColumn(out, personal_spans(F.col(text_col)))


def merged(spans: Column) -> Column:
    """Overlapping spans united, in order: array of (start, end, kind of the first).

    With all starts and all ends sorted on their own, a united span ends at the k-th end
    exactly when the next start lies at or behind it.
    """
    def unite(s: Column) -> Column:
        starts = F.sort_array(F.transform(s, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"))))
        ends = F.sort_array(F.transform(s, lambda x: x["end"]))
        return bind(F.struct(starts.alias("s"), ends.alias("e")), lambda b: F.zip_with(
            F.filter(b["s"], lambda x, k: (k == 0) | (x["start"] >= F.get(b["e"], k - 1))),
            F.filter(b["e"], lambda x, k: (k == F.size(b["e"]) - 1) | (F.get(b["s"], k + 1)["start"] >= x)),
            lambda x, end: F.struct(x["start"].alias("start"), end.alias("end"), x["kind"].alias("kind"))))

    return bind(spans, unite)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets, such as ``<EMAIL>``. Null stays null."""
    def rebuild(m: Column) -> Column:
        pieces = F.transform(m, lambda s, k: F.concat(
            substring_between(text, F.coalesce(F.get(m, k - 1)["end"], F.lit(0)), s["start"]),
            F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        tail = substring_between(text, F.element_at(m, -1)["end"], F.length(text))
        return F.concat(F.array_join(pieces, ""), tail)

    return F.when(F.size(spans) > 0, bind(merged(spans), rebuild)).otherwise(text)


def substring_between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)
