"""Personal data in texts: patterns propose spans, checksums and context decide.

A regular expression proposes each span.  What a check can prove is checked: the
Luhn digit of payment cards, the mod-97 remainder of IBANs, the ranges of IP
addresses.  A span's score starts from how sure its pattern and check are, and
words just before it (``card``, ``call``, ``iban`` ...) raise it.  Kinds that have
no fixed shape, such as bare national phone numbers, count only with such a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.words import add_columns
from tradelens.session import table_path

SPAN = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
_ARROW_SPANS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()),
]))

#: Kinds in the order in which spans are listed.  The last three need a check
#: that the patterns of the first four lack, or a context word.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "local_phone")

#: Score of a span without a context word, the least score that counts, and the
#: context words, which are looked for in the 40 characters before the span.
RULES = {
    "email": (0.9, 0.5, "mail contact write"),
    "ip": (0.6, 0.5, "ip address host server login"),
    "card": (0.9, 0.5, "card visa credit payment karte carte tarjeta"),
    "phone": (0.7, 0.5, "phone call tel mobile fax telefon"),
    "iban": (0.95, 0.5, "iban account bank konto compte cuenta"),
    "short_card": (0.3, 0.5, "card visa amex credit payment karte carte tarjeta"),
    "local_phone": (0.2, 0.4, "phone call tel mobile fax telefon"),
}
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the first digit of a run fails at its other digits too,
# so the look-behind changes no result but keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Countries by the number of characters in their IBANs.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTH = {country: n for n, countries in _IBAN_COUNTRIES.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])")
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words.split()) + ")", re.I) for kind, (_, _, words) in RULES.items()}
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an IBAN leaves remainder 1 modulo 97 once its first four characters are moved last."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs.  The pattern also takes capitals and numbers that follow one, so its match may end too late."""
    m = _IBAN.search(text)
    while m:
        known, size, done = _IBAN_LENGTH.get(m[0][:2]), len(m[0].replace(" ", "")), m.start() + 1
        for end in range(m.end(), m.start(), -1):
            if text[end - 1] == " ":
                continue
            if (end == m.end() or text[end] == " ") and known in (None, size) and iban_valid(text[m.start() : end]):
                yield m.start(), end
                done = end
                break
            size -= 1
        m = _IBAN.search(text, done)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` outwards so that long runs of text stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", done)


def propose(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a kind's pattern and pass its check, without context."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    short = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 13 or m.end() - m.start() > 37:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            if len(digits) >= 16:
                yield "card", *m.span()
            else:
                short.append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for span in short:
        yield "short_card", *span
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[dict]:
    """Every span of personal data in a text, by kind and then start, with its score."""
    spans = []
    for kind, start, end in propose(text or ""):
        score, least, _ = RULES[kind]
        if _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + CONTEXT_BONUS)
        if score >= least:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: the spans found in each whole text.

    Offsets count characters (code points), the end exclusive.  NULL and empty
    texts have an empty list.  Rows stay as they are, repeated ones included;
    an earlier column ``personal_data`` is replaced.
    """
    place = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(find_spans, batch.column(place).to_pylist()), _ARROW_SPANS)]

    fields = T.StructType([T.StructField("personal_data", T.ArrayType(SPAN))])
    return add_columns(docs, text, fields, compute)


def mask_text(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; the columns stay the same."""
    place, columns = docs.columns.index(text), docs.columns

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array((mask_text(t, find_spans(t)) for t in batch.column(place).to_pylist()), pa.string())]

    fields = T.StructType([T.StructField(text, T.StringType())])
    return add_columns(docs, text, fields, compute).select(*columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_personal_data(docs)
    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS[:4]))
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
    )
