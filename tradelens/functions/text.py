"""Column expressions for dirty delimited text.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
WS_CHARS = "".join(chr(i) for i in range(0x21))

# An optional sign followed by ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+$"

# A plain or scientific decimal: optional sign, digits with an optional point
# (or a point then digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

POS_INF = float("inf")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c: Column | str) -> Column:
    """Trim characters U+0000..U+0020 at both ends (plain ``trim`` keeps tabs).

    Most values need no trimming; a test of the first and last character
    (both below ``!`` in byte order exactly when they are U+0000..U+0020)
    skips the general trim, which costs allocations per call.
    """
    c = col_of(c)
    edge = (F.left(c, F.lit(1)) < F.lit("!")) | (F.right(c, F.lit(1)) < F.lit("!"))
    return F.when(edge, F.btrim(c, F.lit(WS_CHARS))).otherwise(c)


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.length(c) > 0, c)


def int_text(c: Column | str) -> Column:
    """Integer value of text that is an optional sign plus ASCII digits and fits
    in 32 bits; NULL otherwise (``2016.0``, ``n/a``, full-width digits)."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < F.lit(POS_INF))


def decimal_text(c: Column | str) -> Column:
    """Double value of a finite plain or scientific decimal; NULL for anything
    else, including ``NaN``, infinities, hex and overflowing exponents."""
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(POS_INF)), d)


def comma_decimal(c: Column | str) -> Column:
    """As :func:`decimal_text`, after turning every ``,`` into ``.``."""
    return decimal_text(F.replace(col_of(c), F.lit(","), F.lit(".")))


def java_double_text(c: Column | str) -> Column:
    """Number text as Java prints a double: ``10.0``, ``0.125``, ``1.2345678E7``."""
    return col_of(c).cast("double").cast("string")


def two_decimals(c: Column | str) -> Column:
    """Two decimals, rounded half up from the exact value of the double; NULL stays NULL.

    The part after the point is exact in units of 2^-60, down to 2^-8; anything
    smaller rounds to 0.00.  The two halves of that number are rounded in turn, so
    that it stays within 64 bits.
    """
    x = F.abs(col_of(c))
    whole = F.floor(x)
    units = ((x - whole) * float(2**60)).cast("long")
    low = F.shiftright(units.bitwiseAND(2**20 - 1) * 100, 20)
    cents = F.when(x < 2**-8, 0).otherwise(F.shiftright(F.shiftright(units, 20) * 100 + low + 2**39, 40))
    ones = F.when(cents == 100, whole + 1).otherwise(whole)
    shown = F.concat(
        F.when(col_of(c) < 0, "-").otherwise(""), ones.cast("string"), F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    # From 2^53 on a double has no decimals.
    return F.when(x < 2**53, shown).when(x.isNotNull(), F.format_string("%.2f", col_of(c)))


def split_plain(c: Column | str, sep: str = ";") -> Column:
    """Split on every separator; quotes are ordinary characters, empty fields kept."""
    return F.split(col_of(c), _regex_literal(sep), -1)


def split_quoted(c: Column | str, mark: str = "\n") -> Column:
    """Split on ``;`` outside double quotes, where every ``"`` toggles quoting
    and is removed.

    Lines without a quote take the plain split.  The others are cut at every
    ``"``: the pieces at even positions lie outside quotes, so their ``;``
    become ``mark``; the pieces are joined again (dropping the quotes) and
    split on ``mark``.  Linear in the line length; an unclosed quote keeps the
    rest of the line in one piece.  ``mark`` must not occur in the text (the
    cleaning turns line breaks into blanks before splitting).
    """
    c = col_of(c)
    halves = F.split(c, '"', -1)
    marked = F.transform(
        halves, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(";"), F.lit(mark))).otherwise(piece)
    )
    return F.when(F.instr(c, '"') == 0, F.split(c, ";", -1)).otherwise(
        F.split(F.array_join(marked, ""), _regex_literal(mark), -1)
    )


def field(arr: Column, i: int) -> Column:
    """0-based array element, NULL when absent (safe under ANSI mode)."""
    return F.get(arr, F.lit(i))


def n_fields(c: Column | str, sep: str = ";") -> Column:
    """Number of separators plus one; 0 for the empty string."""
    c = col_of(c)
    count = F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))
    return F.when(F.length(c) == 0, F.lit(0)).otherwise(count + 1).cast("int")


def nfc(c: Column | str) -> Column:
    """Unicode NFC form, computed in the JVM by ICU's normaliser (bundled
    with Spark for collations) through ``reflect``; no Python runs.  NULL
    stays NULL."""
    c = col_of(c)
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)
    )
    return F.when(c.isNotNull(), composed)


def file_name(c: Column | str) -> Column:
    """Path after its last ``/``."""
    return F.substring_index(col_of(c), "/", -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
