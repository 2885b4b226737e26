"""Fragments for writing the reference SQL of the jobs (DuckDB dialect).

The reference SQL states independently what a job returns, over the tables
registered as views under their names; the tests run it in DuckDB and compare
it with the Spark job.  These helpers spell the shared text rules once.
"""

from __future__ import annotations


def ws(x: str) -> str:
    """Trim characters U+0000..U+0020 at both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int_of(x: str) -> str:
    """Optional sign plus ASCII digits within 32 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def dec_of(x: str) -> str:
    """Finite plain or scientific decimal, else NULL."""
    d = (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DOUBLE) END)"
    )
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def comma_dec_of(x: str) -> str:
    """As :func:`dec_of` after turning ``,`` into ``.``."""
    return dec_of(f"replace({x}, ',', '.')")


def null_if_empty(x: str) -> str:
    return f"(CASE WHEN length({x}) > 0 THEN {x} END)"


def strict_rows(table: str = "trade_lines", extra: str = "") -> str:
    """Rows of ``table`` with their strict ``;`` split ``f`` and its width."""
    return (
        f"SELECT line_id, value, {extra} string_split(value, ';') AS f, "
        f"len(string_split(value, ';')) AS width FROM {table}"
    )


def strict_typed(src: str = "s") -> str:
    """Typed strict columns from the split ``f`` of ``src``."""
    t = [ws(f"{src}.f[{i + 1}]") for i in range(10)]
    return (
        f"{null_if_empty(t[0])} AS country, {int_of(t[1])} AS year, "
        f"{null_if_empty(t[2])} AS commodity_code, {null_if_empty(t[3])} AS commodity, "
        f"{null_if_empty(t[4])} AS flow, {comma_dec_of(t[5])} AS price, {comma_dec_of(t[6])} AS weight, "
        f"{null_if_empty(t[7])} AS unit, {comma_dec_of(t[8])} AS amount, {null_if_empty(t[9])} AS category"
    )


def quoted_classified(table: str = "trade_lines", keep: str = "line_id") -> str:
    """Rows of ``table`` with the cleaning's ``status`` and ten trimmed quote-aware
    fields ``q`` (NULL with fewer than ten pieces)."""
    line = f"replace(replace({ws('value')}, chr(13), ' '), chr(10), ' ')"
    marked = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        f"lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, ';', chr(10)) ELSE x END), '')"
    )
    pieces = f"string_split({marked}, chr(10))"
    first = f"split_part({ws('value')}, ';', 1)"
    unquoted = "replace(" + first + ", chr(34), '')"
    is_header = f"lower({ws(unquoted)}) = 'country'"
    return f"""
    SELECT *, CASE WHEN value = '' THEN 'EMPTY'
                   WHEN {is_header} THEN 'SKIPPED_HEADER'
                   WHEN q IS NULL THEN 'PARSE_ERROR'
                   WHEN {int_of('q[2]')} IS NULL OR {int_of('q[2]')} NOT BETWEEN 1900 AND 2100 THEN 'BAD_YEAR'
                   ELSE 'EMITTED' END AS status
    FROM (
      SELECT {keep}, value,
             CASE WHEN len(p) >= 10 THEN list_transform(p[1:10], lambda x: {ws('x')}) END AS q
      FROM (SELECT {keep}, value, {pieces} AS p FROM {table})
    )"""


def cleaned_typed(src: str = "c") -> str:
    """Typed cleaned columns from the ten quote-aware fields ``q`` of ``src``."""
    def text(i: int) -> str:
        return f"(CASE WHEN length({src}.q[{i}]) > 0 THEN replace({src}.q[{i}], ';', ' ') END)"

    return (
        f"{text(1)} AS country, {int_of(f'{src}.q[2]')} AS year, {text(3)} AS commodity_code, "
        f"{text(4)} AS commodity, {text(5)} AS flow, {comma_dec_of(f'{src}.q[6]')} AS price, "
        f"{comma_dec_of(f'{src}.q[7]')} AS weight, {text(8)} AS unit, "
        f"{comma_dec_of(f'{src}.q[9]')} AS amount, {text(10)} AS category"
    )


def typed_transactions_sql(table: str = "trade_lines") -> str:
    """The typed cleaned transactions (emitted lines only)."""
    return (
        f"SELECT c.line_id, {cleaned_typed('c')} FROM ({quoted_classified(table)}) c "
        f"WHERE c.status = 'EMITTED'"
    )


def java_double(x: str) -> str:
    """Text of a double as Java prints it: plain from 1e-3 up to 1e7
    (``10.0``, ``0.125``), otherwise ``d.dddE<n>`` (``1.2345678E7``).

    DuckDB prints the same shortest digits, with other switch points between
    plain and exponent form, so its text is re-laid out outside that range.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    ip = f"split_part({mant}, '.', 1)"
    fp = f"split_part({mant}, '.', 2)"
    exp = (
        f"(CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) "
        f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
        f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END)"
    )
    digits = f"coalesce(nullif(rtrim(ltrim(replace({mant}, '.', ''), '0'), '0'), ''), '0')"
    sci = (
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
        f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST({exp} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) "
        f"THEN CAST({x} AS VARCHAR) ELSE {sci} END)"
    )


def cleaned_line(src: str = "t") -> str:
    """The cleaned line of typed cleaned columns of ``src`` (sentinels for NULL)."""
    def text(c: str) -> str:
        return f"coalesce({src}.{c}, 'Unknown')"

    def num(c: str) -> str:
        return f"coalesce({java_double(f'{src}.{c}')}, '-1')"

    parts = [
        text("country"), f"CAST({src}.year AS VARCHAR)", text("commodity_code"), text("commodity"),
        text("flow"), num("price"), num("weight"), text("unit"), num("amount"), text("category"),
    ]
    return "concat_ws(';', " + ", ".join(parts) + ")"


def cleaned_lines_sql(table: str = "trade_lines") -> str:
    """``line_id, src_file, line_no, cleaned`` of the emitted lines of ``table``."""
    classified = quoted_classified(table, keep="line_id, src_file, line_no")
    return (
        f"SELECT t.line_id, t.src_file, t.line_no, {cleaned_line('t')} AS cleaned FROM ("
        f"SELECT c.line_id, c.src_file, c.line_no, {cleaned_typed('c')} FROM ({classified}) c "
        f"WHERE c.status = 'EMITTED') t"
    )


def two_decimals(x: str) -> str:
    """Two decimals, rounded half up from the exact double: its fraction is taken in units of 2^-60."""
    whole = f"floor(abs({x}))"
    cents = f"(CAST((abs({x}) - {whole}) * {2**60} AS HUGEINT) * 100 + {2**59}) // {2**60}"
    size = f"(CAST({whole} AS DECIMAL(30, 2)) + CAST({cents} AS DECIMAL(5, 0)) * 0.01)"
    return f"CAST(CASE WHEN {x} < 0 THEN -{size} ELSE {size} END AS DECIMAL(38, 2))"
