"""Made-up landed lines covering the cleaning and question rules.

Each entry: line id, raw line, cleaning outcome, cleaned line (or None).
"""

EDGE_LINES = [
    (1, "Brazil;2016;0101;Horses;Export;10;2;Items;3;animals", "EMITTED",
     "Brazil;2016;0101;Horses;Export;10.0;2.0;Items;3.0;animals"),
    (2, "Country;Year;Code;Commodity;Flow;Price;Weight;Unit;Amount;Category", "SKIPPED_HEADER", None),
    (3, '"COUNTRY";x', "SKIPPED_HEADER", None),
    (4, "", "EMPTY", None),
    (5, "   ", "PARSE_ERROR", None),
    (6, "Brazil;2016;0101;Horses;Export;10;2;Items;3", "PARSE_ERROR", None),
    (7, "Brazil;2016;0101;Horses;Export;10;2;Items;7;animals;extra", "EMITTED",
     "Brazil;2016;0101;Horses;Export;10.0;2.0;Items;7.0;animals"),
    (8, 'Brazil;2016;0101;"Horses; live";Export;10;2;Items;3;animals', "EMITTED",
     "Brazil;2016;0101;Horses  live;Export;10.0;2.0;Items;3.0;animals"),
    (9, 'Brazil;2016;0101;a ""b"" c;Export;10;2;Items;3;animals', "EMITTED",
     "Brazil;2016;0101;a b c;Export;10.0;2.0;Items;3.0;animals"),
    (10, 'Brazil;2016;0101;Pipes 5";Export;10;2;Items;3;animals', "PARSE_ERROR", None),
    (11, ";2016;;;;;;;;", "EMITTED", "Unknown;2016;Unknown;Unknown;Unknown;-1;-1;Unknown;-1;Unknown"),
    (12, "Brazil;1899;0101;Horses;Export;10;2;Items;3;animals", "BAD_YEAR", None),
    (13, "Brazil;2016.0;0101;Horses;Export;10;2;Items;3;animals", "BAD_YEAR", None),
    (14, " BRASIL\t;+2016;0101;Horses;EXPORT;12,5;1.234,5;Items;-1;animals", "EMITTED",
     "BRASIL;2016;0101;Horses;EXPORT;12.5;-1;Items;-1.0;animals"),
    (15, "Peru;1900;0101;Horses;Import;NaN;Infinity;Items;12345678;animals", "EMITTED",
     "Peru;1900;0101;Horses;Import;-1;-1;Items;1.2345678E7;animals"),
    (16, '"Brazil";2100;0101;"a;";Export;"5;";2;Items;3;animals', "EMITTED",
     "Brazil;2100;0101;a ;Export;-1;2.0;Items;3.0;animals"),
    (17, "Brazil;2015;0101;Horses;Re-Export;4;2;Items;;animals", "EMITTED",
     "Brazil;2015;0101;Horses;Re-Export;4.0;2.0;Items;-1;animals"),
    (18, "﻿Country;Year;Code;Commodity;Flow;Price;Weight;Unit;Amount;Category", "BAD_YEAR", None),
    (19, "Chile;2001;0101;Horses;Export;1e999;0x1p3;Items;1d;animals\r", "EMITTED",
     "Chile;2001;0101;Horses;Export;-1;-1;Items;-1;animals"),
]


def lines_df(spark, rows=EDGE_LINES, src_file="landing/trade/2026-01-01/f.csv"):
    data = [(i, src_file, i, v) for i, v, _, _ in rows]
    return spark.createDataFrame(data, "line_id bigint, src_file string, line_no bigint, value string")
