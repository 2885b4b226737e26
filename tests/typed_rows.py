"""Typed transactions for tests."""

from tradelens.schema import TYPED_TRADE_SCHEMA


def typed_rows(spark, rows):
    """Typed transactions made up for the test from dicts; fields left out are NULL."""
    names = TYPED_TRADE_SCHEMA.fieldNames()
    schema = "line_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_TRADE_SCHEMA)
    return spark.createDataFrame([(i, *[row.get(n) for n in names]) for i, row in enumerate(rows, 1)], schema)
