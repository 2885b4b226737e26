"""Forest-fire jobs over raw observation lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import fire as fo
from tradelens.plans import sql_text as sql
from tradelens.sources.tables import fire_lines


def fire_parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations of the 13-field comma layout."""
    return fo.parse_fire(fire_lines(spark, data_dir))


def fire_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation lines and those without exactly thirteen fields."""
    return fo.fire_width_audit(fire_lines(spark, data_dir))


def fire_avg_temp_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per month."""
    return fo.avg_temp_by_month(fire_parse_typed(spark, data_dir))


def fire_area_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires with burnt area and total burnt area per month."""
    return fo.area_by_month(fire_parse_typed(spark, data_dir))


def fire_area_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of burnt area on weather."""
    return fo.area_regression(fire_parse_typed(spark, data_dir))


# Reference SQL (DuckDB) of the forest-fire jobs, over the view ``fire_lines``.

_PLAIN = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"


def _plain(x: str) -> str:
    d = f"(CASE WHEN regexp_full_match({x}, '{_PLAIN}') THEN TRY_CAST({x} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def _fire_typed_sql() -> str:
    f = [sql.ws(f"s.f[{i + 1}]") for i in range(13)]
    ints = {0: "x", 1: "y", 9: "rh"}
    texts = {2: "month", 3: "day"}
    names = ["x", "y", "month", "day", "ffmc", "dmc", "dc", "isi", "temp", "rh", "wind", "rain", "area"]
    cols = []
    for i, name in enumerate(names):
        if i in ints:
            cols.append(f"{sql.int_of(f[i])} AS {name}")
        elif i in texts:
            cols.append(f"lower({sql.null_if_empty(f[i])}) AS {name}")
        else:
            cols.append(f"{_plain(f[i])} AS {name}")
    return (
        f"SELECT s.line_id, {', '.join(cols)} FROM "
        f"(SELECT line_id, string_split({sql.ws('value')}, ',') AS f FROM fire_lines) s "
        f"WHERE len(s.f) = 13 AND lower({f[0]}) <> 'x'"
    )


FIRE_PARSE_TYPED_SQL = _fire_typed_sql()

FIRE_WIDTH_AUDIT_SQL = (
    "SELECT count(*) AS lines, "
    f"count_if(len(string_split({sql.ws('value')}, ',')) <> 13) AS bad FROM fire_lines"
)

_MONTHS = "('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')"

FIRE_AVG_TEMP_BY_MONTH_SQL = (
    f"SELECT month, avg(temp) AS avg_temp, count(temp) AS n FROM ({FIRE_PARSE_TYPED_SQL}) t "
    f"WHERE temp IS NOT NULL AND month IN {_MONTHS} GROUP BY month"
)

FIRE_AREA_BY_MONTH_SQL = (
    "SELECT month, count(area) AS n, count_if(area > 0) AS fires, sum(area) AS burnt_area, "
    f"max(area) AS max_area FROM ({FIRE_PARSE_TYPED_SQL}) t "
    f"WHERE area IS NOT NULL AND month IN {_MONTHS} GROUP BY month"
)
