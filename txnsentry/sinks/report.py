"""Fixed-width text reports.

A report is a title line followed by one line per result row, ordered by the
report's key.  Every cell is its text padded with spaces to at least ``width``
characters, then one more space; longer cells are never cut.  Amounts keep two
decimals and no separators because decimals are rendered by a plain cast.

Line numbers are dense and global without a single-task window: rows are
range-partitioned and sorted, each partition's size is counted (one row per
partition) and turned into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.session import ensure_checkpoint_dir

AMOUNT_TITLES = ["Name", "Account Number", "Transaction Number", "Merchant", "Transaction Amount"]
LOCATION_TITLES = ["Name", "Account Number", "Transaction Number",
                   "Expected Transaction Location", "Actual Transaction Location"]

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def fixed_width(cells: list[Column], width: int = 30) -> Column:
    """One report line from text cells (null prints as an empty cell)."""
    fmt = f"%-{width}s " * len(cells)
    return F.format_string(fmt, *[F.coalesce(c.cast("string"), F.lit("")) for c in cells])


def number_rows(df: DataFrame, order: list[str], start: int = 1) -> DataFrame:
    """Add a dense ``line_no`` (from ``start``) without a global window, following ``order`` or else the rows' own order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order) if order else df).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    pos = F.col("_rid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("line_no", (F.col("_before") + pos + F.lit(start)).cast("int"))
            .drop("_rid", "_part", "_before"))


def report_lines(rows: DataFrame, cells: list[Column], titles: list[str], order: list[str],
                 width: int = 30) -> DataFrame:
    """``line_no``, ``line``: the title line, then one line per row in ``order``."""
    spark = rows.sparkSession
    body = number_rows(rows.select(*order, fixed_width(cells, width).alias("line")), order, start=2) \
        .select("line_no", "line")
    title = spark.range(1).select(F.lit(1).alias("line_no"),
                                  fixed_width([F.lit(t) for t in titles], width).alias("line"))
    return title.unionByName(body)


def amount_report_lines(alerts: DataFrame, width: int = 30) -> DataFrame:
    cells = [F.col(c) for c in ["Name", "AccountNumber", "TransactionNumber", "Merchant", "TransactionAmount"]]
    return report_lines(alerts, cells, AMOUNT_TITLES, ["AccountNumber", "TransactionNumber"], width)


def location_report_lines(alerts: DataFrame, width: int = 30) -> DataFrame:
    cells = [F.col(c) for c in ["Name", "AccountNumber", "TransactionNumber", "ExpectedState", "ActualState"]]
    return report_lines(alerts, cells, LOCATION_TITLES, ["AccountNumber", "TransactionNumber"], width)


def sql_report_lines(rows: DataFrame, width: int = 30) -> DataFrame:
    """Report of any result, in its own order: titles are its column names, which may repeat."""
    names = [f"_c{i}" for i in range(len(rows.columns))]
    return report_lines(rows.toDF(*names), [F.col(n) for n in names], rows.columns, [], width)


def write_report(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write report lines as text in line order, replacing any earlier report.

    The output is a folder of ordered parts; ``single_file`` (for small
    reports) writes one part.
    """
    ordered = lines.orderBy("line_no").select("line")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").text(path)
