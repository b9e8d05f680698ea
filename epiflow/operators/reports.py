"""Dashboard datasets: the header totals, the map, the trend chart, the imported
pie and the supply table.

Each reads the case or supply records once.  The day defaults to the latest
crawl day, picked after the records are reduced to a few rows for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.operators.cases import (ARRIVAL_ORDER, IMPORTED_MARKER, TREND_MEASURES, as_history, imported_cases, latest_by,
                                     national_totals, national_trend, province_rows)

# Display labels of the trend chart: new confirmed, total confirmed, suspected,
# total cured, total dead.
TREND_LABELS = {"new_confirmed": "新增确诊", "total_confirmed": "累计确诊", "suspected": "疑似病例",
                "total_cured": "累计治愈", "total_dead": "累计死亡"}
# Display labels of the supply table: purchased, allocated, donated, consumed,
# demanded, stock.
SUPPLY_LABELS = {"purchased": "采购", "allocated": "下拨", "donated": "捐赠", "consumed": "消耗",
                 "demanded": "需求", "stock": "库存"}


def share_of_total(df: DataFrame, value_col: str, by: tuple[str, ...] = (), digits: int = 2,
                   name: str = "percent") -> DataFrame:
    """Each row's percentage of the total of ``value_col`` within its ``by`` group.

    Computed in exact decimal arithmetic and rounded half up; null when the
    total is 0.  With no ``by`` the window spans the whole input, so use it on
    small, already reduced inputs (a top-k).
    """
    total = F.sum(value_col).over(Window.partitionBy(*by))
    # Whole numbers up to the last step, so that only one division rounds.
    unit = 10**digits
    doubled = F.abs(F.col(value_col)).cast("decimal(28,0)") * F.lit(200 * unit).cast("decimal(9,0)")
    wide = F.abs(total).cast("decimal(28,0)")
    steps = F.floor((doubled + wide - F.pmod(doubled + wide, wide * 2)) / (wide * 2) + F.lit(0.5))
    sign = F.signum(F.col(value_col).cast("double")) * F.signum(total.cast("double"))
    return df.withColumn(name, F.when(total != 0, sign * steps.cast("double") / unit))


def _of_day(records: DataFrame, day: str | None) -> DataFrame:
    """Records of one crawl day, or of every known one if ``day`` is None."""
    return records.where(F.col("datetime").isNotNull() if day is None else F.col("datetime") == day)


def national_summary(records: DataFrame, day: str | None = None) -> DataFrame:
    """One day's national totals (every province record of the day counts); no row if none."""
    return national_totals(_of_day(records, day)).orderBy(F.desc("datetime")).limit(1)


def province_map(records: DataFrame, day: str | None = None) -> DataFrame:
    """Each province's latest confirmed count on one day, for the map chart."""
    # One row per province, of its own newest day; provinces that lack the newest day of all then go.
    latest = latest_by(province_rows(_of_day(records, day)), ["locationId"],
                       ["datetime", "provinceShortName", "confirmedCount"], order=["datetime", *ARRIVAL_ORDER])
    newest = F.max("datetime").over(Window.partitionBy())
    return latest.withColumn("newest", newest).where(F.col("datetime") == F.col("newest")).select(
        "locationId", F.col("provinceShortName").alias("name"), F.col("confirmedCount").alias("value"))


def trend_series(records: DataFrame) -> DataFrame:
    """The whole national daily trend under the chart's measure names, ordered by day."""
    trend = national_trend(as_history(records, TREND_MEASURES))
    return trend.select(
        "dateId", F.col("confirmedIncr").alias("new_confirmed"),
        F.col("confirmedCount").alias("total_confirmed"), F.col("suspectedCount").alias("suspected"),
        F.col("curedCount").alias("total_cured"), F.col("deadCount").alias("total_dead"),
    ).orderBy("dateId")


def imported_top(records: DataFrame, day: str | None = None, k: int = 10,
                 marker: str = IMPORTED_MARKER) -> DataFrame:
    """One day's k provinces with the most imported cases and each one's percentage of those k.

    Ties are broken by name, then pid.  The top-k is a bounded
    ``TakeOrderedAndProject``; the percentage window then runs over k rows.
    The default day is the newest one with a province record.
    """
    if day is not None:
        groups = imported_cases(_of_day(records, day), marker)
    else:
        # Both levels are summed in one pass: a row per day for the provinces, one per day and province for the cities.
        is_province = F.col("level") == "province"
        sums = (_of_day(records, None).where(is_province | F.col("cityName").contains(marker))
                .groupBy("datetime", is_province.alias("is_province"),
                         F.when(~is_province, F.col("provinceShortName")).alias("provinceShortName"),
                         F.when(~is_province, F.col("pid")).alias("pid"))
                .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))
        newest = F.max(F.when(F.col("is_province"), F.col("datetime"))).over(Window.partitionBy())
        groups = sums.withColumn("newest", newest).where(~F.col("is_province") & (F.col("datetime") == F.col("newest")))
    groups = groups.select(F.col("provinceShortName").alias("name"), "pid", F.col("confirmedCount").alias("value"))
    top = groups.orderBy(F.desc("value"), F.asc("name"), F.asc("pid")).limit(k)
    return share_of_total(top, "value").select("name", "pid", "value", "percent")


def supply_report(balance: DataFrame) -> DataFrame:
    """The supply ledger under the dashboard's column names, one row per item."""
    return balance.select(
        "name", F.col("cg").alias("purchased"), F.col("xb").alias("allocated"),
        F.col("jz").alias("donated"), F.col("xh").alias("consumed"), F.col("xq").alias("demanded"),
        F.col("kc").alias("stock"))
