"""Sales queries over the date and time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.analytics.periods import (
    aggregate_sales_by_period,
    aggregate_sales_by_day,
    aggregate_sales_by_minute,
)
from starload.functions.calendar import Period
from starload.model import STAGE_SALE
from starload.plans import calendars
from starload.queries.common import (
    DAYPART_SQL,
    QUARTER_HOUR_SQL,
    SALES_SQL,
    SEASON_SQL,
    TIME_KEYS_SQL,
    TOTALS_SQL,
    WEEKEND_SQL,
)
from starload.sources.extracts import Extracts

SHOP_TIME_ZONE = "Europe/Berlin"

# The retail chain's custom trading periods, in order of precedence.
TRADING_PERIODS = (
    Period("Stocktaking", "0102", "0108"),
    Period("Year end", "1220", "0115"),
    Period("Spring offers", "0225", "0415"),
    Period("Garden season", "0401", "0630"),
)


def dim_date_localized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a German-language date dimension of full calendar years covering all sale dates."""
    return calendars.build_sales_calendar(
        Extracts(spark, data_dir).read(STAGE_SALE), language="de"
    )


GERMAN_CALENDAR_SQL = f"""
WITH {SALES_SQL},
days AS (
    SELECT unnest(generate_series(
        make_date(min(year(day)), 1, 1), make_date(max(year(day)), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM sales
)
SELECT strftime(day, '%Y%m%d') AS id, strftime(day, '%Y%m%d')::INT AS date_key,
    ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober', 'November',
        'Dezember'][month(day)] AS monthname,
    ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(day)] AS weekdayname,
    count(nk) AS sale_count
FROM days LEFT JOIN sales USING (day) GROUP BY day
"""


def sale_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's date and time keys and calendar labels in the stores' time zone."""
    return calendars.add_calendar_labels(
        Extracts(spark, data_dir).read(STAGE_SALE), SHOP_TIME_ZONE
    )


LOCAL_SALE_LABELS_SQL = f"""
SELECT id, {TIME_KEYS_SQL}, date_diff('minute', sold::DATE, sold)::INT AS minute_of_day,
    strftime(sold, '%G/%V') AS yearcalendarweek, date_trunc('week', sold)::DATE AS cwstart, last_day(sold) AS monthend,
    {WEEKEND_SQL} AS weekend,
    CASE strftime(sold, '%m%d') IN ('0101', '0106', '0501', '0815', '1101', '1208', '1225', '1226')
        WHEN true THEN 'Holiday' WHEN false THEN 'No holiday' END AS austrianholiday,
    {SEASON_SQL} AS period, {QUARTER_HOUR_SQL} AS quarterhour, {DAYPART_SQL} AS daytimename,
    CASE hour(sold) BETWEEN 7 AND 19 WHEN true THEN 'Day' WHEN false THEN 'Night' END AS daynight
FROM (SELECT id, sale_date AT TIME ZONE '{SHOP_TIME_ZONE}' AS sold, sold AS minute FROM stage_sale)
"""


def custom_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year and trading period."""
    return aggregate_sales_by_period(Extracts(spark, data_dir), TRADING_PERIODS)


TRADING_PERIOD_SALES_SQL = f"""
WITH {SALES_SQL}
SELECT year(sold)::INT AS year,
    CASE WHEN mmdd BETWEEN '0102' AND '0108' THEN 'Stocktaking' WHEN mmdd >= '1220' OR mmdd <= '0115' THEN 'Year end'
        WHEN mmdd BETWEEN '0225' AND '0415' THEN 'Spring offers'
        WHEN mmdd BETWEEN '0401' AND '0630' THEN 'Garden season' ELSE 'Normal' END AS period,
    {TOTALS_SQL}
FROM (SELECT *, strftime(sold, '%m%d') AS mmdd FROM sales WHERE sold IS NOT NULL) GROUP BY ALL
"""


def dim_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date dimension row with its sales totals, ready to pivot on any date attribute."""
    return aggregate_sales_by_day(Extracts(spark, data_dir))


def dim_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every time dimension row with the sales totals for that minute of the day across all dates."""
    return aggregate_sales_by_minute(Extracts(spark, data_dir))


SALES_BY_MINUTE_SQL = f"""
WITH {SALES_SQL},
totals AS (SELECT strftime(sold, '%H%M') AS id, {TOTALS_SQL} FROM sales GROUP BY 1),
clock AS (
    SELECT range::INT AS minute, TIMESTAMP '2000-01-01' + to_minutes(range) AS sold, strftime(sold, '%H%M') AS id
    FROM range(1440)
)
SELECT id, hour(sold)::INT AS hour, {QUARTER_HOUR_SQL} AS quarterhour, minute, {DAYPART_SQL} AS daytimename,
    IF(hour(sold) BETWEEN 7 AND 19, 'Day', 'Night') AS daynight,
    coalesce(sale_count, 0) AS sale_count, coalesce(amount, 0) AS amount, coalesce(value, 0) AS value
FROM clock LEFT JOIN totals USING (id)
"""
