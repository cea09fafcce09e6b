"""The date and time dimensions against Python's own calendar, day by day and minute by minute."""

from __future__ import annotations

from calendar import monthrange
from collections import Counter
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from starload import Extracts
from starload.analytics.periods import aggregate_sales_by_day
from starload.functions.calendar import Period, month_name, period_label, weekday_name
from starload.functions.clock import local_date, minute_of_day, next_daily_run
from starload.functions.keys import date_key, time_key
from starload.functions.time_of_day import add_minutes, format_time
from starload.model import STAGE_SALE
from starload.plans.calendars import (
    date_attributes,
    dim_date,
    dim_time,
    time_attributes,
)
from tests.builders import parse_utc, make_df, read_rows, records


@pytest.fixture(scope="module")
def days(spark):
    return dim_date(spark).toArrow().to_pylist()


def test_every_day_of_the_decade_in_order(days):
    assert len(days) == 3653 and len(days[0]) == 22
    for offset, row in enumerate(days):
        day = date(2000, 1, 1) + timedelta(days=offset)
        monday = day - timedelta(days=day.weekday())
        quarter = f"Q{(day.month + 2) // 3}"
        expected = {
            "id": f"{day:%Y%m%d}",
            "year": day.year,
            "month": day.month,
            "monthname": f"{day:%B}",
            "day": day.day,
            "dayofyear": day.timetuple().tm_yday,
            "weekdayname": f"{day:%A}",
            "calendarweek": day.isocalendar().week,
            "formatteddate": f"{day:%d. %m. %Y}",
            "quartal": quarter,
            "yearquartal": f"{day.year}/{quarter}",
            "yearmonth": f"{day:%Y/%m}",
            "yearcalendarweek": f"{day:%G/%V}",
            "weekend": "Weekend" if day.weekday() > 4 else "Weekday",
            "cwstart": monday,
            "cwend": monday + timedelta(days=6),
            "monthstart": day.replace(day=1),
            "monthend": datetime(
                day.year, day.month, monthrange(day.year, day.month)[1]
            ),
        }
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("column", "holidays"),
    [
        ("americanholiday", "0101 0704 1225 1226"),
        ("austrianholiday", "0101 0106 0501 0815 1101 1208 1225 1226"),
        ("canadianholiday", "0101 0701 1225 1226"),
    ],
)
def test_holidays(days, column, holidays):
    assert all(
        row[column]
        == ("Holiday" if row["id"][4:] in holidays.split() else "No holiday")
        for row in days
    )


def test_seasons_change_on_the_right_days(days):
    neighbours = zip(days, days[1:], strict=False)
    changes = {
        (today["id"][4:], today["period"])
        for eve, today in neighbours
        if eve["period"] != today["period"]
    }
    assert sorted(changes) == [
        ("0107", "Normal"),
        ("0701", "Summer break"),
        ("0901", "Normal"),
        ("1115", "Christmas season"),
        ("1226", "Winter break"),
    ]


def test_every_minute_of_the_day_in_order(spark):
    minutes = dim_time(spark).toArrow().to_pydict()
    clock = [divmod(minute, 60) for minute in range(1440)]
    parts = [
        ("Night", 360),
        ("Morning", 150),
        ("AM", 210),
        ("PM", 360),
        ("Evening", 270),
        ("Night", 90),
    ]
    assert minutes == {
        "id": [f"{h:02}{m:02}" for h, m in clock],
        "hour": [h for h, _ in clock],
        "quarterhour": [
            f"{h:02}:{m // 15 * 15:02} – {h:02}:{m // 15 * 15 + 14:02}"
            for h, m in clock
        ],
        "minute": list(range(1440)),
        "daytimename": [name for name, length in parts for _ in range(length)],
        "daynight": ["Night"] * 420 + ["Day"] * 780 + ["Night"] * 240,
    }


def test_a_calendar_of_ones_own(spark):
    labels = {
        "language": "fr",
        "holidays": {"french": ["0714"]},
        "periods": [Period("Sales", "0715", "0731")],
    }
    own = dim_date(spark, date(2031, 7, 14), date(2031, 7, 15), **labels)
    assert records(
        own, "id", "monthname", "weekdayname", "frenchholiday", "period"
    ) == [
        ("20310714", "juillet", "lundi", "Holiday", "Normal"),
        ("20310715", "juillet", "mardi", "No holiday", "Sales"),
    ]


def test_names_follow_the_region(spark):
    day = F.lit(date(2009, 1, 3))
    names = spark.range(1).select(
        month_name(day, "de"), month_name(day, "de-AT"), weekday_name(day, "de")
    )
    assert tuple(names.first()) == ("Januar", "Jänner", "Samstag")


def test_labels_of_a_missing_time_are_missing(spark):
    labels = [
        *date_attributes(F.col("day")).values(),
        *time_attributes(F.col("minute")).values(),
    ]
    assert set(
        make_df(spark, "day date, minute int", [(None, None)]).select(*labels).first()
    ) == {None}


def test_the_first_listed_period_wins_and_may_wrap_new_year(spark):
    periods = [Period("Count", "0102", "0103"), Period("Turn", "1231", "0104")]
    rows = make_df(
        spark, "day date", [(date(2008, 12, 30) + timedelta(days=n),) for n in range(7)]
    )
    labels = [
        label
        for _, label in records(rows.select("day", period_label(F.col("day"), periods)))
    ]
    assert labels == ["Normal", "Turn", "Turn", "Count", "Count", "Turn", "Normal"]
    with pytest.raises(ValueError, match="0230"):
        Period("Never", "0230", "0301")


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu", "America/Los_Angeles"]
)
def test_keys_follow_the_wall_clock_of_the_zone(spark, zone):
    edges = (
        "1970-01-01 00:00",
        "2001-01-01 23:30",
        "2008-03-30 01:00",
        "2008-10-26 01:00",
        "2045-07-01 22:00",
    )
    instants = sorted(
        parse_utc(edge) - timedelta(microseconds=before)
        for edge in edges
        for before in (0, 1)
    )
    sold = F.col("sold")
    keys = make_df(spark, "sold timestamp", zip(instants)).select(
        sold, date_key(local_date(sold, zone)), time_key(minute_of_day(sold, zone))
    )
    local = [instant.astimezone(ZoneInfo(zone)) for instant in instants]
    assert [row[1:] for row in records(keys)] == [
        (int(f"{wall:%Y%m%d}"), int(f"{wall:%H%M}")) for wall in local
    ]


def test_minutes_move_past_midnight_in_both_directions(spark):
    moved = (
        format_time(add_minutes(F.lit(minute), shift))
        for minute, shift in ((1435, 10), (5, -10))
    )
    assert tuple(spark.range(1).select(*moved).first()) == ("00:05", "23:55")


def test_a_daily_run_takes_what_arrives_up_to_its_very_start(spark):
    instants = (
        F.lit(parse_utc(text))
        for text in ("2009-01-01 23:59", "2009-01-01 23:59:00.000001")
    )
    runs = spark.range(1).select(
        *(next_daily_run(instant, time(23, 59)) for instant in instants)
    )
    assert tuple(runs.first()) == (date(2009, 1, 1), date(2009, 1, 2))


def test_sales_by_day_puts_every_sale_of_the_decade_on_its_day(spark, odd_dir, days):
    expected = Counter(
        f"{row['sale_date']:%Y%m%d}"
        for row in read_rows(odd_dir, STAGE_SALE)
        if row["sale_date"]
    )
    found = (
        aggregate_sales_by_day(Extracts(spark, odd_dir))
        .drop("amount", "value")
        .toArrow()
        .to_pylist()
    )
    assert found == [day | {"sale_count": expected[day["id"]]} for day in days]
