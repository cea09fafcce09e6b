"""Article analytics: trends, best sellers, ABC classification, price elasticity, basket analysis and SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.analytics.measures import (
    replace_id_with_natural_key,
    get_sales_in_range,
    select_members,
    sale_aggregates,
)
from starload.functions import calendar
from starload.functions.clock import epoch_minute
from starload.model import ARTICLE, MASTER_FEED, STAGE_SALE
from starload.operators.cooccurrence import frequent_pairs
from starload.operators.joins import star_join
from starload.operators.ordering import add_running_totals
from starload.operators.versions import build_scd2_versions
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange
from starload.plans.staging import select_member_rows
from starload.scratch import written
from starload.sources.extracts import Source


def compute_weekly_trend(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return units and value per article and ISO week, with units for the prior week and the same week last year."""
    week_start = F.col("cwstart")
    week = calendar.week_start(F.col("day")).alias("cwstart")
    weekly = (
        get_sales_in_range(staging, *span)
        .groupBy("id_article", week)
        .agg(*sale_aggregates())
    )
    article_window = Window.partitionBy("id_article")
    prior_week = article_window.orderBy(F.unix_date(week_start)).rangeBetween(-7, -7)
    prior_year = article_window.orderBy(
        calendar.iso_year(week_start) * 100 + F.weekofyear(week_start)
    ).rangeBetween(-100, -100)
    trend = weekly.select(
        "id_article",
        calendar.iso_year_week(week_start).alias("yearcalendarweek"),
        week_start,
        "amount",
        "value",
        F.coalesce(F.sum("amount").over(prior_week), F.lit(0)).alias(
            "previous_week_amount"
        ),
        F.coalesce(F.sum("amount").over(prior_year), F.lit(0)).alias(
            "last_year_amount"
        ),
    )
    return replace_id_with_natural_key(trend, staging, ARTICLE)


def rank_top_articles_by_season(
    staging: Source, top_n: int = 10, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the ``top_n`` articles by sales value for each calendar year and season."""
    day = F.col("day")
    season_keys = (
        F.year(day).alias("year"),
        calendar.period_label(day).alias("period"),
    )
    totals = (
        get_sales_in_range(staging, *span)
        .groupBy(*season_keys, "id_article")
        .agg(*sale_aggregates())
    )
    # Spark pushes the row_number filter down to each map task, which avoids sorting an entire season.
    rank_window = Window.partitionBy("year", "period").orderBy(
        F.desc("value"), "article_nk"
    )
    return (
        replace_id_with_natural_key(totals, staging, ARTICLE, "name")
        .withColumn("position", F.row_number().over(rank_window))
        .select("year", "period", "position", "article_nk", "name", "amount", "value")
        .filter(F.col("position") <= top_n)
    )


def classify_articles_abc(
    staging: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all articles by value and assign ABC classes by the cumulative share of higher-ranked articles."""
    totals = staging.read(STAGE_SALE).groupBy("id_article").agg(*sale_aggregates())
    articles = (
        select_members(staging, ARTICLE)
        .join(totals, "id_article", "left")
        .drop("id_article", "amount")
        .fillna(0)
    )
    clamped_value = F.greatest(F.col("value"), F.lit(0))
    ranked = add_running_totals(
        articles,
        [F.desc("value"), "article_nk"],
        position=F.lit(1),
        so_far=clamped_value,
    )
    (total,) = ranked.agg(F.sum(clamped_value)).first()

    # Use decimal arithmetic so that an article exactly on a class boundary is classified correctly.
    preceding_scaled = (F.col("so_far") - clamped_value).cast("decimal(20, 0)") * 100
    total_decimal = F.lit(total).cast("decimal(20, 0)")
    abc_class = (
        F.when(F.col("sale_count") == 0, "unsold")
        .when(F.col("value") <= 0, "C")
        .when(preceding_scaled < total_decimal * a_percent, "A")
        .when(preceding_scaled < total_decimal * b_percent, "B")
        .otherwise("C")
    )
    cumulative_share = F.try_divide("so_far", F.lit(total).cast("double"))
    return ranked.withColumns(
        {"cumulative_share": cumulative_share, "abc_class": abc_class}
    ).drop("so_far")


def estimate_price_elasticity(staging: Source, min_sales: int = 20) -> DataFrame:
    """Fit a least-squares regression of log units on log price per article, in a single mergeable aggregation."""
    log_columns = (F.log("amount"), F.log("price"))
    regressions = (
        staging.read(STAGE_SALE)
        .filter("price > 0 AND amount > 0")
        .groupBy("id_article")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope(*log_columns).alias("elasticity"),
            F.regr_intercept(*log_columns).alias("intercept"),
            F.least(F.regr_r2(*log_columns), F.lit(1.0)).alias("r_squared"),
            F.expr("min(price) < max(price) AND min(amount) < max(amount) AS varies"),
        )
        .filter(F.col("varies") & (F.col("sale_count") >= min_sales))
    )
    return replace_id_with_natural_key(regressions.drop("varies"), staging, ARTICLE)


def mine_association_rules(staging: Source, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for article pairs in both directions. A basket is one customer, store and minute."""
    basket_keys = ["id_customer", "id_store", "minute"]
    basket_items = written(
        staging.read(STAGE_SALE)
        .filter("sale_date IS NOT NULL AND amount > 0")
        .withColumn("minute", epoch_minute(F.col("sale_date")))
        .select(*basket_keys, F.col("id_article").alias("item"))
        .distinct(),
        compression="snappy",
    )
    total_baskets = basket_items.select(*basket_keys).distinct().count()
    item_counts = basket_items.groupBy("item").count()

    rules = frequent_pairs(basket_items, basket_keys, min_baskets).selectExpr(
        "stack(2, item, other, other, item) AS (id_article, id_with)", "basket_count"
    )
    count_lookups = {
        "id_article": item_counts.toDF("id_article", "own_baskets"),
        "id_with": item_counts.toDF("id_with", "their_baskets"),
    }
    confidence = F.col("basket_count") / F.col("own_baskets")
    lift = confidence * total_baskets / F.col("their_baskets")
    return star_join(written(rules), count_lookups).select(
        *rules.columns, confidence.alias("confidence"), lift.alias("lift")
    )


def build_article_history(source: Source) -> DataFrame:
    """Build each article's SCD Type 2 history from its staged record and the updates in the master feed."""
    staged = source.read(ARTICLE.stage).select("nk_number", *ARTICLE.attributes)
    updates = select_member_rows(ARTICLE, source.read(MASTER_FEED)).dropna(
        subset=["nk_number", "name"]
    )
    # Staged records have a null seq, so they sort before the feed updates.
    records = updates.select(
        *staged.columns, "seq", F.col("received_at").alias("valid_from")
    ).unionByName(staged, allowMissingColumns=True)
    return build_scd2_versions(
        records.withColumnRenamed("nk_number", "article_nk"),
        "article_nk",
        "seq",
        ARTICLE.attributes,
    )
