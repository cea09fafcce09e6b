"""Reports on stores, articles and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.analytics import articles, customers, stores
from starload.plans.star import load_sale_star
from starload.queries.common import (
    CALENDAR_SALES_SQL,
    DAYPART_SQL,
    FIRST_LOAD,
    LOADED_SALES_SQL,
    QUARTER_HOUR_SQL,
    SALES_SQL,
    SEASON_SQL,
    TOTALS_SQL,
    WEEKEND_SQL,
    create_sandbox,
)
from starload.sources.extracts import Extracts


def _member_sales_sql(role: str) -> str:
    return f"""{CALENDAR_SALES_SQL},
    {role}_sales AS (
        SELECT s.*, m.nk_number AS {role}_nk FROM calendar_sales s JOIN stage_{role} m ON m.id = s.id_{role}
    )"""


_STORE_DAYS_SQL = f"""{_member_sales_sql("store")},
grid AS (
    SELECT nk_number AS store_nk,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM store_sales))::DATE AS day
    FROM stage_store
),
store_days AS (
    SELECT store_nk, day, count(price) AS sale_count, coalesce(sum(price), 0)::BIGINT AS value
    FROM grid LEFT JOIN store_sales USING (store_nk, day) GROUP BY ALL
)"""


def store_quarter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then aggregate sale count, units and revenue by store and quarter."""
    source, warehouse = create_sandbox(spark, data_dir)
    load_sale_star(source, warehouse, FIRST_LOAD)
    return stores.aggregate_store_sales_by_quarter(warehouse)


STORE_QUARTER_SALES_SQL = f"""
WITH {LOADED_SALES_SQL}
SELECT nk_number AS store_nk, name AS store_name, year(sold) || '/Q' || quarter(sold) AS yearquartal, {TOTALS_SQL}
FROM loaded_sales JOIN stage_store s ON s.id = id_store WHERE year(sold) BETWEEN 2000 AND 2009 GROUP BY ALL
"""


def sales_by_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parameterized sales extract for the 2008 Christmas season, excluding the web store."""
    return stores.extract_sales(
        Extracts(spark, data_dir),
        first_day=date(2008, 11, 15),
        last_day=date(2009, 1, 6),
        excluded_store="Web counter",
    )


CHRISTMAS_TRADE_SQL = f"""
WITH {SALES_SQL}
SELECT nk, name AS store_name, sale_date, amount, price AS value FROM sales JOIN stage_store s ON s.id = id_store
WHERE day BETWEEN '2008-11-15' AND '2009-01-06' AND name != 'Web counter'
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales rollup across all time and store grains and save it to the data mart."""
    source, warehouse = create_sandbox(spark, data_dir)
    return warehouse.save(
        "mart", "sales_rollup", stores.compute_sales_rollup(source)
    ).read()


SALES_ROLLUP_SQL = f"""
WITH {_member_sales_sql("store")},
cells AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([strftime(sold, '%Y/%m'), year(sold) || '/Q' || quarter(sold), year(sold)::VARCHAR, 'all']) AS period
    FROM store_sales
)
SELECT store_nk, period, grain, count(*) AS sale_count, count(DISTINCT id_customer) AS customer_count,
    sum(amount)::BIGINT AS amount, sum(price)::BIGINT AS value
FROM cells GROUP BY period, grain, ROLLUP (store_nk)
"""


def daily_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily sales time series for each store."""
    return stores.build_daily_store_series(Extracts(spark, data_dir))


DAILY_STORE_SERIES_SQL = f"""
WITH {_STORE_DAYS_SQL}
SELECT store_nk, day, sale_count, value,
    (sum(value) OVER (PARTITION BY store_nk ORDER BY day RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS value_7d,
    (sum(value) OVER (PARTITION BY store_nk, date_trunc('month', day) ORDER BY day))::BIGINT AS month_to_date,
    (count(*) FILTER (sale_count = 0) OVER (PARTITION BY store_nk, sales_so_far ORDER BY day))::INT AS idle_days
FROM (SELECT *, sum(sale_count) OVER (PARTITION BY store_nk ORDER BY day) AS sales_so_far FROM store_days)
"""


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily revenue on holidays and non-holidays, by store and holiday calendar."""
    return stores.compute_holiday_uplift(Extracts(spark, data_dir))


HOLIDAY_UPLIFT_SQL = f"""
WITH {_STORE_DAYS_SQL},
flagged AS (
    SELECT *, strftime(day, '%m%d') AS mmdd, unnest(['american', 'canadian', 'austrian']) AS calendar,
        mmdd IN ('0101', '1225', '1226')
            OR unnest([mmdd = '0704', mmdd = '0701', mmdd IN ('0106', '0501', '0815', '1101', '1208')]) AS holiday
    FROM store_days SEMI JOIN store_sales USING (store_nk)
)
SELECT store_nk, calendar, (count(*) FILTER (holiday))::INT AS holiday_days,
    avg(value) FILTER (holiday) AS holiday_mean,
    avg(value) FILTER (NOT holiday) AS other_mean, holiday_mean / nullif(other_mean, 0) AS uplift
FROM flagged GROUP BY store_nk, calendar
"""


def store_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, weekend flag and daypart, with the peak quarter hour of each group."""
    return stores.build_store_time_profile(Extracts(spark, data_dir))


STORE_TIME_PROFILE_SQL = f"""
WITH {_member_sales_sql("store")},
quarters AS (
    SELECT store_nk, {WEEKEND_SQL} AS weekend, {DAYPART_SQL} AS daytimename, {QUARTER_HOUR_SQL} AS quarterhour,
        count(*) AS sales, sum(price) AS takings
    FROM store_sales GROUP BY ALL
)
SELECT store_nk, weekend, daytimename, sum(sales)::BIGINT AS sale_count, sum(takings)::BIGINT AS value,
    sale_count / sum(sale_count) OVER (PARTITION BY store_nk) AS share,
    first(quarterhour ORDER BY sales DESC, quarterhour) AS peak_quarterhour, max(sales) AS peak_count
FROM quarters GROUP BY store_nk, weekend, daytimename
"""


def weekly_article_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly units sold per article, with week-over-week and year-over-year comparisons."""
    return articles.compute_weekly_trend(Extracts(spark, data_dir))


WEEKLY_TREND_SQL = f"""
WITH {_member_sales_sql("article")},
weeks AS (SELECT article_nk, date_trunc('week', sold)::DATE AS cwstart, {TOTALS_SQL} FROM article_sales GROUP BY ALL)
SELECT w.article_nk, strftime(w.cwstart, '%G/%V') AS yearcalendarweek, w.cwstart, w.amount, w.value,
    coalesce(p.amount, 0) AS previous_week_amount, coalesce(y.amount, 0) AS last_year_amount
FROM weeks w
LEFT JOIN weeks p ON p.article_nk = w.article_nk AND p.cwstart = w.cwstart - 7
LEFT JOIN weeks y ON y.article_nk = w.article_nk
    AND isoyear(y.cwstart) = isoyear(w.cwstart) - 1 AND week(y.cwstart) = week(w.cwstart)
"""


def season_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by revenue for each year and season."""
    return articles.rank_top_articles_by_season(Extracts(spark, data_dir))


SEASON_TOP_ARTICLES_SQL = f"""
WITH {_member_sales_sql("article")},
totals AS (
    SELECT year(sold)::INT AS year, {SEASON_SQL} AS period, article_nk, {TOTALS_SQL} FROM article_sales GROUP BY ALL
)
SELECT year, period, (row_number() OVER (PARTITION BY year, period ORDER BY value DESC, article_nk))::INT AS position,
    article_nk, name, amount, value
FROM totals JOIN stage_article ON nk_number = article_nk QUALIFY position <= 10
"""


def article_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all articles by revenue and classify each as A, B, C or unsold."""
    return articles.classify_articles_abc(Extracts(spark, data_dir))


ABC_CLASSES_SQL = """
WITH totals AS (
    SELECT nk_number AS article_nk, count(price) AS sale_count, coalesce(sum(price), 0)::BIGINT AS value,
        greatest(value, 0) AS gain
    FROM stage_article a LEFT JOIN stage_sale ON id_article = a.id GROUP BY nk_number
),
ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(gain) OVER ranking AS so_far, sum(gain) OVER () AS total
    FROM totals WINDOW ranking AS (ORDER BY value DESC, article_nk)
)
SELECT article_nk, sale_count, value, position, so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN sale_count = 0 THEN 'unsold' WHEN value <= 0 THEN 'C' WHEN 100 * (so_far - gain) < 80 * total THEN 'A'
        WHEN 100 * (so_far - gain) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for articles bought together, with confidence and lift."""
    return articles.mine_association_rules(Extracts(spark, data_dir))


BASKET_RULES_SQL = f"""
WITH {SALES_SQL},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY id_article) AS baskets FROM (
        SELECT DISTINCT (id_customer, id_store, minute) AS basket, id_article FROM sales
        WHERE sold IS NOT NULL AND amount > 0)
)
SELECT a.id_article, b.id_article AS id_with, count(*) AS basket_count, count(*) / a.baskets AS confidence,
    count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT basket) FROM contents)) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.id_article != b.id_article
GROUP BY a.id_article, b.id_article, a.baskets, b.baskets HAVING count(*) >= 3
"""


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each article, which the Type 1 dimension does not retain."""
    return articles.build_article_history(Extracts(spark, data_dir))


ARTICLE_VERSIONS_SQL = """
WITH states AS (
    SELECT article_nk, seq, name, description, received_at AS valid_from FROM master_feed
    WHERE entity = 'article' AND article_nk IS NOT NULL AND name IS NOT NULL
    UNION SELECT nk_number, NULL, name, description, NULL FROM stage_article
),
changes AS (
    SELECT * FROM states WINDOW log AS (PARTITION BY article_nk ORDER BY seq NULLS FIRST)
    QUALIFY name IS DISTINCT FROM lag(name) OVER log OR description IS DISTINCT FROM lag(description) OVER log
)
SELECT article_nk, (row_number() OVER log)::INT AS version, name, description, valid_from,
    lead(valid_from) OVER log AS valid_to, lead(name) OVER log IS NULL AS is_current
FROM changes WINDOW log AS (PARTITION BY article_nk ORDER BY seq NULLS FIRST)
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with at least one purchase."""
    return customers.compute_rfm_scores(Extracts(spark, data_dir))


RFM_SCORES_SQL = f"""
WITH {_member_sales_sql("customer")},
figures AS (
    SELECT customer_nk, ((SELECT max(day) FROM customer_sales) - max(day))::INT AS recency_days,
        count(DISTINCT day) AS frequency, sum(price)::BIGINT AS value
    FROM customer_sales GROUP BY customer_nk
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY value) - 1) // count(*) OVER ())::INT AS m_score
FROM figures
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts, grouped by month of first purchase."""
    return customers.compute_cohort_retention(Extracts(spark, data_dir))


COHORTS_SQL = f"""
WITH {_member_sales_sql("customer")},
firsts AS (
    SELECT customer_nk, date_trunc('month', min(sold)) AS start, count(*) OVER (PARTITION BY start) AS cohort_size
    FROM customer_sales GROUP BY customer_nk
)
SELECT strftime(start, '%Y/%m') AS cohort, date_diff('month', start, sold)::INT AS months_since, cohort_size,
    count(DISTINCT customer_nk) AS active_customers, active_customers / cohort_size AS retention,
    sum(price)::BIGINT AS value
FROM customer_sales JOIN firsts USING (customer_nk) GROUP BY cohort, months_since, cohort_size
"""
