"""Jobs over the team's side data sets: pricing test revenue, coupons, ads, listings, installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_money, parse_number, parse_token_list
from tidemark.functions.timecols import utc_date
from tidemark.operators import metrics as M
from tidemark.operators.frames import date_bounds, fill_calendar, safe_div
from tidemark.operators.ranks import exact_quantiles
from tidemark.plans.common import load

WHALE_REVENUE = 37000.0

# ---------------------------------------------------------------------------
# Pricing test revenue

REVENUE_SEGMENTS_SQL = """
WITH s AS (SELECT testgroup, revenue, CASE WHEN revenue = 0 THEN 'not_paying' WHEN revenue < 37000 THEN 'paying'
                                         ELSE 'whale' END AS segment FROM revenue_test),
g AS (SELECT testgroup, segment, count(*) AS users, sum(revenue) AS revenue, avg(revenue) AS mean_revenue
      FROM s GROUP BY 1, 2)
SELECT testgroup, segment, users, revenue, mean_revenue,
       users / sum(users) OVER (PARTITION BY testgroup) AS user_share,
       revenue / nullif(sum(revenue) OVER (PARTITION BY testgroup), 0) AS revenue_share
FROM g
"""


def revenue_segments(spark: SparkSession, data_dir: str, whale: float = WHALE_REVENUE) -> DataFrame:
    """Users per arm split into not paying, paying and whales, with counts, sums, means and shares."""
    df = load(spark, data_dir, "revenue_test")
    segment = (F.when(F.col("revenue") == 0, "not_paying")
                .when(F.col("revenue") < whale, "paying").otherwise("whale"))
    g = df.withColumn("segment", segment).groupBy("testgroup", "segment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("revenue").alias("revenue"), F.avg("revenue").alias("mean_revenue"))
    arm = Window.partitionBy("testgroup")
    return g.select("testgroup", "segment", "users", "revenue", "mean_revenue",
                    (F.col("users") / F.sum("users").over(arm)).alias("user_share"),
                    safe_div(F.col("revenue"), F.sum("revenue").over(arm)).alias("revenue_share"))


MONETIZATION_METRICS_SQL = """
SELECT testgroup, count(*) AS users, count(*) FILTER (WHERE revenue > 0) AS paying,
       count(*) FILTER (WHERE revenue > 0) / count(*) AS paying_share, sum(revenue) AS revenue,
       sum(revenue) / count(*) AS arpu,
       sum(revenue) / nullif(count(*) FILTER (WHERE revenue > 0), 0) AS arppu
FROM revenue_test GROUP BY 1
"""


def monetization_frame(df: DataFrame, variant: str = "testgroup", revenue: str = "revenue") -> DataFrame:
    """Users, payers, paying share, revenue, ARPU and ARPPU per variant."""
    g = df.groupBy(variant).agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col(revenue) > 0).alias("paying"),
                                F.sum(revenue).alias("revenue"))
    return g.select(variant, "users", "paying", safe_div(F.col("paying"), F.col("users")).alias("paying_share"),
                    "revenue", safe_div(F.col("revenue"), F.col("users")).alias("arpu"),
                    safe_div(F.col("revenue"), F.col("paying")).alias("arppu"))


def monetization_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test arm: users, payers, paying share, ARPU and ARPPU."""
    return monetization_frame(load(spark, data_dir, "revenue_test"))


REVENUE_TAIL_COMPARISON_SQL = """
WITH p AS (SELECT * FROM revenue_test WHERE revenue > 0),
q AS (SELECT quantile_cont(revenue, 0.95) AS q FROM p),
s AS (SELECT p.testgroup, CASE WHEN p.revenue <= q.q THEN 'below' ELSE 'above' END AS side, q.q, p.revenue FROM p, q),
g AS (SELECT testgroup, side, any_value(q) AS q, count(*) AS payers, avg(revenue) AS mean_revenue,
             sum(revenue) AS revenue FROM s GROUP BY 1, 2)
SELECT testgroup, side, q, payers, payers / sum(payers) OVER (PARTITION BY testgroup) AS share, mean_revenue, revenue
FROM g
"""


def revenue_tail_comparison(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Payers split at the pooled revenue quantile; arms compared on each side."""
    payers = load(spark, data_dir, "revenue_test").where(F.col("revenue") > 0)
    cut = exact_quantiles(payers, "revenue", {"q": q}).first()["q"]
    side = F.when(F.col("revenue") <= F.lit(cut), "below").otherwise("above")
    g = payers.withColumn("side", side).groupBy("testgroup", "side").agg(
        F.count(F.lit(1)).alias("payers"), F.avg("revenue").alias("mean_revenue"), F.sum("revenue").alias("revenue"))
    arm = Window.partitionBy("testgroup")
    return g.select("testgroup", "side", F.lit(cut).cast("double").alias("q"), "payers",
                    (F.col("payers") / F.sum("payers").over(arm)).alias("share"), "mean_revenue", "revenue")


# ---------------------------------------------------------------------------
# Coupons and ads

COUPON_REDEMPTION_REPORT_SQL = """
WITH c AS (SELECT card_nm, card_id, use_dt, CASE WHEN use_dt IS NOT NULL THEN use_dt - receive_dt END AS days
           FROM coupons),
g AS (SELECT card_nm, count(DISTINCT card_id) AS issued, count(DISTINCT card_id) FILTER (WHERE use_dt IS NOT NULL) AS used,
             quantile_cont(days, 0.5) AS median_days, avg(days) AS mean_days FROM c GROUP BY 1)
SELECT card_nm, issued, used, 100.0 * used / issued AS used_pct, median_days, mean_days,
       used / nullif(sum(used) OVER (), 0) AS used_share_of_all
FROM g
"""


def coupon_redemption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon type: issued, redeemed, percent redeemed, days to use, share of all redemptions."""
    c = load(spark, data_dir, "coupons")
    days = F.when(F.col("use_dt").isNotNull(), F.datediff("use_dt", "receive_dt")).cast("double")
    c = c.withColumn("days", days)
    g = c.groupBy("card_nm").agg(
        F.count_distinct("card_id").alias("issued"),
        F.count_distinct(F.when(F.col("use_dt").isNotNull(), F.col("card_id"))).alias("used"),
        F.avg("days").alias("mean_days"))
    g = g.join(exact_quantiles(c, "days", {"median_days": 0.5}, ["card_nm"]), "card_nm", "left")
    # One row per coupon type, so the grand total is a tiny aggregate.
    total_used = F.sum("used").over(Window.partitionBy(F.lit(1)))
    return g.select("card_nm", "issued", "used", (100.0 * safe_div(F.col("used"), F.col("issued"))).alias("used_pct"),
                    "median_days", "mean_days", safe_div(F.col("used"), total_used).alias("used_share_of_all"))


AD_CAMPAIGN_REPORT_SQL = """
SELECT xyz_campaign_id, gender, count(*) AS ads, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spent) AS spent, sum(approved_conversion)::BIGINT AS approved,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr, sum(spent) / nullif(sum(clicks), 0) AS cpc,
       100.0 * sum(approved_conversion) / nullif(sum(clicks), 0) AS cr,
       CASE WHEN sum(impressions) > 0 THEN ln(sum(impressions)) END AS log_impressions,
       quantile_cont(spent / nullif(clicks, 0), 0.5) AS median_ad_cpc
FROM ads GROUP BY 1, 2
"""


def ad_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and gender: totals, CTR, cost per click, conversion rate and median per-ad CPC."""
    ads = load(spark, data_dir, "ads")
    keys = ["xyz_campaign_id", "gender"]
    g = ads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ads"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spent").alias("spent"), F.sum("approved_conversion").cast("long").alias("approved"))
    per_ad = ads.withColumn("_cpc", safe_div(F.col("spent"), F.col("clicks")))
    g = g.join(exact_quantiles(per_ad, "_cpc", {"median_ad_cpc": 0.5}, keys), keys, "left")
    return g.select(
        "xyz_campaign_id", "gender", "ads", "impressions", "clicks", "spent", "approved",
        safe_div(F.col("clicks"), F.col("impressions")).alias("ctr"),
        safe_div(F.col("spent"), F.col("clicks")).alias("cpc"),
        (100.0 * safe_div(F.col("approved"), F.col("clicks"))).alias("cr"),
        F.when(F.col("impressions") > 0, F.ln(F.col("impressions"))).alias("log_impressions"),
        "median_ad_cpc")


# ---------------------------------------------------------------------------
# Listings

PRICE_SQL = "TRY_CAST(nullif(trim(replace(replace(price, '$', ''), ',', '')), '') AS DOUBLE)"
RATING_SQL = "TRY_CAST(nullif(trim(review_scores_rating), '') AS DOUBLE)"

LISTING_PRICE_REPORT_SQL = f"""
WITH l AS (SELECT room_type, {PRICE_SQL} AS p, {RATING_SQL} AS r FROM listings)
SELECT room_type, count(*) AS listings, count(p) AS priced, quantile_cont(p, 0.75) AS price_q75,
       avg(p) AS mean_price, count(r) AS rated, avg(r) AS mean_rating
FROM l GROUP BY 1
"""


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with ``price_value`` parsed from its text (NULL when it does not parse)."""
    return load(spark, data_dir, "listings").withColumn("price_value", parse_money("price"))


def listing_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room type: listings, parsed prices, upper-quartile and mean price, mean review score."""
    l = priced_listings(spark, data_dir).withColumn("rating", parse_number("review_scores_rating"))
    g = l.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price_value").alias("priced"),
        F.avg("price_value").alias("mean_price"), F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"))
    g = g.join(exact_quantiles(l, "price_value", {"price_q75": 0.75}, ["room_type"]), "room_type", "left")
    return g.select("room_type", "listings", "priced", "price_q75", "mean_price", "rated", "mean_rating")


LISTING_VERIFICATION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT host_id, host_verifications FROM listings WHERE host_verifications IS NOT NULL),
t AS (SELECT DISTINCT host_id, host_verifications,
             regexp_replace(tok, '^[\\s''"]+|[\\s''"]+$', '', 'g') AS token
      FROM p, unnest(string_split(regexp_replace(trim(host_verifications), '^\\[|\\]$', '', 'g'), ',')) AS u(tok))
SELECT token, count(*) AS pairs, count(*) / (SELECT count(*) FROM p) AS share FROM t WHERE token <> '' GROUP BY 1
"""


def listing_verification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each host verification method occurs over distinct (host, list) pairs."""
    pairs = (load(spark, data_dir, "listings").where(F.col("host_verifications").isNotNull())
             .select("host_id", "host_verifications").distinct())
    total = pairs.count()
    tokens = pairs.select(F.explode(parse_token_list("host_verifications")).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.withColumn("share", F.col("pairs") / F.lit(total))


EXPERIENCES = ["family", "business", "romantic", "social"]

NEIGHBOURHOOD_EXPERIENCE_MATRIX_SQL = """
WITH c AS (SELECT neighbourhood_cleansed, experiences_offered, count(*) AS n FROM listings
           WHERE experiences_offered <> 'none' GROUP BY 1, 2),
t AS (SELECT * FROM c ORDER BY n DESC, neighbourhood_cleansed, experiences_offered LIMIT 100)
SELECT neighbourhood_cleansed,
       max(n) FILTER (WHERE experiences_offered = 'family') AS family,
       max(n) FILTER (WHERE experiences_offered = 'business') AS business,
       max(n) FILTER (WHERE experiences_offered = 'romantic') AS romantic,
       max(n) FILTER (WHERE experiences_offered = 'social') AS social
FROM t GROUP BY 1
"""


def neighbourhood_experience_matrix(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k commonest (neighbourhood, experience) pairs, pivoted to a column per experience."""
    l = load(spark, data_dir, "listings").where(F.col("experiences_offered") != "none")
    counts = l.groupBy("neighbourhood_cleansed", "experiences_offered").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "neighbourhood_cleansed", "experiences_offered").limit(k)
    return top.groupBy("neighbourhood_cleansed").pivot("experiences_offered", EXPERIENCES).agg(F.first("n"))


LISTING_PRICE_BY_YEAR_SQL = f"""
WITH l AS (SELECT room_type, {PRICE_SQL} AS p, TRY_CAST(first_review AS DATE) AS d FROM listings)
SELECT room_type, CAST(year(d) AS INTEGER) AS year, count(*) AS listings, count(p) AS priced, avg(p) AS avg_price
FROM l WHERE d > DATE '2010-01-01' GROUP BY 1, 2
"""


def listing_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean parsed price per room type and year of first review, for reviews after 2010-01-01."""
    l = priced_listings(spark, data_dir).withColumn(
        "d", F.to_date(F.try_to_timestamp(F.btrim("first_review"), F.lit("yyyy-MM-dd"))))
    l = l.where(F.col("d") > F.lit("2010-01-01").cast("date"))
    return l.groupBy("room_type", F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("price_value").alias("priced"),
        F.avg("price_value").alias("avg_price"))


# ---------------------------------------------------------------------------
# Installs

DAILY_UNIQUE_DEVICES_SQL = """
WITH i AS (SELECT DISTINCT * FROM installs),
d AS (SELECT CAST(timezone('UTC', installation_date) AS DATE) AS ds, * FROM i),
k AS (SELECT ds, source, count(DISTINCT device_id) AS devices, count(*) AS installs, coalesce(sum(install_cost), 0) AS cost
      FROM d GROUP BY 1, 2
      UNION ALL
      SELECT ds, 'all', count(DISTINCT device_id), count(*), coalesce(sum(install_cost), 0) FROM d GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d),
src AS (SELECT DISTINCT source FROM d UNION SELECT 'all')
SELECT cal.ds, src.source, coalesce(devices, 0) AS devices, coalesce(installs, 0) AS installs,
       coalesce(cost, 0) AS cost
FROM cal CROSS JOIN src LEFT JOIN k ON k.ds = cal.ds AND k.source = src.source
"""


def daily_devices_frame(installs: DataFrame) -> DataFrame:
    """Distinct installing devices, installs and spend per UTC date and source, plus 'all'; zero-filled."""
    d = installs.withColumn("ds", utc_date("installation_date"))
    agg = [F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("installs"),
           F.coalesce(F.sum("install_cost"), F.lit(0.0)).alias("cost")]
    grouped = d.rollup("ds", "source").agg(*agg, F.grouping("source").alias("_g")).where(F.col("ds").isNotNull())
    grouped = grouped.withColumn("source", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("source"))).drop("_g")
    lo, hi = date_bounds(d, "ds")
    return fill_calendar(grouped, "ds", ["source"], ["devices", "installs", "cost"], lo, hi).select(
        "ds", "source", "devices", "installs", "cost")


def daily_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast input: distinct installing devices per day, in total and per source, with spend."""
    return daily_devices_frame(load(spark, data_dir, "installs", distinct=True))


INSTALL_ANOMALIES_SQL = """
WITH i AS (SELECT DISTINCT * FROM installs),
d AS (SELECT CAST(timezone('UTC', installation_date) AS DATE) AS ds, source, device_id FROM i),
k AS (SELECT source, ds, count(DISTINCT device_id) AS y FROM d GROUP BY 1, 2),
cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d),
s AS (SELECT cal.ds, src.source, coalesce(k.y, 0) AS y FROM cal CROSS JOIN (SELECT DISTINCT source FROM d) src
      LEFT JOIN k ON k.ds = cal.ds AND k.source = src.source),
q AS (SELECT *, count(y) OVER w5 AS c,
             quantile_cont(y, 0.25) OVER w5 AS q25, quantile_cont(y, 0.75) OVER w5 AS q75,
             lag(y) OVER (PARTITION BY source ORDER BY ds) AS prev
      FROM s WINDOW w5 AS (PARTITION BY source ORDER BY ds ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, CASE WHEN c = 5 THEN q75 + 4 * (q75 - q25) END AS up, CASE WHEN c = 5 THEN q25 - 4 * (q75 - q25) END AS lo FROM q),
m AS (SELECT *, avg(up) OVER w3 AS upper, avg(lo) OVER w3 AS lower
      FROM b WINDOW w3 AS (PARTITION BY source ORDER BY ds ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT source, ds, y, lower, upper, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE abs(1 - y / prev) END AS deviation
FROM m WHERE y > upper OR y < lower
"""


def install_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-range alerts on daily installing devices per acquisition source."""
    installs = load(spark, data_dir, "installs", distinct=True)
    d = installs.withColumn("ds", utc_date("installation_date"))
    daily = d.groupBy("source", "ds").agg(F.count_distinct("device_id").alias("y"))
    lo, hi = date_bounds(d, "ds")
    series = fill_calendar(daily, "ds", ["source"], ["y"], lo, hi)
    scored = M.iqr_anomalies(series, "ds", "y", ["source"], a=4.0, n=5)
    return scored.where("is_alert").select("source", "ds", "y", "lower", "upper", "deviation")
