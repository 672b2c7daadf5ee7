"""Declared schemas of the input tables.

Every reader passes one of these to Spark, so a file with an unexpected type
fails loudly instead of being inferred differently from day to day, and
``event_date`` stays ``yyyyMMdd`` text rather than becoming an integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])

ITEM = T.StructType(
    [
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("user_ltv", T.StructType([T.StructField("revenue", T.DoubleType())])),
        T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

GAME_PAYMENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("revenue_amount_usd", T.DecimalType(18, 2)),
    ]
)

GAME_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("has_older_device_model", T.BooleanType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("weekly_play_hours", T.StringType()),
    ]
)

PRODUCT_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

FB_CAMPAIGNS = T.StructType(
    [T.StructField("campaign_id", T.StringType()), T.StructField("campaign_name", T.StringType())]
)

FB_ADSETS = T.StructType([T.StructField("adset_id", T.StringType()), T.StructField("adset_name", T.StringType())])

AD_MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]

FB_ADS_DAILY = T.StructType(
    [
        T.StructField("ad_date", T.DateType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("adset_id", T.StringType()),
        T.StructField("url_parameters", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in AD_MEASURES]
)

GOOGLE_ADS_DAILY = T.StructType(
    [
        T.StructField("ad_date", T.DateType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("adset_name", T.StringType()),
        T.StructField("url_parameters", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in AD_MEASURES]
)

RETAIL_CUSTOMERS = T.StructType(
    [
        T.StructField("lylty_card_nbr", T.LongType()),
        T.StructField("lifestage", T.StringType()),
        T.StructField("premium_customer", T.StringType()),
    ]
)

RETAIL_TXNS = T.StructType(
    [
        T.StructField("txn_date", T.LongType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("lylty_card_nbr", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("prod_nbr", T.LongType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("prod_qty", T.LongType()),
        T.StructField("tot_sales", T.DoubleType()),
    ]
)

BUSINESS_REVIEWS = T.StructType(
    [
        T.StructField("business_id", T.LongType()),
        T.StructField("business_name", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "game_payments": GAME_PAYMENTS,
    "game_users": GAME_USERS,
    "product_events": PRODUCT_EVENTS,
    "fb_campaigns": FB_CAMPAIGNS,
    "fb_adsets": FB_ADSETS,
    "fb_ads_daily": FB_ADS_DAILY,
    "google_ads_daily": GOOGLE_ADS_DAILY,
    "retail_customers": RETAIL_CUSTOMERS,
    "retail_txns": RETAIL_TXNS,
    "business_reviews": BUSINESS_REVIEWS,
}
