"""Ad reporting jobs: reference SQL where it states the result, a plain Python decoder elsewhere."""

import re
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from revlens.plans import marketing
from revlens.plans.sql import load
from tests.conftest import DATASETS, check_against_sql, data_dir, duck

CASES = [
    ("split_url_parameters", marketing.run_split_url_parameters),
    ("backfill", marketing.run_backfill),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, run, dataset):
    df = check_against_sql(spark, run, load(name), dataset, tol=1e-6)
    assert df.count() > 0


def plain_decode(text):
    """Straightforward percent decoder: %XX to bytes, '+' and stray '%' kept, UTF-8 with replacement."""
    if text is None:
        return None
    out = bytearray()
    i = 0
    while i < len(text):
        if text[i] == "%" and re.fullmatch(r"[0-9A-Fa-f]{2}", text[i + 1:i + 3] or ""):
            out += unquote_to_bytes(text[i:i + 3])
            i += 3
        else:
            out += text[i].encode("utf-8")
            i += 1
    return out.decode("utf-8", "replace")


def test_decoder_examples(spark):
    from pyspark.sql import functions as F
    from revlens.functions import percent_decode

    # Made-up strings: valid UTF-8, '+', stray '%', and invalid byte sequences.
    texts = ["%D0%BA%D0%B8%D1%97%D0%B2", "a+b%20c", "5%+x%41%zz", None, "%C3%28x%ff", "%e2%82", "", "%", "%4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(percent_decode(F.col("t")).alias("d")).collect()]
    assert got == [plain_decode(t) for t in texts]
    assert got[:4] == ["київ", "a+b c", "5%+xA%zz", None]


@pytest.mark.parametrize("dataset", DATASETS)
def test_campaign_tags_match_plain_decoder(spark, dataset):
    base = data_dir(dataset)
    rows = marketing.run_campaign_tags(spark, base).collect()
    _, urls = duck("SELECT url_parameters FROM fb_ads_daily UNION ALL SELECT url_parameters FROM google_ads_daily", base)
    assert len(rows) == len(urls)
    pattern = re.compile(r"utm_campaign=([^&#$]+)")
    matches = [(u, pattern.search(u) if u is not None else None) for (u,) in urls]
    want = sorted(((u, m.group(1) if m else None) for u, m in matches), key=str)
    assert sorted(((r.url_parameters, r.raw_tag) for r in rows), key=str) == want
    for r in rows:
        assert r.tag == plain_decode(r.raw_tag)
        assert r.tag_lower == (None if r.tag is None else r.tag.lower())
    assert any(r.tag != r.raw_tag for r in rows if r.raw_tag)


@pytest.mark.parametrize("dataset", DATASETS)
def test_decode_url_column_matches_plain_decoder(spark, dataset):
    base = data_dir(dataset)
    rows = marketing.run_decode_url_column(spark, base).collect()
    _, n = duck("SELECT count(*) FROM web_events", base)
    assert len(rows) == n[0][0]
    for r in rows:
        assert r.decoded == plain_decode(r.page_location)


def test_ad_performance_adds_up_a_worked_case(spark):
    measures = "spend long, impressions long, reach long, clicks long, leads long, value long"
    fb = spark.createDataFrame(
        [  # made-up ads: a repeated row, a row without measures, and one whose ad set is unknown
            ("2026-01-01", "1", "10", "utm_campaign=spring&x=1", 100, 1000, 900, 10, 1, 300),
            ("2026-01-01", "1", "10", "utm_campaign=spring&x=1", 100, 1000, 900, 10, 1, 300),
            ("2026-01-01", "1", "10", "utm_campaign=nan", None, None, None, None, None, None),
            ("2026-01-01", "1", "99", "utm_campaign=spring", 5, 5, 5, 5, 5, 5),
        ],
        f"ad_date string, campaign_id string, adset_id string, url_parameters string, {measures}",
    ).withColumn("ad_date", F.col("ad_date").cast("date"))
    google = spark.createDataFrame(
        [("2026-01-01", "Sale", "set", "utm_campaign=spring", 100, 1000, 0, 10, 0, 100)],
        f"ad_date string, campaign_name string, adset_name string, url_parameters string, {measures}",
    ).withColumn("ad_date", F.col("ad_date").cast("date"))
    adsets = spark.createDataFrame([("10", "set")], "adset_id string, adset_name string")
    campaigns = spark.createDataFrame([("1", "Sale")], "campaign_id string, campaign_name string")
    got = {r.tag: r for r in marketing.ad_performance(fb, adsets, campaigns, google).collect()}
    assert set(got) == {"spring", None}
    spring = got["spring"]
    assert (spring.spend, spring.impressions, spring.clicks, spring.value) == (200, 2000, 20, 400)
    assert (spring.ctr, spring.cpc, spring.cpm, spring.romi) == (1.0, 10.0, 100.0, 1.0)
    assert got[None].spend == 0 and got[None].ctr is None
