-- Missing daily reach filled with the next known reach of the same ad set.
SELECT f.adset_id, f.ad_date, f.reach,
       coalesce(f.reach, (
           SELECT min(g.reach) FROM fb_ads_daily g
           WHERE g.adset_id = f.adset_id AND g.reach IS NOT NULL
             AND g.ad_date = (SELECT min(h.ad_date) FROM fb_ads_daily h
                              WHERE h.adset_id = f.adset_id AND h.reach IS NOT NULL AND h.ad_date >= f.ad_date)
       )) AS reach_filled
FROM fb_ads_daily f
