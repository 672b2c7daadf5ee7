-- One row per '&'-separated URL parameter of each ad report row.
WITH r AS (
    SELECT 'facebook' AS source, ad_date, url_parameters FROM fb_ads_daily
    UNION ALL
    SELECT 'google', ad_date, url_parameters FROM google_ads_daily
), p AS (
    SELECT source, ad_date, url_parameters,
           unnest(generate_series(1, len(string_split(url_parameters, '&')))) AS position
    FROM r WHERE url_parameters IS NOT NULL AND url_parameters <> ''
), q AS (
    SELECT source, ad_date, url_parameters, CAST(position AS INTEGER) AS position,
           string_split(url_parameters, '&')[position] AS piece
    FROM p
)
SELECT source, ad_date, url_parameters, position, piece,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS param_key,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS param_value
FROM q
