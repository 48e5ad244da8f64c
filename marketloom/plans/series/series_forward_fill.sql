WITH days AS (
    SELECT indicator_name, ymd, max(obs_value) FILTER (isfinite(obs_value) AND obs_value <> -99999999) AS own
    FROM indicator_series GROUP BY ALL
)
SELECT d.indicator_name, d.ymd, coalesce(v.own, -99999999) AS obs_value, coalesce(v.ymd < d.ymd, false) AS was_filled
FROM days d
ASOF LEFT JOIN (SELECT * FROM days WHERE own IS NOT NULL) v ON v.indicator_name = d.indicator_name AND v.ymd <= d.ymd
