WITH days AS (
    SELECT indicator_name, ymd, try_cast(ymd AS DATE) AS on_day, max(obs_value) AS obs_value
    FROM indicator_series
    WHERE regexp_full_match(ymd, '\d{4}-\d\d-\d\d') AND on_day >= DATE '0001-01-01'
      AND isfinite(obs_value) AND obs_value <> -99999999
    GROUP BY ALL
), pairs AS (
    SELECT d.*, p.ymd AS earlier_ymd, p.obs_value AS earlier_value, (d.on_day - p.on_day)::INT AS gap
    FROM days d ASOF LEFT JOIN days p ON p.indicator_name = d.indicator_name AND p.on_day < d.on_day
)
SELECT indicator_name, ymd, obs_value, if(gap <= 400, earlier_ymd, NULL) AS previous_ymd,
       if(gap <= 400, earlier_value, NULL) AS previous_value, if(gap <= 400, gap, NULL) AS gap_days
FROM pairs
