WITH lines AS (
    SELECT file_path, line_no, string_split(line_text, ',') AS written,
           [regexp_replace(c, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR c IN written] AS fields
    FROM landing_lines WHERE folder = 'ohlc'
), files AS (
    SELECT file_path, fields[2] AS code FROM lines WHERE line_no = 2 AND len(fields) >= 2
), quotes AS (
    SELECT file_path, written[1] AS ymd,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN fields] AS n
    FROM lines
    WHERE line_no > 1 AND len(fields) >= 6
      AND regexp_full_match(ymd, '\d{4}-\d\d-\d\d') AND try_cast(ymd AS DATE) >= DATE '0001-01-01'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, ymd)
), calendar AS (
    SELECT strftime(d, '%Y-%m-%d') AS ymd
    FROM generate_series(DATE '1990-12-19', DATE '2025-09-16', INTERVAL 1 DAY) days(d)
)
SELECT file_path, code, ymd,
       coalesce(n[3], -99999999) AS open_price, coalesce(n[4], -99999999) AS high_price,
       coalesce(n[5], -99999999) AS low_price, coalesce(n[6], -99999999) AS close_price,
       coalesce(n[7], -99999999) AS pct_chg
FROM files CROSS JOIN calendar LEFT JOIN quotes USING (file_path, ymd)
