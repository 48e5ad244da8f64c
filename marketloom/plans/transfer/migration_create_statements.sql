WITH catalog AS (
    SELECT file_path, line_no, string_split(line_text, chr(9)) AS cells, lower(trim(cells[3])) AS kind,
           [CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN try_cast(c AS BIGINT) END FOR c IN cells] AS n
    FROM landing_lines WHERE folder = 'catalog' AND file_path LIKE '%.tsv' AND line_no > 1
), typed AS (
    SELECT file_path, line_no, cells[1] AS table_name, coalesce(cells[2], '') AS column_name,
           CASE WHEN kind IN ('varchar', 'nvarchar', 'char', 'nchar') AND n[4] BETWEEN 1 AND 255
                THEN 'VARCHAR(' || n[4] || ')'
                WHEN kind IN ('binary', 'varbinary')
                THEN if(n[4] BETWEEN 1 AND 255, 'VARBINARY(' || n[4] || ')', 'LONGBLOB')
                WHEN kind IN ('decimal', 'numeric') AND coalesce(n[5], 0) <= 0 THEN 'DECIMAL(18,0)'
                WHEN kind IN ('decimal', 'numeric') AND n[5] <= 65 AND coalesce(n[6], 0) BETWEEN 0 AND 30
                THEN 'DECIMAL(' || greatest(n[5], n[6]) || ',' || coalesce(n[6], 0) || ')'
                WHEN kind IN ('int', 'bigint', 'smallint', 'date') THEN upper(kind)
                WHEN kind IN ('datetime', 'datetime2', 'smalldatetime') THEN 'DATETIME(6)'
                ELSE coalesce(MAP {'bit': 'BOOLEAN', 'tinyint': 'TINYINT UNSIGNED', 'real': 'FLOAT', 'float': 'DOUBLE',
                                   'money': 'DECIMAL(19,4)', 'smallmoney': 'DECIMAL(10,4)', 'time': 'TIME(6)',
                                   'timestamp': 'VARBINARY(8)', 'rowversion': 'VARBINARY(8)',
                                   'image': 'LONGBLOB', 'uniqueidentifier': 'VARCHAR(36)'}[kind], 'LONGTEXT')
           END AS target_type
    FROM catalog
), listed AS (
    SELECT * FROM typed WHERE table_name <> '' AND column_name <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path, table_name, lower(column_name))
)
SELECT file_path, table_name, count(*) AS column_count,
       'CREATE TABLE `' || replace(table_name, '`', '``') || '` ('
           || string_agg('`' || replace(column_name, '`', '``') || '` ' || target_type, ', ' ORDER BY line_no)
           || ')' AS statement,
       CASE WHEN count(*) > 4096 THEN 'more than 4096 columns' END AS problem
FROM listed
GROUP BY file_path, table_name
