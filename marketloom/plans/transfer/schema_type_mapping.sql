WITH catalog AS (
    SELECT file_path, line_no, string_split(line_text, chr(9)) AS cells, lower(cells[3]) AS kind,
           [CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN try_cast(c AS BIGINT) END FOR c IN cells] AS n
    FROM landing_lines WHERE folder = 'catalog' AND file_path LIKE '%.tsv' AND line_no > 1
)
SELECT file_path, line_no, cells[1] AS table_name, coalesce(cells[2], '') AS column_name,
       CASE WHEN kind IN ('varchar', 'nvarchar') AND n[4] BETWEEN 1 AND 65535 THEN 'VARCHAR(' || n[4] || ')'
            WHEN kind IN ('char', 'nchar') THEN if(n[4] BETWEEN 1 AND 255, 'CHAR(' || n[4] || ')', 'CHAR')
            WHEN kind IN ('decimal', 'numeric')
            THEN if(n[5] > 0 AND n[6] >= 0, 'DECIMAL(' || n[5] || ',' || n[6] || ')', 'DECIMAL')
            WHEN kind IN ('int', 'bigint', 'smallint', 'tinyint', 'float', 'datetime', 'date', 'time',
                          'timestamp', 'binary', 'varbinary') THEN upper(kind)
            ELSE coalesce(MAP {'bit': 'BOOLEAN', 'real': 'FLOAT', 'money': 'DECIMAL(19,4)',
                               'smallmoney': 'DECIMAL(10,4)', 'datetime2': 'DATETIME', 'smalldatetime': 'DATETIME',
                               'image': 'LONGBLOB', 'uniqueidentifier': 'VARCHAR(36)'}[kind], 'TEXT')
       END AS target_type
FROM catalog
