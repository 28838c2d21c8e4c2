-- Each message once, with its fields, whether its line fits, and if not, why.
WITH cut AS (
    SELECT DISTINCT *, [nullif(part, '') FOR part IN string_split(raw_line, '|')] AS fields
    FROM intake
), cell AS (
    SELECT message_id, position, column_name, kind, fields[position] AS text
    FROM cut JOIN declared_column ON table_name = target_table
), checked AS (
    SELECT message_id, count(*) AS width,
        arg_min(column_name, position) FILTER (WHERE NOT CASE kind
            WHEN 'bigint' THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'int' THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INT) IS NOT NULL
            WHEN 'boolean' THEN text SIMILAR TO '[tT]([rR][uU][eE])?|[fF]([aA][lL][sS][eE])?'
            WHEN 'time' THEN text SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])'
        END AND text IS NOT NULL) AS bad_column
    FROM cell
    GROUP BY message_id
)
SELECT cut.*, bad_column,
       CASE WHEN width IS NULL THEN 'unknown_table'
            WHEN raw_line IS NULL THEN 'null_line'
            WHEN len(fields) <> width THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
       END AS reason,
       reason IS NULL AS fits,
       CASE WHEN fits THEN try_cast(fields[1] AS BIGINT) END AS row_key
FROM cut LEFT JOIN checked USING (message_id)
