WITH files AS (
    SELECT file_id, symbol,
           list_filter(
               regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: line <> ''
           ) AS lines
    FROM history_files
), lines AS (
    SELECT file_id, symbol, string_split(lines[1], ',') AS header,
           string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM files
), fitting AS (
    SELECT *, trim(fields[1], ' ') AS time_text,
           list_transform(fields[2:], lambda field: if(
               regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(field AS DOUBLE), NULL
           )) AS numbers
    FROM lines
    WHERE line_no > 1 AND len(fields) = len(header)
), parsed AS (
    SELECT symbol, try_cast(time_text AS TIMESTAMPTZ) AS ts,
           numbers[list_position(header[2:], 'Open')] AS open_price,
           numbers[list_position(header[2:], 'High')] AS high_price,
           numbers[list_position(header[2:], 'Low')] AS low_price,
           numbers[list_position(header[2:], 'Close')] AS close_price,
           numbers[list_position(header[2:], 'Volume')] AS volume,
           file_id, line_no
    FROM fitting
    WHERE regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
)
SELECT * EXCLUDE (line_no)
FROM parsed
WHERE ts IS NOT NULL
  AND open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AND volume >= 0
  AND isfinite(greatest(open_price, high_price, low_price, close_price, volume))
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_id DESC, line_no DESC) = 1
