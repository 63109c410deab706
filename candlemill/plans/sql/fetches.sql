SELECT *,
       coalesce(json_valid(payload) AND regexp_full_match(
           regexp_replace(payload, '\s|null', '', 'g'), '\[(\[[-+.,0-9eE]*\],?)*\]'), false) AS worked,
       row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM candle_payloads)
