WITH typed AS (
    SELECT entry_id, symbol,
           if(regexp_full_match(time_label, '\d{4}-\d\d-\d\d (0[1-9]|1[0-2]):[0-5]\d [AP]M'),
              try_strptime(time_label, '%Y-%m-%d %I:%M %p') - INTERVAL 330 MINUTE,
              NULL)::TIMESTAMPTZ AS run_ts,
           date_trunc('hour', run_ts) AS bar_ts,
           if(price > 0 AND isfinite(price), price, NULL) AS price,
           if(high_price > 0 AND isfinite(high_price), high_price, NULL) AS high_price,
           if(low_price > 0 AND isfinite(low_price), low_price, NULL) AS low_price,
           if(prediction IN ('LONG', 'SHORT', 'NONE'), prediction, NULL) AS prediction,
           if(isfinite(confidence) AND confidence BETWEEN 0 AND 100, round_even(confidence, 1), NULL)
               AS confidence
    FROM signal_log
)
SELECT *, run_ts IS NOT NULL AND price IS NOT NULL AND prediction IS NOT NULL AS is_valid FROM typed
