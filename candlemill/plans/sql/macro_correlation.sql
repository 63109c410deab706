-- reads: price_returns, quote_returns
WITH pairs AS (
    SELECT symbol, ticker,
           if(quote_return IS NULL, NULL, return_1h) AS x, if(return_1h IS NULL, NULL, quote_return) AS y
    FROM (SELECT *, unnest(['SPY', 'DX-Y.NYB']) AS ticker FROM price_returns)
    LEFT JOIN quote_returns USING (ticker, ts)
)
SELECT symbol, ticker, count(x) AS pair_count, count(x) / count(*) AS match_share,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY symbol, ticker
