-- The macro returns of the table that the caller provides as "bars".
-- reads: quote_returns
SELECT bars.symbol, bars.ts,
       coalesce(last_value(spy.quote_return IGNORE NULLS) OVER so_far, 0) AS spy_return,
       coalesce(last_value(dxy.quote_return IGNORE NULLS) OVER so_far, 0) AS dxy_return
FROM bars
LEFT JOIN quote_returns spy ON spy.ticker = 'SPY' AND spy.ts = bars.ts
LEFT JOIN quote_returns dxy ON dxy.ticker = 'DX-Y.NYB' AND dxy.ts = bars.ts
WINDOW so_far AS (PARTITION BY symbol ORDER BY bars.ts)
