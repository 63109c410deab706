-- reads: clean_bar_series, quote_returns
SELECT bars.symbol, bars.ts,
       spy.ts AS spy_ts, coalesce(spy.quote_return, 0) AS spy_return,
       dxy.ts AS dxy_ts, coalesce(dxy.quote_return, 0) AS dxy_return
FROM clean_bar_series bars
ASOF LEFT JOIN (FROM quote_returns WHERE ticker = 'SPY') spy ON bars.ts >= spy.ts
ASOF LEFT JOIN (FROM quote_returns WHERE ticker = 'DX-Y.NYB') dxy ON bars.ts >= dxy.ts
