-- reads: paper_trades
WITH trades AS (
    SELECT *, regexp_extract(symbol, '(?s)/(.*)', 1) AS quote_asset
    FROM paper_trades WHERE setting_name = 'default'
), days AS (
    SELECT DISTINCT quote_asset, ts::DATE AS value_date
    FROM clean_bar_series JOIN (SELECT DISTINCT symbol, quote_asset FROM trades) USING (symbol)
), held AS (
    SELECT *, coalesce(exit_ts::DATE > value_date, true) AS is_open
    FROM days JOIN trades USING (quote_asset)
    WHERE ts::DATE <= value_date
), valued AS (
    SELECT quote_asset, value_date, count(*) FILTER (is_open) AS open_trades,
           sum(if(is_open, quantity * buying_price, 0)) AS invested,
           sum(if(is_open, quantity * (close_price - buying_price), 0)) AS open_profit,
           sum(if(is_open, 0, profit)) AS realized_profit
    FROM held ASOF JOIN clean_bar_series b
        ON b.symbol = held.symbol AND (value_date + 1)::TIMESTAMPTZ > b.ts
    GROUP BY quote_asset, value_date
)
SELECT *, realized_profit + open_profit AS equity,
       greatest(max(equity) OVER (PARTITION BY quote_asset ORDER BY value_date), 0) - equity
           AS drawdown
FROM valued
