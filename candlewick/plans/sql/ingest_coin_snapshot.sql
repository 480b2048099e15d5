-- uses: market_records
WITH runs AS (
    SELECT CAST(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ)) AS DATE) AS run_date,
           strftime(min(timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ))), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
               AS _loaded_at
    FROM markets_payloads GROUP BY 1
)
SELECT m.coin_id, m.symbol, m.name, m.market_cap_rank, m.circulating_supply, m.total_supply, m.ath, m.ath_date,
       r._loaded_at
FROM market_records m
JOIN runs r ON CAST(timezone('UTC', CAST(m.fetched_at AS TIMESTAMPTZ)) AS DATE) = r.run_date
