-- uses: usable_updates
WITH stated AS (
    SELECT *, date_trunc('month', release_month) AS release
    FROM usable_updates
    WHERE rental_price_index > 0
    QUALIFY row_number() OVER (
        PARTITION BY region, date_id, release
        ORDER BY release_month DESC, landed_at DESC, update_id DESC) = 1
), changed AS (
    SELECT date_diff('month', own.period, own.release) AS age_months,
           100 * (own.rental_price_index / past.rental_price_index - 1) AS change
    FROM stated own
    ASOF JOIN stated past
        ON own.region = past.region AND own.date_id = past.date_id AND own.release > past.release
)
SELECT CAST(age_months AS INTEGER) AS age_months, count(*) AS restated,
       count(*) FILTER (change != 0 AND abs(change) <= 25) AS revised,
       count(*) FILTER (abs(change) > 25) AS slips,
       avg(change) FILTER (abs(change) <= 25) AS mean_change_pct,
       avg(abs(change)) FILTER (abs(change) <= 25) AS mean_size_pct
FROM changed
GROUP BY ALL
