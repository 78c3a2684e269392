-- One row per day between the first and last order date (UTC), keyed yyyyMMdd.
WITH t AS (
    SELECT timezone('UTC', created_at)::DATE AS d FROM shop_orders
    UNION ALL SELECT timezone('UTC', order_time)::DATE FROM market_orders
),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date FROM t)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key,
       date,
       year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter,
       month(date)::INTEGER AS month,
       day(date)::INTEGER AS day_of_month,
       isodow(date)::INTEGER AS day_of_week,
       isodow(date) IN (6, 7) AS is_weekend,
       monthname(date) AS month_name
FROM days
