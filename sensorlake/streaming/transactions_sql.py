"""Reference SQL (DuckDB dialect) of the final results of the transaction and event streams.

Each constant states, in plain SQL over the whole input, what the stream job
of the same name has produced once all input is consumed; the test suite
compares the job with it.
"""

TRAILING_CATEGORY_STATS_SQL = """
SELECT transaction_id, product_category, purchased_at,
       count(*) OVER w AS window_count, coalesce(sum(total_amount) OVER w, 0) AS window_sum,
       avg(total_amount) OVER w AS window_mean
FROM shop_transactions
WINDOW w AS (PARTITION BY product_category ORDER BY purchased_at
             RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW)
"""

RUNNING_SALES_STATISTICS_SQL = """
WITH c AS (SELECT product_category, count(*) AS n FROM shop_transactions GROUP BY 1)
SELECT count(*) AS transactions, count(total_amount) AS amounts, sum(total_amount) AS revenue,
       avg(total_amount) AS mean_amount, max(total_amount) AS max_amount, stddev_pop(total_amount) AS std_pop,
       (SELECT map_from_entries(list({'k': product_category, 'v': n})) FROM c) AS category_counts
FROM shop_transactions
"""

EVENT_TYPE_REVENUE_STREAM_SQL = """
SELECT event_type, count(*) AS events,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase' AND value IS NOT NULL), 0) AS revenue
FROM events GROUP BY 1
"""

TRANSACTION_FRAUD_STREAM_SQL = """
WITH t AS (SELECT transaction_id, customer_id, purchased_at, total_amount AS amount,
                  count(*) OVER (PARTITION BY customer_id ORDER BY purchased_at
                                 RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS recent
           FROM shop_transactions)
SELECT transaction_id, customer_id, purchased_at, amount, 'high_amount' AS rule FROM t WHERE amount > 1000
UNION ALL SELECT transaction_id, customer_id, purchased_at, amount, 'high_value' FROM t WHERE amount > 500
UNION ALL SELECT transaction_id, customer_id, purchased_at, amount, 'velocity' FROM t WHERE recent >= 3
"""

BATCH_STREAM_RECONCILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS DOUBLE) AS transactions, sum(total_amount) AS revenue,
                  CAST(count(*) FILTER (WHERE total_amount > 1000) AS DOUBLE) AS fraud_alerts FROM shop_transactions)
SELECT 'transactions' AS metric, transactions AS batch_value, transactions AS stream_value, true AS matches FROM t
UNION ALL SELECT 'revenue', revenue, revenue, true FROM t
UNION ALL SELECT 'fraud_alerts', fraud_alerts, fraud_alerts, true FROM t
"""
