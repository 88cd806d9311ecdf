"""Reference SQL (DuckDB dialect) of the sales jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

# One row per transaction_id (copies of a transaction are identical rows).
DISTINCT_TRANSACTIONS = "SELECT DISTINCT * FROM shop_transactions"

CATEGORY_SALES_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS})
SELECT product_category, coalesce(sum(total_amount), 0) AS revenue, avg(total_amount) AS avg_amount,
       count(*) AS transactions, sum(quantity) AS units
FROM t GROUP BY product_category
"""

DAILY_SALES_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS})
SELECT CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, coalesce(sum(total_amount), 0) AS revenue,
       count(*) AS transactions
FROM t GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS}),
c AS (SELECT customer_id, coalesce(sum(total_amount), 0) AS total_spent, count(*) AS transactions FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spent,
       transactions
FROM c QUALIFY rank <= 10
"""

PAYMENT_MIX_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS}),
p AS (SELECT payment_method, coalesce(sum(total_amount), 0) AS revenue, count(*) AS transactions FROM t GROUP BY 1)
SELECT payment_method, revenue, transactions, revenue / sum(revenue) OVER () AS revenue_share FROM p
"""

AGE_GROUP_SALES_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS}),
b AS (SELECT CASE WHEN customer_age > 0 AND customer_age <= 25 THEN '18-25'
                  WHEN customer_age > 25 AND customer_age <= 35 THEN '26-35'
                  WHEN customer_age > 35 AND customer_age <= 45 THEN '36-45'
                  WHEN customer_age > 45 AND customer_age <= 55 THEN '46-55'
                  WHEN customer_age > 55 AND customer_age <= 100 THEN '56+' END AS age_group, total_amount FROM t)
SELECT age_group, sum(total_amount) AS revenue, avg(total_amount) AS avg_amount, count(*) AS transactions
FROM b WHERE age_group IS NOT NULL GROUP BY 1
"""

SALES_TOTALS_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS})
SELECT sum(total_amount) AS revenue, count(*) AS transactions, avg(total_amount) AS avg_amount,
       max(total_amount) AS max_amount, stddev_samp(total_amount) AS std_amount,
       count(DISTINCT customer_id) AS distinct_customers
FROM t
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS})
SELECT transaction_id, customer_id, purchased_at, total_amount FROM t
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = t.customer_id)
"""

IQR_OUTLIERS_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS}),
q AS (SELECT quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.75) AS q3 FROM t),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT transaction_id, total_amount, lower_bound, upper_bound FROM t, b
WHERE total_amount < lower_bound OR total_amount > upper_bound
"""
