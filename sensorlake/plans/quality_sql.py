"""Reference SQL (DuckDB dialect) of the account quality jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

# The basic and strict email formats.
BASIC_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
STRICT_EMAIL = r"^[a-zA-Z0-9][a-zA-Z0-9._%+-]{0,63}@[a-zA-Z0-9][a-zA-Z0-9.-]{0,62}\.[a-zA-Z]{2,6}$"

TOP_TEXT_VALUES_SQL = """
WITH l AS (SELECT 'name' AS column_name, name AS value FROM accounts
           UNION ALL SELECT 'email', email FROM accounts UNION ALL SELECT 'city', city FROM accounts),
c AS (SELECT column_name, value, count(*) AS occurrences FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, value) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY column_name) AS distinct_count FROM c)
SELECT column_name, rank, value, occurrences, distinct_count FROM r WHERE rank <= 5
"""

MISSING_PATTERNS_SQL = """
WITH p AS (SELECT coalesce(nullif(concat_ws(',',
             CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN name IS NULL THEN 'name' END,
             CASE WHEN email IS NULL THEN 'email' END, CASE WHEN age IS NULL THEN 'age' END,
             CASE WHEN city IS NULL THEN 'city' END, CASE WHEN registration_date IS NULL THEN 'registration_date' END,
             CASE WHEN last_purchase_date IS NULL THEN 'last_purchase_date' END,
             CASE WHEN total_spent IS NULL THEN 'total_spent' END), ''), 'none') AS pattern FROM accounts),
c AS (SELECT pattern, count(*) AS rows FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, pattern) AS INTEGER) AS rank, pattern, rows,
       rows / (SELECT count(*) FROM accounts) AS share
FROM c QUALIFY rank <= 10
"""

ROW_COMPLETENESS_SQL = """
WITH r AS (SELECT 100.0 * ((customer_id IS NOT NULL)::INT + (name IS NOT NULL)::INT + (email IS NOT NULL)::INT
                  + (age IS NOT NULL)::INT + (city IS NOT NULL)::INT + (registration_date IS NOT NULL)::INT
                  + (last_purchase_date IS NOT NULL)::INT + (total_spent IS NOT NULL)::INT) / 8 AS completeness_pct
           FROM accounts)
SELECT completeness_pct, count(*) AS rows FROM r GROUP BY 1
"""

ACCOUNT_DUPLICATES_SQL = """
SELECT (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS exact_duplicates,
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM accounts)) AS key_duplicates,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM accounts GROUP BY email HAVING count(*) > 1)) AS email_duplicates,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM accounts GROUP BY name HAVING count(*) > 1)) AS name_duplicates
"""

EMAIL_VALIDATION_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_emails,
       count(*) FILTER (WHERE regexp_full_match(email, '{BASIC_EMAIL}')) AS basic_valid,
       count(*) FILTER (WHERE regexp_full_match(email, '{STRICT_EMAIL}')) AS strict_valid,
       100.0 * count(*) FILTER (WHERE regexp_full_match(email, '{BASIC_EMAIL}')) / count(email) AS basic_rate,
       100.0 * count(*) FILTER (WHERE regexp_full_match(email, '{STRICT_EMAIL}')) / count(email) AS strict_rate
FROM accounts
"""

INVALID_EMAIL_CLASSES_SQL = f"""
WITH b AS (SELECT email, split_part(email, '@', 2) AS dom FROM accounts
           WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{BASIC_EMAIL}')),
c AS (SELECT CASE WHEN strpos(email, '@') = 0 THEN 'Missing @'
                  WHEN length(email) - length(replace(email, '@', '')) > 1 THEN 'Multiple @'
                  WHEN strpos(dom, '.') = 0 THEN 'Missing TLD'
                  WHEN NOT regexp_matches(dom, '[^.]\\.[^.]') THEN 'Missing domain'
                  ELSE 'Other' END AS defect FROM b)
SELECT defect, count(*) AS emails FROM c GROUP BY 1
"""

ACCOUNT_RULE_VIOLATIONS_SQL = f"""
SELECT customer_id, list_filter([
         CASE WHEN age IS NULL OR age <= 0 OR age > 110 THEN 'invalid_age' END,
         CASE WHEN registration_date > TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'future_registration' END,
         CASE WHEN email IS NULL THEN 'missing_email' END,
         CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '{BASIC_EMAIL}') THEN 'invalid_email' END,
         CASE WHEN last_purchase_date < registration_date THEN 'purchase_before_registration' END],
         lambda x: x IS NOT NULL) AS violations
FROM accounts
WHERE age IS NULL OR age <= 0 OR age > 110 OR registration_date > TIMESTAMPTZ '2025-06-01 00:00:00+00'
   OR email IS NULL OR NOT regexp_full_match(email, '{BASIC_EMAIL}') OR last_purchase_date < registration_date
"""

IMPUTE_ACCOUNTS_SQL = """
WITH m AS (SELECT median(age) AS age_m, median(total_spent) AS spent_m FROM accounts),
fn AS (SELECT name AS v FROM accounts WHERE name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
fe AS (SELECT email AS v FROM accounts WHERE email IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
fc AS (SELECT city AS v FROM accounts WHERE city IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT customer_id, coalesce(name, (SELECT v FROM fn)) AS name, coalesce(email, (SELECT v FROM fe)) AS email,
       coalesce(age, age_m) AS age, coalesce(city, (SELECT v FROM fc)) AS city,
       coalesce(total_spent, spent_m) AS total_spent
FROM accounts, m
"""

IMPUTATION_CANDIDATES_SQL = """
WITH nulls AS (SELECT count(*) - count(age) AS age, count(*) - count(total_spent) AS total_spent,
                      count(*) - count(name) AS name, count(*) - count(email) AS email, count(*) - count(city) AS city
               FROM accounts),
num AS (SELECT 'age' AS column_name, 'mean' AS strategy, avg(age) AS fill_number FROM accounts
        UNION ALL SELECT 'age', 'median', median(age) FROM accounts
        UNION ALL SELECT 'age', 'most_frequent', (SELECT age FROM accounts WHERE age IS NOT NULL GROUP BY 1
                                                  ORDER BY count(*) DESC, age LIMIT 1)
        UNION ALL SELECT 'total_spent', 'mean', avg(total_spent) FROM accounts
        UNION ALL SELECT 'total_spent', 'median', median(total_spent) FROM accounts
        UNION ALL SELECT 'total_spent', 'most_frequent', (SELECT total_spent FROM accounts WHERE total_spent IS NOT NULL
                                                          GROUP BY 1 ORDER BY count(*) DESC, total_spent LIMIT 1)),
txt AS (SELECT 'name' AS column_name, (SELECT name FROM accounts WHERE name IS NOT NULL GROUP BY 1
                                       ORDER BY count(*) DESC, name LIMIT 1) AS fill_text
        UNION ALL SELECT 'email', (SELECT email FROM accounts WHERE email IS NOT NULL GROUP BY 1
                                   ORDER BY count(*) DESC, email LIMIT 1)
        UNION ALL SELECT 'city', (SELECT city FROM accounts WHERE city IS NOT NULL GROUP BY 1
                                  ORDER BY count(*) DESC, city LIMIT 1)),
c AS (SELECT column_name, strategy, fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM num
      UNION ALL SELECT column_name, 'most_frequent', CAST(NULL AS DOUBLE), fill_text FROM txt),
n AS (SELECT unnest(['age', 'total_spent', 'name', 'email', 'city']) AS column_name,
             unnest([age, total_spent, name, email, city]) AS cells_filled FROM nulls)
SELECT c.*, n.cells_filled FROM c JOIN n USING (column_name) WHERE n.cells_filled > 0
"""

# Type names in Spark's terms for the account column types.
_SPARK_TYPE = """CASE t WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                   WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int' ELSE lower(t) END"""

COLUMN_PROFILE_SQL = f"""
WITH n AS (SELECT count(*) AS rows FROM accounts),
c AS (
  SELECT 'customer_id' AS column_name, (SELECT typeof(customer_id) FROM accounts LIMIT 1) AS t,
         count(*) - count(customer_id) AS null_count, count(customer_id) AS non_null_count,
         count(DISTINCT customer_id) AS distinct_count FROM accounts
  UNION ALL SELECT 'name', (SELECT typeof(name) FROM accounts LIMIT 1), count(*) - count(name), count(name),
         count(DISTINCT name) FROM accounts
  UNION ALL SELECT 'email', (SELECT typeof(email) FROM accounts LIMIT 1), count(*) - count(email), count(email),
         count(DISTINCT email) FROM accounts
  UNION ALL SELECT 'age', (SELECT typeof(age) FROM accounts LIMIT 1), count(*) - count(age), count(age),
         count(DISTINCT age) FROM accounts
  UNION ALL SELECT 'city', (SELECT typeof(city) FROM accounts LIMIT 1), count(*) - count(city), count(city),
         count(DISTINCT city) FROM accounts
  UNION ALL SELECT 'registration_date', (SELECT typeof(registration_date) FROM accounts LIMIT 1),
         count(*) - count(registration_date), count(registration_date), count(DISTINCT registration_date) FROM accounts
  UNION ALL SELECT 'last_purchase_date', (SELECT typeof(last_purchase_date) FROM accounts LIMIT 1),
         count(*) - count(last_purchase_date), count(last_purchase_date), count(DISTINCT last_purchase_date) FROM accounts
  UNION ALL SELECT 'total_spent', (SELECT typeof(total_spent) FROM accounts LIMIT 1),
         count(*) - count(total_spent), count(total_spent), count(DISTINCT total_spent) FROM accounts)
SELECT column_name, {_SPARK_TYPE} AS data_type, null_count, non_null_count, 100.0 * null_count / rows AS null_pct,
       distinct_count
FROM c, n
"""

# Findings of the account and transaction audit (as_of 2025-06-01), zero counts included.
DATA_QUALITY_AUDIT_SQL = f"""
WITH q AS (SELECT quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.75) AS q3 FROM shop_transactions)
SELECT 'accounts' AS table_name, 'duplicate_row' AS "check", '' AS column_name,
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS failing_rows
UNION ALL SELECT 'accounts', 'duplicate_key', 'customer_id',
       (SELECT count(*) FROM accounts) - (SELECT count(DISTINCT customer_id) FROM accounts)
UNION ALL SELECT 'accounts', 'bad_email', 'email',
       (SELECT count(*) FROM accounts WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{BASIC_EMAIL}'))
UNION ALL SELECT 'accounts', 'bad_age', 'age', (SELECT count(*) FROM accounts WHERE age IS NULL OR age <= 0 OR age > 110)
UNION ALL SELECT 'accounts', 'future_date', 'registration_date',
       (SELECT count(*) FROM accounts WHERE registration_date > TIMESTAMPTZ '2025-06-01 00:00:00+00')
UNION ALL SELECT 'shop_transactions', 'duplicate_row', '',
       (SELECT count(*) FROM shop_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transactions))
UNION ALL SELECT 'shop_transactions', 'duplicate_key', 'transaction_id',
       (SELECT count(*) FROM shop_transactions) - (SELECT count(DISTINCT transaction_id) FROM shop_transactions)
UNION ALL SELECT 'shop_transactions', 'orphan', 'customer_id',
       (SELECT count(*) FROM shop_transactions t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = t.customer_id))
UNION ALL SELECT 'shop_transactions', 'outlier', 'total_amount',
       (SELECT count(*) FROM shop_transactions, q
        WHERE total_amount < q1 - 1.5 * (q3 - q1) OR total_amount > q3 + 1.5 * (q3 - q1))
UNION ALL SELECT 'accounts', 'null', 'customer_id', count(*) - count(customer_id) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'name', count(*) - count(name) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'email', count(*) - count(email) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'age', count(*) - count(age) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'city', count(*) - count(city) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'registration_date', count(*) - count(registration_date) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'last_purchase_date', count(*) - count(last_purchase_date) FROM accounts
UNION ALL SELECT 'accounts', 'null', 'total_spent', count(*) - count(total_spent) FROM accounts
UNION ALL SELECT 'shop_transactions', 'null', 'transaction_id', count(*) - count(transaction_id) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'customer_id', count(*) - count(customer_id) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'product_category', count(*) - count(product_category) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'product_price', count(*) - count(product_price) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'quantity', count(*) - count(quantity) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'purchased_at', count(*) - count(purchased_at) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'customer_age', count(*) - count(customer_age) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'customer_city', count(*) - count(customer_city) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'payment_method', count(*) - count(payment_method) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'merchant', count(*) - count(merchant) FROM shop_transactions
UNION ALL SELECT 'shop_transactions', 'null', 'total_amount', count(*) - count(total_amount) FROM shop_transactions
"""
