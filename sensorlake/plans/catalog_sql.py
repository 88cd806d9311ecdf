"""Reference SQL (DuckDB dialect) of the store catalog jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

CATALOG_SNAPSHOT_SQL = """
WITH ok AS (
  SELECT response_id, app_id, fetched_at, json_extract(body, '$."' || CAST(app_id AS VARCHAR) || '"') AS e
  FROM store_responses WHERE endpoint = 'appdetails' AND http_status = 200 AND json_valid(body)),
good AS (SELECT * FROM ok WHERE CAST(json_extract(e, '$.success') AS BOOLEAN)),
latest AS (SELECT app_id, json_extract(e, '$.data') AS d FROM good
           QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, response_id DESC) = 1),
players AS (
  SELECT app_id, TRY_CAST(json_extract_string(body, '$.response.player_count') AS BIGINT) AS player_count
  FROM store_responses
  WHERE endpoint = 'players' AND http_status = 200 AND json_valid(body)
    AND TRY_CAST(json_extract_string(body, '$.response.player_count') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT l.app_id,
       coalesce(json_extract_string(d, '$.name'), 'Unknown') AS name,
       coalesce(json_extract_string(d, '$.type'), 'game') AS type,
       CAST(json_extract(d, '$.is_free') AS BOOLEAN) AS is_free,
       coalesce(json_extract_string(d, '$.price_overview.currency'), 'USD') AS currency,
       coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.initial') AS DOUBLE), 0) / 100 AS price_initial,
       coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.final') AS DOUBLE), 0) / 100 AS price_final,
       coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.discount_percent') AS INTEGER), 0) AS discount_percent,
       coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.discount_percent') AS INTEGER), 0) > 0 AS on_sale,
       TRY_CAST(json_extract_string(d, '$.metacritic.score') AS INTEGER) AS metacritic_score,
       CAST(coalesce(json_array_length(json_extract(d, '$.dlc')), 0) AS INTEGER) AS dlc_count,
       coalesce(CAST(json_extract_string(d, '$.genres[*].description') AS VARCHAR[]), []) AS genres,
       coalesce(CAST(json_extract_string(d, '$.categories[*].description') AS VARCHAR[]), []) AS categories,
       coalesce(json_extract_string(d, '$.release_date.date'), 'TBA') AS release_date,
       left(json_extract_string(d, '$.short_description'), 200) AS short_description,
       p.player_count
FROM latest l LEFT JOIN players p ON p.app_id = l.app_id
"""

CATALOG_TOTALS_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL})
SELECT count(*) AS products, count(*) FILTER (WHERE on_sale) AS on_sale,
       CAST(coalesce(max(discount_percent) FILTER (WHERE on_sale), 0) AS INTEGER) AS best_discount,
       (SELECT app_id FROM c WHERE on_sale ORDER BY discount_percent DESC, app_id LIMIT 1) AS best_discount_app_id,
       count(player_count) AS with_players, coalesce(sum(player_count), 0) AS total_players
FROM c
"""

PLAYER_RANKING_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL})
SELECT CAST(row_number() OVER (ORDER BY player_count DESC, app_id) AS INTEGER) AS rank, app_id, name, player_count
FROM c WHERE player_count IS NOT NULL QUALIFY rank <= 10
"""

DISCOUNT_RANKING_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL})
SELECT CAST(row_number() OVER (ORDER BY discount_percent DESC, app_id) AS INTEGER) AS rank, app_id, name,
       discount_percent, price_initial, price_final
FROM c WHERE on_sale
"""

CATALOG_SEARCH_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL})
SELECT app_id, name, type FROM c WHERE type = 'game' AND contains(lower(name), 'ex')
"""

PRODUCTS_BY_GENRE_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL}),
m AS (SELECT app_id, name, list_sort(list_distinct(list_filter(genres, lambda g: g IN ('RPG', 'Strategy')))) AS matched
      FROM c)
SELECT * FROM m WHERE len(matched) > 0
"""

WATCHLIST_PRODUCTS_SQL = f"""
WITH c AS ({CATALOG_SNAPSHOT_SQL}),
w AS (SELECT DISTINCT unnest([10, 20, 30, 1000010, 999999990]) AS app_id)
SELECT w.app_id, coalesce(c.name, 'App ' || CAST(w.app_id AS VARCHAR)) AS name, c.app_id IS NOT NULL AS in_catalog
FROM w LEFT JOIN c ON c.app_id = w.app_id
"""

SEARCH_ITEMS_SQL = """
WITH r AS (SELECT response_id, json_extract(body, '$.items') AS items FROM store_responses
           WHERE endpoint = 'search' AND http_status = 200 AND json_valid(body)),
i AS (SELECT response_id, CAST(p.i AS INTEGER) AS position, json_extract(items, '$[' || p.i || ']') AS it
      FROM r, LATERAL (SELECT unnest(range(CAST(least(coalesce(json_array_length(items), 0), 50) AS BIGINT))) AS i) p),
v AS (SELECT response_id, position,
             TRY_CAST(coalesce(json_extract_string(it, '$.id'), json_extract_string(it, '$.appid')) AS BIGINT) AS app_id,
             json_extract_string(it, '$.name') AS name, coalesce(json_extract_string(it, '$.genre'), 'Game') AS genre
      FROM i)
SELECT * FROM v WHERE app_id IS NOT NULL AND name IS NOT NULL AND name <> ''
"""

# Successful product polls with the body's data as ``d``.
_POLLS = """
SELECT response_id, app_id, fetched_at, json_extract(e, '$.data') AS d
FROM (SELECT *, json_extract(body, '$."' || CAST(app_id AS VARCHAR) || '"') AS e
      FROM store_responses WHERE endpoint = 'appdetails' AND http_status = 200 AND json_valid(body))
WHERE CAST(json_extract(e, '$.success') AS BOOLEAN)
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH p AS (
  SELECT app_id, fetched_at, response_id, coalesce(json_extract_string(d, '$.price_overview.currency'), 'USD') AS currency,
         coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.initial') AS DOUBLE), 0) / 100 AS price_initial,
         coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.final') AS DOUBLE), 0) / 100 AS price_final,
         coalesce(TRY_CAST(json_extract_string(d, '$.price_overview.discount_percent') AS INTEGER), 0) AS discount_percent
  FROM ({_POLLS})),
c AS (SELECT *, CASE WHEN (currency, price_initial, price_final, discount_percent) IS DISTINCT FROM
                          lag((currency, price_initial, price_final, discount_percent)) OVER w THEN 1 ELSE 0 END AS begins
      FROM p WINDOW w AS (PARTITION BY app_id ORDER BY fetched_at, response_id)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY app_id ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS period FROM c),
g AS (SELECT app_id, period, min(fetched_at) AS valid_from, min(currency) AS currency, min(price_initial) AS price_initial,
             min(price_final) AS price_final, min(discount_percent) AS discount_percent, count(*) AS polls FROM n GROUP BY 1, 2)
SELECT app_id, CAST(period AS INTEGER) AS period, valid_from, lead(valid_from) OVER (PARTITION BY app_id ORDER BY period) AS valid_to,
       currency, price_initial, price_final, discount_percent, polls
FROM g
"""

PRODUCT_DETAILS_SQL = f"""
WITH l AS (SELECT * FROM ({_POLLS}) QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT app_id, coalesce(TRY_CAST(json_extract_string(d, '$.recommendations.total') AS BIGINT), 0) AS total_recommendations,
       coalesce(json_array_length(json_extract(d, '$.dlc')), 0) > 0 AS has_dlc,
       coalesce(TRY_CAST(json_extract_string(d, '$.release_date.coming_soon') AS BOOLEAN), false) AS is_coming_soon,
       coalesce(json_extract_string(d, '$.header_image'), '') AS header_image,
       coalesce(CAST(json_extract_string(d, '$.developers[*]') AS VARCHAR[]), []) AS developers,
       coalesce(CAST(json_extract_string(d, '$.publishers[*]') AS VARCHAR[]), []) AS publishers,
       fetched_at AS event_time, epoch_ms(fetched_at) AS timestamp
FROM l
"""
