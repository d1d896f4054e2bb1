"""Reference SQL (DuckDB dialect) stating what the cleaning and sales-line steps return.

The statements read views named after the landed tables (``brands``,
``store_orders``, ...) and are used by the test suite to check the Spark
plans against an independent engine.  ``CLEAN`` defines the clean tables and
the de-duplicated sales lines as common table expressions; each query's SQL
starts with it.
"""

from __future__ import annotations

_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_ZIP = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _d(c: str) -> str:
    return _DATE.format(c=c)


CLEAN = f"""
WITH
raw_brands AS (SELECT brand_id, NULLIF(brand_name, '') AS brand_name FROM brands),
clean_brands AS (SELECT * FROM raw_brands WHERE brand_id IS NOT NULL AND brand_name IS NOT NULL),
raw_categories AS (SELECT category_id, NULLIF(category_name, '') AS category_name FROM categories),
clean_categories AS (SELECT * FROM raw_categories
                     WHERE category_id IS NOT NULL AND category_name IS NOT NULL),
raw_customers AS (
  SELECT customer_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
         NULLIF(phone, '') AS phone, NULLIF(email, '') AS email, NULLIF(street, '') AS street,
         NULLIF(city, '') AS city, NULLIF(state, '') AS state,
         {_ZIP.format(c="NULLIF(zip_code, '')")} AS zip_code
    FROM customers),
clean_customers AS (SELECT * FROM raw_customers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND email IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL),
raw_orders AS (
  SELECT order_id, customer_id, order_status,
         {_d("order_date")} AS order_date, {_d("required_date")} AS required_date,
         {_d("shipped_date")} AS shipped_date, store_id, staff_id, landed_at
    FROM store_orders),
parsed_orders AS (
  SELECT *, CAST(date_diff('day', order_date, shipped_date) AS INTEGER) AS delivery_span,
         strftime(order_date, '%Y/%m') AS order_compet
    FROM raw_orders),
clean_orders AS (SELECT * FROM parsed_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
    AND shipped_date IS NOT NULL),
raw_items AS (
  SELECT order_id, item_id, product_id, quantity,
         TRY_CAST(list_price AS DECIMAL(12,2)) AS list_price,
         TRY_CAST(discount AS DECIMAL(12,2)) AS discount, landed_at
    FROM order_items),
clean_order_items AS (
  SELECT *, CAST(discount AS DOUBLE) / CAST(list_price AS DOUBLE) * 100 AS discount_percentage
    FROM raw_items
   WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND product_id IS NOT NULL
     AND quantity IS NOT NULL AND list_price IS NOT NULL AND quantity > 0 AND list_price > 0),
raw_products AS (
  SELECT product_id AS products_id, NULLIF(product_name, '') AS product_name, brand_id,
         category_id, model_year, TRY_CAST(list_price AS DECIMAL(12,2)) AS list_price
    FROM products),
clean_products AS (SELECT * FROM raw_products
  WHERE products_id IS NOT NULL AND product_name IS NOT NULL AND list_price IS NOT NULL
    AND list_price >= 0),
raw_staffs AS (
  SELECT staff_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
         NULLIF(email, '') AS email, NULLIF(phone, '') AS phone, active, store_id, manager_id
    FROM staffs),
clean_staffs AS (SELECT * FROM raw_staffs
  WHERE staff_id IS NOT NULL AND first_name IS NOT NULL AND active IS NOT NULL
    AND store_id IS NOT NULL AND active = 1),
clean_stocks AS (SELECT store_id, product_id, quantity FROM stocks
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL),
raw_stores AS (
  SELECT store_id, NULLIF(store_name, '') AS store_name, NULLIF(phone, '') AS phone,
         NULLIF(email, '') AS email, NULLIF(street, '') AS street, NULLIF(city, '') AS city,
         NULLIF(state, '') AS state, {_ZIP.format(c="NULLIF(zip_code, '')")} AS zip_code
    FROM stores),
clean_stores AS (SELECT * FROM raw_stores
  WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL
    AND state IS NOT NULL),
current_orders AS (
  SELECT * FROM clean_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1),
sales_lines AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount,
         i.discount_percentage, o.customer_id, o.order_status, o.order_date, o.required_date,
         o.shipped_date, o.store_id, o.staff_id, o.delivery_span, o.order_compet,
         i.quantity * (i.list_price - i.discount) AS amount
    FROM (SELECT DISTINCT * FROM clean_order_items) i
    JOIN current_orders o ON o.order_id = i.order_id)
"""

CLEAN_BRANDS = CLEAN + "SELECT * FROM clean_brands"
CLEAN_CATEGORIES = CLEAN + "SELECT * FROM clean_categories"
CLEAN_CUSTOMERS = CLEAN + "SELECT * FROM clean_customers"
CLEAN_ORDERS = CLEAN + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = CLEAN + "SELECT * FROM clean_order_items"
CLEAN_PRODUCTS = CLEAN + "SELECT * FROM clean_products"
CLEAN_STAFFS = CLEAN + "SELECT * FROM clean_staffs"
CLEAN_STOCKS = CLEAN + "SELECT * FROM clean_stocks"
CLEAN_STORES = CLEAN + "SELECT * FROM clean_stores"

SALES_BY_LOCATION = CLEAN + """
SELECT s.city AS Cidade, s.state AS Estado,
       CAST(SUM(i.quantity * i.list_price - i.discount) AS DOUBLE) AS TotalVendas
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_stores s ON s.store_id = o.store_id
 GROUP BY s.city, s.state
"""

SALES_BY_CATEGORY_YEAR = CLEAN + """
SELECT c.category_name AS Categoria, CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(SUM(i.quantity * (i.list_price - i.discount)) AS DOUBLE) AS total_sales
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_products p ON p.products_id = i.product_id
  JOIN clean_categories c ON c.category_id = p.category_id
 GROUP BY 1, 2
"""

SALES_BY_CATEGORY_MONTH = CLEAN + """
SELECT c.category_name AS Categoria, CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(SUM(i.quantity * (i.list_price - i.discount)) AS DOUBLE) AS total_sales
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_products p ON p.products_id = i.product_id
  JOIN clean_categories c ON c.category_id = p.category_id
 GROUP BY 1, 2, 3
"""

MEAN_PRICE_BY_SELLER_MONTH = CLEAN + """
SELECT CAST(SUM(i.list_price) AS DOUBLE) / COUNT(i.item_id) AS valor_media_venda,
       o.order_compet AS ano_mes_venda, s.staff_id AS vendedor_codigo, s.first_name AS Vendedor
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_staffs s ON s.staff_id = o.staff_id
 GROUP BY s.staff_id, s.first_name, o.order_compet
"""

UNITS_BY_STORE_MONTH = CLEAN + """
SELECT CAST(SUM(i.quantity) AS BIGINT) AS total_venda_mes, o.order_compet AS ano_mes_venda,
       s.store_id AS loja_codigo, s.store_name AS Loja
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
  JOIN clean_stores s ON s.store_id = o.store_id
 GROUP BY s.store_id, s.store_name, o.order_compet
"""

# Reports over de-duplicated sales lines -------------------------------------

_PRODUCTS1 = "(SELECT DISTINCT ON (products_id) * FROM clean_products)"

ORDER_TOTALS = CLEAN + """
SELECT order_id, customer_id, store_id, order_date, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DOUBLE) AS order_total
  FROM sales_lines GROUP BY order_id, customer_id, store_id, order_date
"""

SALES_BY_PRODUCT = CLEAN + f"""
SELECT l.product_id, p.product_name, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id
 GROUP BY l.product_id, p.product_name
"""

SALES_BY_CATEGORY = CLEAN + f"""
, pc AS (SELECT p.products_id, c.category_id, c.category_name FROM {_PRODUCTS1} p
           JOIN clean_categories c ON c.category_id = p.category_id)
SELECT pc.category_id, pc.category_name, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN pc ON pc.products_id = l.product_id
 GROUP BY 1, 2
"""

SALES_BY_BRAND = CLEAN + f"""
, pb AS (SELECT p.products_id, b.brand_id, b.brand_name FROM {_PRODUCTS1} p
           JOIN (SELECT DISTINCT ON (brand_id) * FROM clean_brands) b ON b.brand_id = p.brand_id)
SELECT pb.brand_id, pb.brand_name, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN pb ON pb.products_id = l.product_id
 GROUP BY 1, 2
"""

LINE_AMOUNTS = CLEAN + """
SELECT order_id, item_id, product_id, quantity, list_price, discount,
       CAST(quantity * list_price - discount AS DOUBLE) AS amount_per_line,
       CAST(quantity * (list_price - discount) AS DOUBLE) AS amount_per_unit,
       CAST(quantity * list_price * (1 - discount) AS DOUBLE) AS amount_rate
  FROM clean_order_items
"""

SALES_FACT_WIDE = CLEAN + """
SELECT l.order_id, l.item_id, l.product_id, l.customer_id, l.store_id, l.staff_id, l.order_date,
       l.order_compet AS month, l.quantity, l.list_price, l.discount,
       CAST(l.amount AS DOUBLE) AS amount, s.city AS store_city, s.state AS store_state,
       f.first_name AS seller_name, p.product_name, p.brand_id, b.brand_name, p.category_id,
       c.category_name
  FROM sales_lines l
  LEFT JOIN (SELECT DISTINCT ON (store_id) * FROM raw_stores WHERE store_id IS NOT NULL) s
         ON s.store_id = l.store_id
  LEFT JOIN (SELECT DISTINCT ON (staff_id) * FROM raw_staffs WHERE staff_id IS NOT NULL) f
         ON f.staff_id = l.staff_id
  LEFT JOIN (SELECT DISTINCT ON (products_id) * FROM raw_products WHERE products_id IS NOT NULL) p
         ON p.products_id = l.product_id
  LEFT JOIN (SELECT DISTINCT ON (brand_id) * FROM raw_brands WHERE brand_id IS NOT NULL) b
         ON b.brand_id = p.brand_id
  LEFT JOIN (SELECT DISTINCT ON (category_id) * FROM raw_categories WHERE category_id IS NOT NULL) c
         ON c.category_id = p.category_id
"""

BASKET_SIZE_BY_MONTH = CLEAN + """
SELECT order_compet AS month, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) / COUNT(DISTINCT order_id) AS lines_per_order,
       SUM(quantity) / COUNT(DISTINCT order_id) AS units_per_order
  FROM sales_lines GROUP BY 1
"""

MODEL_YEAR_AGE_SALES = CLEAN + f"""
SELECT CAST(year(l.order_date) - p.model_year AS INTEGER) AS age_years, COUNT(*) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id
 GROUP BY 1
"""

DISCOUNT_BY_BRAND_CATEGORY = CLEAN + f"""
SELECT p.brand_id, p.category_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.discount > 0) AS discounted,
       COUNT(*) FILTER (WHERE l.discount > 0) / COUNT(*) AS discounted_share,
       AVG(CAST(l.discount AS DOUBLE)) AS mean_discount,
       AVG(l.discount_percentage) AS mean_discount_pct,
       CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id
 GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_STORE = CLEAN + """
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, units, revenue FROM (
  SELECT store_id, product_id, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(SUM(amount) AS DOUBLE) AS revenue,
         row_number() OVER (PARTITION BY store_id ORDER BY SUM(quantity) DESC, product_id) AS rank
    FROM sales_lines GROUP BY store_id, product_id)
 WHERE rank <= 5
"""

REVENUE_BY_STORE_MONTH = CLEAN + """
SELECT l.store_id, s.store_name, l.order_compet AS month, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l
  LEFT JOIN (SELECT DISTINCT ON (store_id) * FROM raw_stores WHERE store_id IS NOT NULL) s
         ON s.store_id = l.store_id
 GROUP BY 1, 2, 3
"""

SALES_BY_CUSTOMER_STATE = CLEAN + """
SELECT NULLIF(upper(trim(c.state)), '') AS state, COUNT(DISTINCT l.customer_id) AS customers,
       COUNT(DISTINCT l.order_id) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l
  LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM raw_customers
              WHERE customer_id IS NOT NULL) c ON c.customer_id = l.customer_id
 GROUP BY 1
"""

SALES_BY_SELLER_YEAR = CLEAN + """
SELECT l.staff_id, CAST(year(l.order_date) AS INTEGER) AS year, s.first_name, s.active,
       COUNT(DISTINCT l.order_id) AS orders, COUNT(*) AS lines,
       CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN raw_staffs s ON s.staff_id = l.staff_id
 WHERE l.staff_id IS NOT NULL
 GROUP BY 1, 2, 3, 4
"""

SELLER_RANK_IN_STORE_MONTH = CLEAN + """
SELECT store_id, month, staff_id, revenue,
       CAST(rank() OVER (PARTITION BY store_id, month ORDER BY revenue DESC) AS INTEGER) AS rank,
       COUNT(*) OVER (PARTITION BY store_id, month) AS sellers
  FROM (SELECT store_id, order_compet AS month, staff_id, CAST(SUM(amount) AS DOUBLE) AS revenue
          FROM sales_lines WHERE staff_id IS NOT NULL AND order_compet IS NOT NULL
         GROUP BY 1, 2, 3)
 WHERE revenue IS NOT NULL
"""

INACTIVE_SELLER_SALES = CLEAN + """
SELECT l.store_id,
       CASE WHEN l.staff_id IS NULL THEN 'none' WHEN s.staff_id IS NULL THEN 'unknown'
            ELSE 'inactive' END AS reason,
       COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN raw_staffs s ON s.staff_id = l.staff_id
 WHERE l.staff_id IS NULL OR s.staff_id IS NULL OR s.active IS NULL OR s.active <> 1
 GROUP BY 1, 2
"""

REVENUE_ROLLUP_STATE_STORE = CLEAN + """
SELECT CASE grouping(s.state, s.city, l.store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       s.state, s.city, l.store_id, COUNT(*) AS lines, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l
  JOIN (SELECT DISTINCT ON (store_id) * FROM clean_stores) s ON s.store_id = l.store_id
 GROUP BY ROLLUP (s.state, s.city, l.store_id)
"""

# Customers ------------------------------------------------------------------

_ORDER_ROLLUP = """
, ord AS (SELECT order_id, customer_id, store_id, order_date, COUNT(*) AS lines,
                 SUM(quantity) AS units, SUM(amount) AS order_total
            FROM sales_lines GROUP BY 1, 2, 3, 4)
, pp AS (SELECT customer_id, COUNT(*) AS orders, COUNT(order_date) AS dated_orders,
                MIN(order_date) AS first_order, MAX(order_date) AS last_order,
                CASE WHEN COUNT(order_date) >= 2 THEN
                     date_diff('day', MIN(order_date), MAX(order_date)) / (COUNT(order_date) - 1)
                END AS mean_gap_days,
                CAST(SUM(order_total) AS DOUBLE) AS spend
           FROM ord GROUP BY customer_id)
"""

PURCHASE_PATTERNS = CLEAN + _ORDER_ROLLUP + "SELECT * FROM pp"

RFM_SCORES = CLEAN + _ORDER_ROLLUP + """
, base AS (SELECT customer_id,
                  CAST(date_diff('day', last_order, (SELECT MAX(order_date) FROM sales_lines))
                       AS INTEGER) AS recency_days,
                  orders AS frequency, spend AS monetary FROM pp)
, n AS (SELECT COUNT(recency_days) AS nr, COUNT(frequency) AS nf, COUNT(monetary) AS nm FROM base)
SELECT b.customer_id, b.recency_days, b.frequency, b.monetary,
       CASE WHEN b.recency_days IS NOT NULL THEN
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM base x WHERE x.recency_days < b.recency_days)
                      / n.nr) AS INTEGER) END AS r_score,
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM base x WHERE x.frequency > b.frequency)
                      / n.nf) AS INTEGER) AS f_score,
       CASE WHEN b.monetary IS NOT NULL THEN
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM base x WHERE x.monetary > b.monetary)
                      / n.nm) AS INTEGER) END AS m_score
  FROM base b, n
"""

COHORT_RETENTION = CLEAN + _ORDER_ROLLUP + """
, cm AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
           FROM ord WHERE order_date IS NOT NULL AND customer_id IS NOT NULL)
, f AS (SELECT customer_id, MIN(m) AS c FROM cm GROUP BY 1)
, per AS (SELECT f.c, cm.m - f.c AS months_since, COUNT(*) AS customers
            FROM cm JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d/%02d', p.c // 12, p.c % 12 + 1) AS cohort,
       CAST(p.months_since AS INTEGER) AS months_since, p.customers, z.customers AS cohort_size,
       p.customers / z.customers AS retention
  FROM per p JOIN per z ON z.c = p.c AND z.months_since = 0
"""

CUSTOMER_ORDER_SESSIONS = CLEAN + """
, d AS (SELECT customer_id, order_date, COUNT(DISTINCT order_id) AS orders, SUM(amount) AS spend
          FROM sales_lines WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
         GROUP BY 1, 2)
, s AS (SELECT *, CASE WHEN lag(order_date) OVER w IS NULL
                         OR date_diff('day', lag(order_date) OVER w, order_date) > 30
                       THEN 1 ELSE 0 END AS st
          FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date))
, e AS (SELECT *, SUM(st) OVER (PARTITION BY customer_id ORDER BY order_date
                                ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT customer_id, CAST(episode AS INTEGER) AS episode, MIN(order_date) AS first_date,
       MAX(order_date) AS last_date, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST(SUM(spend) AS DOUBLE) AS spend
  FROM e GROUP BY 1, 2
"""

FIRST_PURCHASE_CATEGORY = CLEAN + _ORDER_ROLLUP + f"""
, fo AS (SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date
           FROM ord WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1)
SELECT fo.customer_id, p.category_id, fo.first_order_id, fo.first_order_date,
       CAST(SUM(l.quantity) AS BIGINT) AS units
  FROM fo JOIN sales_lines l ON l.order_id = fo.first_order_id
  LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id
 GROUP BY 1, 2, 3, 4
"""

TOP_CUSTOMERS_BY_SPEND = CLEAN + _ORDER_ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       pp.customer_id, c.first_name, c.last_name, pp.orders, pp.spend
  FROM pp LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM raw_customers
                      WHERE customer_id IS NOT NULL) c USING (customer_id)
 WHERE pp.spend IS NOT NULL
 QUALIFY rank <= 100
"""

CUSTOMER_DUPLICATES = CLEAN + """
, k AS (SELECT customer_id, NULLIF(lower(trim(email)), '') AS email_key
          FROM (SELECT DISTINCT ON (customer_id) * FROM raw_customers
                 WHERE customer_id IS NOT NULL))
, g AS (SELECT email_key, COUNT(*) AS group_size, MIN(customer_id) AS keeper_id
          FROM k WHERE email_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT g.email_key, k.customer_id, g.group_size, g.keeper_id FROM k JOIN g USING (email_key)
"""

# Orders ---------------------------------------------------------------------

_CURRENT_VERSIONS = """
, cv AS (SELECT * FROM parsed_orders WHERE order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1)
"""

MERGE_ORDERS_UPSERT = CLEAN + _CURRENT_VERSIONS + "SELECT * FROM cv"

ORDER_STATUS_PIVOT_BY_MONTH = CLEAN + _CURRENT_VERSIONS + """
SELECT order_compet AS month,
       COUNT(*) FILTER (WHERE order_status = 1) AS pending,
       COUNT(*) FILTER (WHERE order_status = 2) AS processing,
       COUNT(*) FILTER (WHERE order_status = 3) AS rejected,
       COUNT(*) FILTER (WHERE order_status = 4) AS completed,
       COUNT(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN (1, 2, 3, 4)) AS other
  FROM cv GROUP BY 1
"""

OPEN_ORDER_BACKLOG = CLEAN + _CURRENT_VERSIONS + """
SELECT store_id, COUNT(*) AS open_orders, COUNT(*) FILTER (WHERE order_status = 1) AS pending,
       COUNT(*) FILTER (WHERE order_status = 2) AS processing,
       MIN(order_date) AS oldest_order_date
  FROM cv WHERE order_status IN (1, 2) AND shipped_date IS NULL GROUP BY 1
"""

LATE_SHIPMENTS = CLEAN + """
SELECT store_id, order_compet AS month, COUNT(*) AS shipped,
       COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
       COUNT(*) FILTER (WHERE shipped_date > required_date) / COUNT(*) AS late_share,
       AVG(date_diff('day', required_date, shipped_date))
           FILTER (WHERE shipped_date > required_date) AS mean_days_late
  FROM current_orders WHERE required_date IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_SPAN_BY_STORE_MONTH = CLEAN + """
SELECT store_id, order_compet AS month, COUNT(*) AS orders, COUNT(delivery_span) AS dated,
       AVG(delivery_span) AS mean_span, MIN(delivery_span) AS min_span,
       MAX(delivery_span) AS max_span, COUNT(*) FILTER (WHERE delivery_span < 0) AS negative
  FROM current_orders GROUP BY 1, 2
"""

# Stock ----------------------------------------------------------------------

_ON_HAND = """
, oh AS (SELECT store_id, product_id, MIN(quantity) AS on_hand,
                COUNT(DISTINCT quantity) AS nq FROM clean_stocks GROUP BY 1, 2)
, sold AS (SELECT store_id, product_id, SUM(quantity) AS units_sold FROM sales_lines GROUP BY 1, 2)
"""

STOCK_BY_STORE = CLEAN + _ON_HAND + f"""
SELECT oh.store_id, COUNT(*) AS products, CAST(SUM(on_hand) AS BIGINT) AS units,
       COUNT(*) FILTER (WHERE on_hand < 0) AS negative_pairs,
       CAST(SUM(on_hand * p.list_price) AS DOUBLE) AS stock_value
  FROM oh LEFT JOIN {_PRODUCTS1} p ON p.products_id = oh.product_id GROUP BY 1
"""

SELL_THROUGH_BY_STORE_PRODUCT = CLEAN + _ON_HAND + """
SELECT COALESCE(oh.store_id, sold.store_id) AS store_id,
       COALESCE(oh.product_id, sold.product_id) AS product_id, oh.on_hand,
       CAST(COALESCE(sold.units_sold, 0) AS BIGINT) AS units_sold,
       CASE WHEN COALESCE(sold.units_sold, 0) + oh.on_hand > 0
            THEN COALESCE(sold.units_sold, 0) / (COALESCE(sold.units_sold, 0) + oh.on_hand) END
            AS sell_through
  FROM oh FULL JOIN sold ON oh.store_id = sold.store_id AND oh.product_id = sold.product_id
"""

STOCK_SHORTFALL = CLEAN + _ON_HAND + """
SELECT COALESCE(oh.store_id, sold.store_id) AS store_id,
       COALESCE(oh.product_id, sold.product_id) AS product_id, oh.on_hand,
       CAST(COALESCE(sold.units_sold, 0) AS BIGINT) AS units_sold,
       COALESCE(oh.nq > 1, false) AS conflicting
  FROM oh FULL JOIN sold ON oh.store_id = sold.store_id AND oh.product_id = sold.product_id
 WHERE (oh.store_id IS NOT NULL AND oh.on_hand <= 0)
    OR (oh.store_id IS NULL AND sold.units_sold > 0)
"""

# Time series ----------------------------------------------------------------

_STORE_MONTHS = """
, sm AS (SELECT l.store_id, l.order_compet AS month, COUNT(*) AS lines,
                CAST(SUM(l.amount) AS DOUBLE) AS revenue,
                CAST(substr(l.order_compet, 1, 4) AS INTEGER) * 12
                  + CAST(substr(l.order_compet, 6, 2) AS INTEGER) - 1 AS m
           FROM sales_lines l GROUP BY 1, 2)
"""

STORE_MONTH_CALENDAR = CLEAN + _STORE_MONTHS + """
, months AS (SELECT range AS m FROM range((SELECT MIN(m) FROM sm), (SELECT MAX(m) FROM sm) + 1))
, st AS (SELECT DISTINCT store_id FROM clean_stores)
SELECT st.store_id, printf('%04d/%02d', months.m // 12, months.m % 12 + 1) AS month,
       COALESCE(sm.lines, 0) AS lines,
       CASE WHEN sm.lines IS NULL THEN 0.0 ELSE sm.revenue END AS revenue
  FROM st CROSS JOIN months
  LEFT JOIN sm ON sm.store_id = st.store_id AND sm.m = months.m
"""

STORE_REVENUE_MOM_GROWTH = CLEAN + _STORE_MONTHS + """
SELECT a.store_id, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
  FROM sm a LEFT JOIN sm b ON b.store_id = a.store_id AND b.m = a.m - 1
 WHERE a.month IS NOT NULL
"""

CATEGORY_YOY_GROWTH = CLEAN + f"""
, pc AS (SELECT p.products_id, c.category_id FROM {_PRODUCTS1} p
           JOIN clean_categories c ON c.category_id = p.category_id)
, cy AS (SELECT pc.category_id, CAST(year(l.order_date) AS INTEGER) AS year,
                CAST(SUM(l.amount) AS DOUBLE) AS revenue
           FROM sales_lines l LEFT JOIN pc ON pc.products_id = l.product_id
          WHERE l.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category_id, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
  FROM cy a LEFT JOIN cy b
    ON b.category_id IS NOT DISTINCT FROM a.category_id AND b.year = a.year - 1
"""

_STORE_DAYS = """
, sd AS (SELECT store_id, order_date, COUNT(*) AS lines, SUM(amount) AS revenue
           FROM sales_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""

STORE_RUNNING_REVENUE = CLEAN + _STORE_DAYS + """
SELECT store_id, order_date, CAST(revenue AS DOUBLE) AS day_revenue,
       CAST(SUM(revenue) OVER (PARTITION BY store_id ORDER BY order_date
                               ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_revenue
  FROM sd
"""

ROLLING_28D_STORE_REVENUE = CLEAN + _STORE_DAYS + """
SELECT a.store_id, a.order_date, CAST(SUM(b.lines) AS BIGINT) AS lines_28d,
       CAST(SUM(b.revenue) AS DOUBLE) AS revenue_28d
  FROM sd a JOIN sd b ON b.store_id = a.store_id
   AND b.order_date BETWEEN a.order_date - INTERVAL 27 DAY AND a.order_date
 GROUP BY 1, 2
"""

# Quality --------------------------------------------------------------------

CATALOG_PRICE_MISMATCH = CLEAN + f"""
SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.discount, i.landed_at,
       i.list_price AS line_price, p.list_price AS catalog_price,
       CAST(i.list_price - p.list_price AS DOUBLE) AS difference,
       CASE WHEN p.list_price <> 0 THEN CAST(i.list_price - p.list_price AS DOUBLE)
                                        / CAST(p.list_price AS DOUBLE) END AS relative
  FROM (SELECT DISTINCT * FROM clean_order_items) i
  JOIN {_PRODUCTS1} p ON p.products_id = i.product_id
 WHERE i.list_price <> p.list_price
"""

DISCOUNT_OUTLIERS = CLEAN + """
, l AS (SELECT DISTINCT * FROM clean_order_items WHERE discount IS NOT NULL)
, s AS (SELECT product_id, AVG(CAST(discount AS DOUBLE)) AS product_mean,
               stddev_pop(CAST(discount AS DOUBLE)) AS product_stddev FROM l GROUP BY 1)
SELECT l.order_id, l.item_id, l.product_id, l.discount, l.landed_at, s.product_mean,
       s.product_stddev, (CAST(l.discount AS DOUBLE) - s.product_mean) / s.product_stddev AS z
  FROM l JOIN s USING (product_id)
 WHERE s.product_stddev > 0
   AND abs(CAST(l.discount AS DOUBLE) - s.product_mean) > 3 * s.product_stddev
"""

ORPHAN_KEYS = """
WITH links AS (
  SELECT 'products.brand_id->brands.brand_id' AS link, c.brand_id AS v,
         c.brand_id IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL) AS found
    FROM products c
  UNION ALL SELECT 'products.category_id->categories.category_id', c.category_id,
         c.category_id IN (SELECT category_id FROM categories) FROM products c
  UNION ALL SELECT 'staffs.store_id->stores.store_id', c.store_id,
         c.store_id IN (SELECT store_id FROM stores) FROM staffs c
  UNION ALL SELECT 'staffs.manager_id->staffs.staff_id', c.manager_id,
         c.manager_id IN (SELECT staff_id FROM staffs) FROM staffs c
  UNION ALL SELECT 'store_orders.customer_id->customers.customer_id', c.customer_id,
         c.customer_id IN (SELECT customer_id FROM customers) FROM store_orders c
  UNION ALL SELECT 'store_orders.store_id->stores.store_id', c.store_id,
         c.store_id IN (SELECT store_id FROM stores) FROM store_orders c
  UNION ALL SELECT 'store_orders.staff_id->staffs.staff_id', c.staff_id,
         c.staff_id IN (SELECT staff_id FROM staffs) FROM store_orders c
  UNION ALL SELECT 'order_items.order_id->store_orders.order_id', c.order_id,
         c.order_id IN (SELECT order_id FROM store_orders) FROM order_items c
  UNION ALL SELECT 'order_items.product_id->products.product_id', c.product_id,
         c.product_id IN (SELECT product_id FROM products) FROM order_items c
  UNION ALL SELECT 'stocks.store_id->stores.store_id', c.store_id,
         c.store_id IN (SELECT store_id FROM stores) FROM stocks c
  UNION ALL SELECT 'stocks.product_id->products.product_id', c.product_id,
         c.product_id IN (SELECT product_id FROM products) FROM stocks c)
SELECT link, COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT found) AS orphan_rows,
       COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT found) AS orphan_values,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_refs
  FROM links GROUP BY link
"""


def _dup(table: str, keys: str) -> str:
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(","))
    anynull = " OR ".join(f"{k} IS NULL" for k in keys.split(","))
    return f"""
SELECT '{table}' AS table_name, '{keys}' AS key_columns,
       (SELECT COUNT(*) FROM (SELECT {keys} FROM {table} WHERE {nn} GROUP BY {keys}
                              HAVING COUNT(*) > 1)) AS repeated_keys,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {nn}
                              GROUP BY {keys} HAVING COUNT(*) > 1)) AS rows_in_repeats,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
           AS exact_repeats,
       (SELECT COUNT(*) FROM {table} WHERE {anynull}) AS null_keys"""


DUPLICATE_KEYS = " UNION ALL ".join(_dup(t, k) for t, k in [
    ("brands", "brand_id"), ("categories", "category_id"), ("customers", "customer_id"),
    ("store_orders", "order_id"), ("order_items", "order_id,item_id"),
    ("products", "product_id"), ("staffs", "staff_id"), ("stocks", "store_id,product_id"),
    ("stores", "store_id")])

# Bronze, upserts and streams ------------------------------------------------

BRONZE_INGEST_ORDERS = "SELECT * FROM store_orders"
BRONZE_INGEST_ORDER_ITEMS = "SELECT * FROM order_items"
BRONZE_COPY_DIMENSIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ("brands", "categories", "customers", "products", "staffs", "stocks", "stores"))

PARTITIONED_ORDERS_WRITE = CLEAN + """
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month FROM clean_orders
"""

DEDUPE_ORDER_ITEMS = """
SELECT order_id, item_id, product_id, quantity, list_price, discount,
       MIN(landed_at) AS landed_at, COUNT(*) AS copies,
       COUNT(*) OVER (PARTITION BY order_id, item_id) > 1 AS reused
  FROM order_items GROUP BY order_id, item_id, product_id, quantity, list_price, discount
"""

ORDERS_STREAM_INGEST = CLEAN_ORDERS
STREAM_ORDER_DEDUP = "SELECT DISTINCT * FROM store_orders"

STREAM_DAILY_ORDERS_BY_STORE = f"""
WITH o AS (SELECT DISTINCT order_id, landed_at, store_id, {_d("order_date")} AS order_date
             FROM store_orders),
f AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) < order_date + 8 AS on_time FROM o
       WHERE order_date IS NOT NULL AND store_id IS NOT NULL)
SELECT store_id, order_date, COUNT(DISTINCT order_id) FILTER (WHERE on_time) AS orders,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_rows
  FROM f GROUP BY 1, 2
"""

STREAM_DAILY_STORE_REVENUE = CLEAN + """
SELECT o.store_id, CAST(timezone('UTC', i.landed_at) AS DATE) AS landing_day, COUNT(*) AS lines,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * (i.list_price - i.discount)) AS DOUBLE) AS revenue
  FROM (SELECT DISTINCT * FROM clean_order_items) i JOIN current_orders o USING (order_id)
 GROUP BY 1, 2
"""

STREAM_CUSTOMER_RUNNING_SPEND = CLEAN + """
SELECT o.customer_id, COUNT(*) AS lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * (i.list_price - i.discount)) AS DOUBLE) AS spend,
       MAX(i.landed_at) AS last_landed_at
  FROM (SELECT DISTINCT * FROM clean_order_items) i JOIN current_orders o USING (order_id)
 GROUP BY 1
"""

LANDING_LATENESS_BY_DAY = f"""
WITH o AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, {_d("order_date")} AS od
             FROM store_orders)
SELECT landing_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE od IS NULL) AS bad_dates,
       COUNT(*) FILTER (WHERE date_diff('day', od, landing_day) > 2) AS late_rows,
       CAST(MAX(date_diff('day', od, landing_day)) AS INTEGER) AS max_lateness_days
  FROM o GROUP BY 1
"""

# Audits ---------------------------------------------------------------------

_RULES = {
    "brands": ("raw_brands", ["brand_id", "brand_name"], []),
    "categories": ("raw_categories", ["category_id", "category_name"], []),
    "customers": ("raw_customers",
                  ["customer_id", "first_name", "email", "city", "state", "zip_code"], []),
    "store_orders": ("raw_orders", ["order_id", "customer_id", "shipped_date", "store_id"], []),
    "order_items": ("raw_items", ["order_id", "item_id", "product_id", "quantity", "list_price"],
                    [("quantity not positive", "quantity", "quantity > 0"),
                     ("list_price not positive", "list_price", "list_price > 0")]),
    "products": ("raw_products", ["products_id", "product_name", "list_price"],
                 [("list_price negative", "list_price", "list_price >= 0")]),
    "staffs": ("raw_staffs", ["staff_id", "first_name", "active", "store_id"],
               [("active not 1", "active", "active = 1")]),
    "stocks": ("stocks", ["store_id", "product_id", "quantity"], []),
    "stores": ("raw_stores", ["store_id", "store_name", "city", "state"], []),
}


def _rejects(table: str) -> str:
    src, required, rules = _RULES[table]
    parts = [f"SELECT '{table}' AS table_name, 'input' AS rule, COUNT(*) AS rejected FROM {src}"]
    keep = [f"{c} IS NOT NULL" for c in required] + [r[2] for r in rules]
    for c in required:
        parts.append(f"SELECT '{table}', '{c} null', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {src}")
    for name, col, cond in rules:
        parts.append(f"SELECT '{table}', '{name}', "
                     f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({cond})) FROM {src}")
    parts.append(f"SELECT '{table}', 'kept', COUNT(*) FILTER (WHERE {' AND '.join(keep)}) FROM {src}")
    return " UNION ALL ".join(parts)


REJECTS_BY_RULE = CLEAN + " UNION ALL ".join(_rejects(t) for t in _RULES)

_SPACE = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _squeeze(c: str) -> str:
    return f"NULLIF(regexp_replace({_strip(c)}, '{_SPACE}+', ' ', 'g'), '')"


CONTACT_NORMALIZATION = f"""
SELECT customer_id, {_squeeze("first_name")} AS first_name, {_squeeze("last_name")} AS last_name,
       {_squeeze("city")} AS city, NULLIF(upper({_strip("state")}), '') AS state,
       NULLIF(lower({_strip("email")}), '') AS email,
       NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       CASE WHEN regexp_full_match(substr(zip_code, 1, 5), '[0-9]{{5}}')
            THEN substr(zip_code, 1, 5) END AS zip5
  FROM (SELECT DISTINCT ON (customer_id) * FROM customers WHERE customer_id IS NOT NULL)
"""

# Baskets --------------------------------------------------------------------

_BASKETS = """
, bk AS (SELECT DISTINCT order_id, product_id FROM sales_lines)
, pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
              FROM bk x JOIN bk y ON x.order_id = y.order_id AND x.product_id < y.product_id
             GROUP BY 1, 2)
"""

PRODUCT_PAIR_COUNTS = CLEAN + _BASKETS + "SELECT * FROM pairs WHERE orders >= 20"

ASSOCIATION_RULES = CLEAN + _BASKETS + """
, n AS (SELECT COUNT(DISTINCT order_id) AS n FROM bk)
, cnt AS (SELECT product_id, COUNT(*) AS c FROM bk GROUP BY 1)
, both_ways AS (SELECT product_a AS a, product_b AS b, orders FROM pairs WHERE orders >= 20
                UNION ALL SELECT product_b, product_a, orders FROM pairs WHERE orders >= 20)
SELECT w.a AS antecedent, w.b AS consequent, w.orders AS pair_orders, w.orders / n.n AS support,
       w.orders / ca.c AS confidence, (w.orders / ca.c) / (cb.c / n.n) AS lift
  FROM both_ways w, n, cnt ca, cnt cb
 WHERE ca.product_id = w.a AND cb.product_id = w.b AND w.orders / ca.c >= 0.1
"""

PRODUCT_TIERS = CLEAN + f"""
SELECT products_id, product_name, list_price,
       CASE WHEN list_price < 500 THEN 'entry' WHEN list_price < 1500 THEN 'mid'
            WHEN list_price < 5000 THEN 'premium' ELSE 'flagship' END AS tier
  FROM {_PRODUCTS1}
"""

SELLER_STORE_MISMATCH = CLEAN + """
SELECT l.store_id, l.order_compet AS month, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(*) AS lines, COUNT(DISTINCT l.staff_id) AS sellers,
       COUNT(DISTINCT s.store_id) AS home_stores, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l JOIN raw_staffs s ON s.staff_id = l.staff_id
 WHERE s.store_id IS NOT NULL AND s.store_id <> l.store_id
 GROUP BY 1, 2
"""

ORDER_OPEN_DURATION = CLEAN + """
, op AS (SELECT order_id, MIN(landed_at) AS opened FROM parsed_orders
          WHERE order_id IS NOT NULL AND order_status IN (1, 2) AND shipped_date IS NULL
          GROUP BY 1)
, dn AS (SELECT order_id, landed_at AS completed, store_id, order_compet AS month
           FROM parsed_orders WHERE order_id IS NOT NULL AND order_status = 4
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, store_id,
                                    order_compet) = 1)
SELECT dn.store_id, dn.month, COUNT(*) AS orders,
       AVG((epoch_us(completed) - epoch_us(opened)) / 3.6e9) AS mean_hours_open,
       MAX((epoch_us(completed) - epoch_us(opened)) / 3.6e9) AS max_hours_open
  FROM op JOIN dn USING (order_id) WHERE completed > opened
 GROUP BY 1, 2
"""

STORE_CATEGORY_MIX = CLEAN + f"""
, pc AS (SELECT p.products_id, c.category_id FROM {_PRODUCTS1} p
           JOIN clean_categories c ON c.category_id = p.category_id)
, per AS (SELECT l.store_id, pc.category_id, COUNT(*) AS lines, SUM(l.amount) AS rev
            FROM sales_lines l LEFT JOIN pc ON pc.products_id = l.product_id GROUP BY 1, 2)
, st AS (SELECT store_id, SUM(rev) AS srev FROM per GROUP BY 1)
SELECT per.store_id, per.category_id, per.lines, CAST(per.rev AS DOUBLE) AS revenue,
       CASE WHEN st.srev <> 0 THEN CAST(per.rev AS DOUBLE) / CAST(st.srev AS DOUBLE) END
           AS revenue_share
  FROM per JOIN st USING (store_id)
"""

REPEAT_CUSTOMER_RATE_BY_STORE = CLEAN + """
, per AS (SELECT store_id, customer_id, COUNT(DISTINCT order_id) AS n FROM sales_lines
           WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
  FROM per GROUP BY 1
"""

# Tables kept current run by run ----------------------------------------------

INCREMENTAL_SALES_MART = CLEAN + f"""
SELECT l.store_id, p.category_id, l.order_compet AS month, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM sales_lines l LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id
 GROUP BY 1, 2, 3
"""

ORDER_HISTORY = CLEAN + """
, landings AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id,
         staff_id, landed_at FROM raw_orders),
compared AS (
  SELECT *, ROW(customer_id, order_status, order_date, required_date, shipped_date, store_id, staff_id) AS now,
         lag(now) OVER landed AS before, row_number() OVER landed AS n
    FROM landings WINDOW landed AS (PARTITION BY order_id ORDER BY landed_at))
SELECT order_id, CAST(row_number() OVER versions AS INTEGER) AS version, customer_id, order_status, order_date,
       required_date, shipped_date, store_id, staff_id, landed_at AS valid_from,
       lead(landed_at) OVER versions AS valid_to, lead(landed_at) OVER versions IS NULL AS is_current
  FROM compared WHERE n = 1 OR now IS DISTINCT FROM before
WINDOW versions AS (PARTITION BY order_id ORDER BY landed_at)
"""

STREAM_SALES_LINES = CLEAN + """
SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount, i.landed_at, o.customer_id,
       o.store_id, o.staff_id, o.order_date, o.landed_at AS order_landed_at,
       CAST(i.quantity * (i.list_price - i.discount) AS DOUBLE) AS amount
  FROM (SELECT DISTINCT * FROM clean_order_items) i
  JOIN (SELECT DISTINCT * FROM clean_orders) o ON o.order_id = i.order_id
   AND o.landed_at BETWEEN i.landed_at - INTERVAL 7 DAY AND i.landed_at + INTERVAL 7 DAY
"""

# Stock and customers -----------------------------------------------------------

STOCK_TRANSFER_PLAN = CLEAN + _ON_HAND + """
, recent AS (SELECT store_id, product_id, SUM(quantity) AS need FROM sales_lines
              WHERE order_date > (SELECT MAX(order_date) FROM sales_lines) - 90 GROUP BY 1, 2)
, balance AS (SELECT COALESCE(oh.store_id, r.store_id) AS store_id, COALESCE(oh.product_id, r.product_id) AS product_id,
                     COALESCE(oh.on_hand, 0) - COALESCE(r.need, 0) AS units
                FROM oh FULL JOIN recent r ON r.store_id = oh.store_id AND r.product_id = oh.product_id)
, placed AS (SELECT *, abs(units) AS size, SUM(abs(units)) OVER (
                      PARTITION BY product_id, sign(units) ORDER BY abs(units) DESC, store_id) AS upto
               FROM balance WHERE units <> 0)
SELECT a.product_id, a.store_id AS from_store_id, b.store_id AS to_store_id,
       CAST(least(a.upto, b.upto) - greatest(a.upto - a.size, b.upto - b.size) AS BIGINT) AS units
  FROM placed a JOIN placed b ON a.product_id = b.product_id AND a.units > 0 AND b.units < 0
   AND least(a.upto, b.upto) > greatest(a.upto - a.size, b.upto - b.size)
"""

STOCK_TURNOVER = CLEAN + f"""
, counts AS (SELECT store_id, product_id, {_d("snapshot_date")} AS day, quantity, landed_at FROM stock_snapshots
              WHERE quantity IS NOT NULL AND day IS NOT NULL)
, held AS (SELECT c.*, p.category_id FROM counts c LEFT JOIN {_PRODUCTS1} p ON p.products_id = c.product_id
            QUALIFY row_number() OVER (PARTITION BY store_id, product_id, day ORDER BY landed_at DESC) = 1)
, ends AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(day)), MAX(day), INTERVAL 1 MONTH)) AS DATE) AS m FROM held)
, levels AS (SELECT e.m, h.store_id, h.product_id, h.category_id, arg_max(h.quantity, h.day) AS level
               FROM ends e JOIN held h ON h.day < e.m + INTERVAL 1 MONTH GROUP BY ALL)
, on_hand AS (SELECT m, store_id, category_id, SUM(level) AS units FROM levels GROUP BY ALL)
, sold AS (SELECT date_trunc('month', order_date) AS m, store_id, category_id, SUM(quantity) AS units
             FROM sales_lines l LEFT JOIN {_PRODUCTS1} p ON p.products_id = l.product_id GROUP BY ALL)
, periods AS (SELECT a.m, a.store_id, a.category_id, AVG(b.units) AS mean_on_hand
                FROM on_hand a JOIN on_hand b ON b.store_id = a.store_id AND b.category_id IS NOT DISTINCT FROM a.category_id
                 AND b.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m
               WHERE a.m IN (SELECT date_trunc('month', day) FROM held) GROUP BY ALL HAVING COUNT(*) = 3)
SELECT a.store_id, a.category_id, strftime(a.m, '%Y/%m') AS month, CAST(COALESCE(SUM(s.units), 0) AS BIGINT) AS units_sold,
       a.mean_on_hand, CASE WHEN a.mean_on_hand > 0 THEN COALESCE(SUM(s.units), 0) / a.mean_on_hand END AS turnover
  FROM periods a LEFT JOIN sold s ON s.store_id = a.store_id AND s.category_id IS NOT DISTINCT FROM a.category_id
   AND s.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m
 GROUP BY a.store_id, a.category_id, a.m, a.mean_on_hand
"""

MART_RECONCILIATION = CLEAN + """
, numbered AS (
  SELECT row_number() OVER () AS line, i.*, quantity > 0 AND TRY_CAST(list_price AS DECIMAL(12,2)) > 0
         AND order_id IS NOT NULL AND item_id IS NOT NULL AND product_id IS NOT NULL AS kept FROM order_items i)
, priced AS (
  SELECT n.line, n.kept, n.discount, o.order_id AS o, p.products_id AS p, c.category_id AS c
    FROM numbered n LEFT JOIN clean_orders o ON o.order_id = n.order_id
    LEFT JOIN clean_products p ON p.products_id = n.product_id LEFT JOIN clean_categories c ON c.category_id = p.category_id)
, stores_met AS (SELECT line, any_value(kept) AS kept, any_value(discount) AS discount, COUNT(o) AS o,
                        COUNT(s) AS s FROM (
                   SELECT n.line, n.kept, n.discount, o.order_id AS o, s.store_id AS s FROM numbered n
                     LEFT JOIN clean_orders o ON o.order_id = n.order_id LEFT JOIN clean_stores s ON s.store_id = o.store_id)
                  GROUP BY line)
, sellers_met AS (SELECT line, any_value(kept) AS kept, COUNT(o) AS o, COUNT(f) AS f FROM (
                   SELECT n.line, n.kept, o.order_id AS o, f.staff_id AS f FROM numbered n
                     LEFT JOIN clean_orders o ON o.order_id = n.order_id LEFT JOIN clean_staffs f ON f.staff_id = o.staff_id)
                  GROUP BY line)
, products_met AS (SELECT line, any_value(kept) AS kept, any_value(discount) AS discount, COUNT(o) AS o, COUNT(p) AS p,
                          COUNT(*) FILTER (WHERE o IS NOT NULL AND c IS NOT NULL) AS c FROM priced GROUP BY line)
, outcomes AS (
  SELECT 'sales_by_location' AS mart, CASE WHEN kept IS NOT TRUE THEN 'rejected' WHEN o = 0 THEN 'no order'
         WHEN s = 0 THEN 'no store' WHEN discount IS NULL THEN 'no discount' ELSE 'counted' END AS outcome, s AS times
    FROM stores_met
  UNION ALL SELECT 'units_by_store_month', CASE WHEN kept IS NOT TRUE THEN 'rejected' WHEN o = 0 THEN 'no order'
         WHEN s = 0 THEN 'no store' ELSE 'counted' END, s FROM stores_met
  UNION ALL SELECT 'mean_price_by_seller_month', CASE WHEN kept IS NOT TRUE THEN 'rejected' WHEN o = 0 THEN 'no order'
         WHEN f = 0 THEN 'no seller' ELSE 'counted' END, f FROM sellers_met
  UNION ALL SELECT 'sales_by_category_year', CASE WHEN kept IS NOT TRUE THEN 'rejected' WHEN o = 0 THEN 'no order'
         WHEN p = 0 THEN 'no product' WHEN c = 0 THEN 'no category' WHEN discount IS NULL THEN 'no discount'
         ELSE 'counted' END, c FROM products_met)
SELECT mart, outcome, COUNT(*) AS lines, CAST(COALESCE(SUM(times) FILTER (WHERE outcome = 'counted'), 0) AS BIGINT) AS mart_lines
  FROM outcomes GROUP BY ALL
"""

def _most_frequent(*cols: str) -> str:
    c = ", ".join(cols)
    return f"""
    SELECT person_id, {c} FROM c WHERE coalesce({c}) IS NOT NULL GROUP BY person_id, {c}
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY COUNT(*) DESC, MIN(customer_id)) = 1"""


# Persons are the ids linked by e-mail or by a phone of seven digits or more.
CUSTOMER_MASTER = CLEAN.replace("WITH", "WITH RECURSIVE", 1) + _ORDER_ROLLUP + f"""
, contacts AS ({CONTACT_NORMALIZATION})
, links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b ON a.email = b.email
            UNION SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b
                      ON a.phone_digits = b.phone_digits AND length(a.phone_digits) >= 7)
, reached AS (SELECT customer_id, customer_id AS other FROM contacts
              UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other)
, persons AS (SELECT customer_id, MIN(other) AS person_id FROM reached GROUP BY 1)
, c AS (SELECT * FROM contacts JOIN persons USING (customer_id))
, names AS ({_most_frequent("first_name", "last_name")})
, places AS ({_most_frequent("city", "state", "zip5")})
, emails AS ({_most_frequent("email")})
, phones AS ({_most_frequent("phone_digits")})
SELECT p.person_id, COUNT(*) AS customer_ids, first_name, last_name, city, state, zip5, email, phone_digits,
       CAST(COALESCE(SUM(pp.orders), 0) AS BIGINT) AS orders, SUM(pp.spend) AS spend
  FROM persons p LEFT JOIN pp ON pp.customer_id = p.customer_id LEFT JOIN names ON names.person_id = p.person_id
  LEFT JOIN places ON places.person_id = p.person_id LEFT JOIN emails ON emails.person_id = p.person_id
  LEFT JOIN phones ON phones.person_id = p.person_id
 GROUP BY p.person_id, first_name, last_name, city, state, zip5, email, phone_digits
"""
