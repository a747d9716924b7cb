"""Reference SQL (DuckDB dialect) for reports on what buyers do and say; see ``staging_sql``."""

from bazaar.operators.orders_sql import INT_ORDERS_ENRICHED
from bazaar.operators.staging_sql import STG_CUSTOMERS, STG_ORDER_ITEMS, STG_ORDERS, STG_PRODUCTS

REVIEW_DELIVERY_SCORES = f"""
    SELECT order_month, is_late_delivery, count(*)::BIGINT AS reviews,
           avg(review_score::INTEGER) AS avg_review_score,
           count(*) FILTER (WHERE review_score::INTEGER <= 2)::BIGINT AS low_scores,
           (((20000 * count(*) FILTER (WHERE review_score::INTEGER <= 2) + count(*)) // (2 * count(*)))::DOUBLE / 100)
               ::DECIMAL(5,2) AS low_score_pct
    FROM order_reviews r
    JOIN (SELECT DISTINCT order_id, order_month, is_late_delivery
          FROM ({INT_ORDERS_ENRICHED}) WHERE order_status = 'delivered') o ON r.order_id = o.order_id
    GROUP BY order_month, is_late_delivery
"""

_ACTIVE_MONTHS = f"""
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.purchased_at) AS month
    FROM ({STG_ORDERS}) o JOIN ({STG_CUSTOMERS}) c ON o.customer_id = c.customer_id
"""

CUSTOMER_RETENTION = f"""
    WITH active AS ({_ACTIVE_MONTHS}),
         firsts AS (SELECT person, min(month) AS first FROM active GROUP BY person),
         sizes AS (SELECT first, count(*) AS persons FROM firsts GROUP BY first)
    SELECT strftime(f.first, '%Y-%m') AS cohort_month,
           date_diff('month', f.first, a.month)::INTEGER AS months_since_first,
           any_value(s.persons)::BIGINT AS cohort_persons, count(*)::BIGINT AS active_persons,
           (((20000 * count(*) + any_value(s.persons)) // (2 * any_value(s.persons)))::DOUBLE / 100)
               ::DECIMAL(5,2) AS retention_pct
    FROM active a JOIN firsts f ON a.person = f.person JOIN sizes s ON f.first = s.first
    GROUP BY f.first, a.month
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH held AS (SELECT DISTINCT order_id, product_id FROM ({STG_ORDER_ITEMS})
                  WHERE order_id IN (SELECT order_id FROM ({STG_ORDERS}) WHERE order_status = 'delivered')),
         holding AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_together,
           any_value(x.orders)::BIGINT AS orders_a, any_value(y.orders)::BIGINT AS orders_b,
           count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held)
               / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN holding x ON a.product_id = x.product_id JOIN holding y ON b.product_id = y.product_id
    GROUP BY a.product_id, b.product_id
"""

# One row per review, category and word; a word is letters and combining marks, lower-cased and composed.
COMPLAINT_WORDS = f"""
    WITH reviews AS (
             SELECT row_number() OVER () AS review, order_id, review_score::INTEGER <= 2 AS low,
                    list_distinct(list_transform(regexp_extract_all(
                        concat_ws(' ', review_comment_title, review_comment_message), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'),
                        lambda w: nfc_normalize(lower(w)))) AS words
             FROM order_reviews),
         placed AS (
             SELECT DISTINCT r.review, r.low, r.words, p.category_portuguese
             FROM reviews r JOIN ({STG_ORDER_ITEMS}) i ON r.order_id = i.order_id
             JOIN ({STG_PRODUCTS}) p ON i.product_id = p.product_id WHERE len(r.words) > 0),
         shares AS (SELECT category_portuguese, avg(low::INTEGER) AS usual FROM placed GROUP BY 1)
    SELECT category_portuguese, word, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE low)::BIGINT AS low_reviews,
           (count(*) FILTER (WHERE low))::DOUBLE / count(*) / nullif(any_value(usual), 0) AS lift
    FROM (SELECT *, unnest(words) AS word FROM placed) JOIN shares USING (category_portuguese)
    GROUP BY category_portuguese, word
"""
