"""DuckDB reference queries for the order jobs."""

from feedmill.plans.people.sql import CURRENT_MEMBERS
from feedmill.plans.sql_terms import COMMA_FIELDS, integer, md5_shard, money_sum, number

ORDERS = f"""(
    SELECT f[1] AS customer_id, f[2] AS item_id, {number("f[3]")} AS amount
    FROM (SELECT {COMMA_FIELDS} AS f FROM order_lines)
    WHERE amount IS NOT NULL)"""

CUSTOMER_SPEND_TOTALS = f"""
    SELECT customer_id, {money_sum("amount")} AS total_spent FROM {ORDERS} GROUP BY ALL"""

CUSTOMER_SPEND_RANKING = f"""
    SELECT customer_id, total_spent, rank() OVER highest_first AS spend_rank,
        (sum(total_spent::DECIMAL(38, 2)) OVER highest_first)::DOUBLE AS running_total
    FROM ({CUSTOMER_SPEND_TOTALS})
    WINDOW highest_first AS (ORDER BY total_spent DESC)"""

TOP_ITEMS_PER_CUSTOMER = f"""
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, item_id)::INT AS place,
        item_id, spent, order_count
    FROM (
        SELECT customer_id, item_id, {money_sum("amount")} AS spent, count(*) AS order_count
        FROM {ORDERS} GROUP BY ALL)
    QUALIFY place <= 3"""

LARGEST_AMOUNTS_PER_CUSTOMER = f"""
    SELECT customer_id, top[1] AS largest, top[2] AS second_largest, top[3] AS third_largest
    FROM (SELECT customer_id, max(amount, 3) AS top FROM {ORDERS} GROUP BY ALL)"""

SPEND_BY_AGE = f"""
    SELECT age, count(*) AS order_count, {money_sum("amount")} AS total_spent,
        count(DISTINCT id) AS buyers
    FROM {ORDERS} LEFT JOIN {CURRENT_MEMBERS} ON id = {integer("customer_id")}
    GROUP BY ALL"""

ITEM_AMOUNT_SUMMARY = f"""
    SELECT item_id, count(*) AS order_count, {money_sum("amount")} AS total_amount,
        min(amount) AS min_amount, max(amount) AS max_amount,
        total_amount / order_count AS mean_amount
    FROM {ORDERS} GROUP BY item_id"""

ORDERS_SHARDED_EXPORT = f"""
    SELECT {md5_shard("customer_id", 7)} AS shard, customer_id, item_id, amount FROM {ORDERS}"""
