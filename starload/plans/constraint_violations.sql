-- Violations of declared keys, lengths and links of every source table.
SELECT 'ecom_customer' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM ecom_customer
UNION ALL
SELECT 'ecom_customer', 'too_long', count(*) FILTER (WHERE coalesce(length(customer_name) > 80, false) OR coalesce(length(customer_user_id) > 80, false) OR coalesce(length(customer_password) > 80, false) OR coalesce(length(customer_email) > 80, false) OR coalesce(length(customer_referral_type) > 80, false) OR coalesce(length(customer_sex) > 80, false) OR coalesce(length(customer_credit_card_number) > 80, false)) FROM ecom_customer
UNION ALL
SELECT 'ecom_customer', 'repeated_key', count(*) FROM (SELECT customer_id, batch_id FROM (SELECT DISTINCT * FROM ecom_customer) WHERE customer_id IS NOT NULL GROUP BY customer_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'customer_address' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE customer_address_id IS NULL) AS violations FROM customer_address
UNION ALL
SELECT 'customer_address', 'too_long', count(*) FILTER (WHERE coalesce(length(customer_address) > 255, false) OR coalesce(length(customer_address_type) > 80, false)) FROM customer_address
UNION ALL
SELECT 'customer_address', 'repeated_key', count(*) FROM (SELECT customer_address_id, batch_id FROM (SELECT DISTINCT * FROM customer_address) WHERE customer_address_id IS NOT NULL GROUP BY customer_address_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'customer_address', 'orphan', (SELECT count(*) FROM customer_address x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM ecom_customer WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'order1' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order1
UNION ALL
SELECT 'order1', 'too_long', count(*) FILTER (WHERE coalesce(length(order_special_instructions) > 200, false)) FROM order1
UNION ALL
SELECT 'order1', 'repeated_key', count(*) FROM (SELECT order_id, batch_id FROM (SELECT DISTINCT * FROM order1) WHERE order_id IS NOT NULL GROUP BY order_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'order1', 'orphan', (SELECT count(*) FROM order1 x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM ecom_customer WHERE customer_id IS NOT NULL)) + (SELECT count(*) FROM order1 x WHERE x.order_shipping_address_id IS NOT NULL AND x.order_shipping_address_id NOT IN (SELECT customer_address_id FROM customer_address WHERE customer_address_id IS NOT NULL))
UNION ALL
SELECT 'order_line_item' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE order_line_item_id IS NULL) AS violations FROM order_line_item
UNION ALL
SELECT 'order_line_item', 'too_long', count(*) FILTER (WHERE coalesce(length(order_line_comments) > 80, false)) FROM order_line_item
UNION ALL
SELECT 'order_line_item', 'repeated_key', count(*) FROM (SELECT order_line_item_id, batch_id FROM (SELECT DISTINCT * FROM order_line_item) WHERE order_line_item_id IS NOT NULL GROUP BY order_line_item_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'order_line_item', 'orphan', (SELECT count(*) FROM order_line_item x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order1 WHERE order_id IS NOT NULL)) + (SELECT count(*) FROM order_line_item x WHERE x.order_line_item_product_id IS NOT NULL AND x.order_line_item_product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL))
UNION ALL
SELECT 'product' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM product
UNION ALL
SELECT 'product', 'too_long', count(*) FILTER (WHERE coalesce(length(product_name) > 80, false) OR coalesce(length(product_description) > 80, false) OR coalesce(length(product_category) > 80, false) OR coalesce(length(product_brand) > 80, false)) FROM product
UNION ALL
SELECT 'product', 'repeated_key', count(*) FROM (SELECT product_id, batch_id FROM (SELECT DISTINCT * FROM product) WHERE product_id IS NOT NULL GROUP BY product_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'product', 'orphan', (SELECT count(*) FROM product x WHERE x.product_preferred_supplier_id IS NOT NULL AND x.product_preferred_supplier_id NOT IN (SELECT supplier_id FROM inv_supplier WHERE supplier_id IS NOT NULL))
UNION ALL
SELECT 'inv_supplier' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE supplier_id IS NULL) AS violations FROM inv_supplier
UNION ALL
SELECT 'inv_supplier', 'too_long', count(*) FILTER (WHERE coalesce(length(supplier_name) > 80, false) OR coalesce(length(supplier_address) > 80, false) OR coalesce(length(supplier_primary_contact_name) > 80, false) OR coalesce(length(supplier_primary_contact_phone) > 80, false) OR coalesce(length(supplier_secondary_contact_name) > 80, false) OR coalesce(length(supplier_secondary_contact_phone) > 80, false) OR coalesce(length(supplier_web_site) > 80, false)) FROM inv_supplier
UNION ALL
SELECT 'inv_supplier', 'repeated_key', count(*) FROM (SELECT supplier_id, batch_id FROM (SELECT DISTINCT * FROM inv_supplier) WHERE supplier_id IS NOT NULL GROUP BY supplier_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'store' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM store
UNION ALL
SELECT 'store', 'too_long', count(*) FILTER (WHERE coalesce(length(store_name) > 80, false) OR coalesce(length(store_manager_name) > 80, false)) FROM store
UNION ALL
SELECT 'store', 'repeated_key', count(*) FROM (SELECT store_id, batch_id FROM (SELECT DISTINCT * FROM store) WHERE store_id IS NOT NULL GROUP BY store_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'store_location' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE store_location_id IS NULL) AS violations FROM store_location
UNION ALL
SELECT 'store_location', 'too_long', count(*) FILTER (WHERE coalesce(length(store_location_street_address) > 80, false) OR coalesce(length(store_location_city) > 80, false) OR coalesce(length(store_location_state) > 80, false) OR coalesce(length(store_location_zip_code) > 80, false)) FROM store_location
UNION ALL
SELECT 'store_location', 'repeated_key', count(*) FROM (SELECT store_location_id, batch_id FROM (SELECT DISTINCT * FROM store_location) WHERE store_location_id IS NOT NULL GROUP BY store_location_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'store_location', 'orphan', (SELECT count(*) FROM store_location x WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'store_sales' AS source_table, 'null_key' AS rule, count(*) FILTER (WHERE store_sales_id IS NULL) AS violations FROM store_sales
UNION ALL
SELECT 'store_sales', 'too_long', count(*) FILTER (WHERE coalesce(length(store_sales_transaction_type) > 80, false) OR coalesce(length(store_sales_cc_number) > 80, false)) FROM store_sales
UNION ALL
SELECT 'store_sales', 'repeated_key', count(*) FROM (SELECT store_sales_id, batch_id FROM (SELECT DISTINCT * FROM store_sales) WHERE store_sales_id IS NOT NULL GROUP BY store_sales_id, batch_id HAVING count(*) >= 2)
UNION ALL
SELECT 'store_sales', 'orphan', (SELECT count(*) FROM store_sales x WHERE x.store_sales_store_id IS NOT NULL AND x.store_sales_store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)) + (SELECT count(*) FROM store_sales x WHERE x.store_sales_product_id IS NOT NULL AND x.store_sales_product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL))
