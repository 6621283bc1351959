"""Reference SQL (DuckDB dialect) for the listing jobs, over the raw tables
registered as views under their own names."""

LISTING_CLEAN_FEATURES = """
WITH filled AS (
  SELECT train_id,
         coalesce(name, '') AS name,
         coalesce(item_description, 'missing_description') AS item_description,
         coalesce(category_name, 'unknown') AS category_name,
         coalesce(brand_name, 'unknown_brand') AS brand_name,
         CAST(coalesce(shipping, 0) AS INTEGER) AS shipping,
         CAST(coalesce(item_condition_id, 0) AS INTEGER) AS item_condition_id,
         price
  FROM listings
  WHERE price > 0
)
SELECT train_id,
       CAST(least(length(name), 300) AS INTEGER) AS title_len,
       CAST(least(length(item_description), 3000) AS INTEGER) AS desc_len,
       split_part(category_name, '/', 1) AS category_main,
       brand_name,
       CAST(brand_name <> 'unknown_brand' AS INTEGER) AS has_brand,
       shipping, item_condition_id, price,
       ln(1 + price) AS log_price
FROM filled
"""
