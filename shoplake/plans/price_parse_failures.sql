-- Landing price and rating texts that become NULL when typed.
WITH cells AS (
  SELECT Product_ID, 'Discounted_Price' AS column_name, Discounted_Price AS raw_text,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(Discounted_Price, '[₹,]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER) IS NULL AS bad
  FROM catalog_products
  UNION ALL SELECT Product_ID, 'Actual_Price', Actual_Price,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(Actual_Price, '[₹,]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER) IS NULL
  FROM catalog_products
  UNION ALL SELECT Product_ID, 'Product_Rating', Product_Rating, TRY_CAST(Product_Rating AS DECIMAL(38, 18)) IS NULL
  FROM catalog_products
  UNION ALL SELECT Product_ID, 'Number_of_product_ratings', Number_of_product_ratings,
         TRY_CAST(Number_of_product_ratings AS DECIMAL(38, 18)) IS NULL
  FROM catalog_products)
SELECT Product_ID, column_name, raw_text, count(*) AS count FROM cells
WHERE raw_text IS NOT NULL AND bad GROUP BY ALL
