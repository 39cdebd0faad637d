-- A finished stream leaves what one load of everything does.
-- uses: fct_product_sales
SELECT * FROM fct_product_sales
