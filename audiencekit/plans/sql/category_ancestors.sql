-- level-1 parents of a level-2 category set
SELECT DISTINCT category_l1 AS category_name
FROM products
WHERE category_l2 IN ('Shampoo', 'Hair treatment', 'Conditioner', 'Gift sets') AND category_l1 IS NOT NULL
