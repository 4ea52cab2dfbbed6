-- highest segment cluster per audience customer in formats МД, МК, БФ
WITH piv AS (
  SELECT c.customer_id,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'МД') AS dna_cluster_md,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'МК') AS dna_cluster_mk,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'БФ') AS dna_cluster_bf
  FROM customers c JOIN segments sg ON sg.external_id = c.external_id
  WHERE c.customer_id IN (SELECT customer_id FROM audience)
  GROUP BY c.customer_id
)
SELECT * FROM piv
