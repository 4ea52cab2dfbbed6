-- segment clusters with each missing value set to its column's maximum + 1
WITH piv AS (
  SELECT c.customer_id,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'МД') AS dna_cluster_md,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'МК') AS dna_cluster_mk,
         MAX(sg.cluster) FILTER (WHERE sg.store_format = 'БФ') AS dna_cluster_bf
  FROM customers c JOIN segments sg ON sg.external_id = c.external_id
  WHERE c.customer_id IN (SELECT customer_id FROM audience)
  GROUP BY c.customer_id
)
SELECT customer_id,
       CAST(COALESCE(dna_cluster_md, (SELECT MAX(dna_cluster_md) + 1 FROM piv)) AS INTEGER) AS dna_cluster_md,
       CAST(COALESCE(dna_cluster_mk, (SELECT MAX(dna_cluster_mk) + 1 FROM piv)) AS INTEGER) AS dna_cluster_mk,
       CAST(COALESCE(dna_cluster_bf, (SELECT MAX(dna_cluster_bf) + 1 FROM piv)) AS INTEGER) AS dna_cluster_bf
FROM piv
