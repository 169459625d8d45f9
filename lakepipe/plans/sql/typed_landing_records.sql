-- Landing lines parsed with the ten declared product fields (DuckDB SQL).
-- Blank lines give no row; a line that is not a JSON object gives nulls;
-- a value of the wrong JSON type nulls that field only.
WITH lines AS (
  SELECT line_id, run_id, value,
         CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END AS j
  FROM landing_lines
  WHERE NOT regexp_matches(value, '^\s*$')
)
SELECT line_id,
  CASE WHEN json_type(j, '$."sku"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$."sku"') AS BIGINT) END AS sku,
  CASE WHEN json_type(j, '$."productId"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$."productId"') AS BIGINT) END AS productId,
  CASE WHEN json_type(j, '$."name"') = 'VARCHAR' THEN json_extract_string(j, '$."name"') END AS name,
  CASE WHEN json_type(j, '$."source"') = 'VARCHAR' THEN json_extract_string(j, '$."source"') END AS source,
  CASE WHEN json_type(j, '$."type"') = 'VARCHAR' THEN json_extract_string(j, '$."type"') END AS type,
  CASE WHEN json_type(j, '$."active"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."active"') AS BOOLEAN) END AS active,
  CASE WHEN json_type(j, '$."lowPriceGuarantee"') = 'BOOLEAN' THEN CAST(json_extract(j, '$."lowPriceGuarantee"') AS BOOLEAN) END AS lowPriceGuarantee,
  CASE WHEN json_type(j, '$."activeUpdateDate"') = 'VARCHAR' THEN json_extract_string(j, '$."activeUpdateDate"') END AS activeUpdateDate,
  CASE WHEN json_type(j, '$."regularPrice"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."regularPrice"') AS DOUBLE) END AS regularPrice,
  CASE WHEN json_type(j, '$."salePrice"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."salePrice"') AS DOUBLE) END AS salePrice
FROM lines
