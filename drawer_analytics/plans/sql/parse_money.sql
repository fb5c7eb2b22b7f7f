-- Leading number of each setting value, commas dropped, as an amount; no number gives 0.
WITH t AS (
  SELECT store, field_id, field_value,
         regexp_extract(regexp_replace(regexp_replace(field_value, ',', '', 'g'), '^\s+', ''),
                        '^[+-]?(?:\d+(?:_\d+)*(?:\.\d+(?:_\d+)*)?|\.\d+(?:_\d+)*)(?:[eE][+-]?\d+(?:_\d+)*)?', 0) AS num
  FROM system_parm),
n AS (SELECT *, replace(num, '_', '') AS digits FROM t)
SELECT store, field_id,
       CASE WHEN field_value IS NULL THEN NULL
            WHEN digits = '' THEN CAST(0 AS DECIMAL(19,4))
            WHEN digits SIMILAR TO '.*[eE].*' THEN CAST(TRY_CAST(digits AS DOUBLE) AS DECIMAL(19,4))
            ELSE CAST(TRY_CAST(digits AS DECIMAL(38,10)) AS DECIMAL(19,4)) END AS value
FROM n
