-- Each store setting as one 50-character line, name left and value right.
SELECT store, field_id,
       field_id || repeat(' ', greatest(50 - length(field_id) - length(coalesce(field_value, '')), 0))
                || coalesce(field_value, '') AS line
FROM system_parm
