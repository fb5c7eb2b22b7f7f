-- Receipt-header fields per store from key/value settings.
SELECT store,
       max(field_value) FILTER (WHERE field_id = 'COMP_TITLE') AS title,
       max(field_value) FILTER (WHERE field_id = 'COMP_STREET') AS street,
       max(field_value) FILTER (WHERE field_id = 'COMP_CITY') AS city,
       max(field_value) FILTER (WHERE field_id = 'COMP_PROV') AS prov,
       max(field_value) FILTER (WHERE field_id = 'COMP_POS') AS postcode,
       max(field_value) FILTER (WHERE field_id = 'COMP_PHONE_AREA') AS phone_area,
       max(field_value) FILTER (WHERE field_id = 'COMP_PHONE_NUM') AS phone_num,
       max(field_value) FILTER (WHERE field_id = 'GST NUMBER') AS tax_number,
       coalesce(max(field_value) FILTER (WHERE field_id = 'STANDARD_TC1'),
                max(field_value) FILTER (WHERE field_id = 'COMP_HOMEPAGE')) AS homepage
FROM system_parm GROUP BY store
