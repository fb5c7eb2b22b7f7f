-- The ten receipt-header settings of every store.
SELECT store, field_id, field_value FROM system_parm
WHERE field_id IN ('COMP_HOMEPAGE', 'COMP_PHONE_AREA', 'COMP_PHONE_NUM', 'COMP_STREET', 'COMP_CITY',
                   'COMP_PROV', 'COMP_POS', 'GST NUMBER', 'COMP_TITLE', 'STANDARD_TC1')
