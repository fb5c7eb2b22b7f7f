-- Each drawer with its store's header settings.
WITH drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log),
h AS (SELECT store, max(field_value) FILTER (WHERE field_id = 'COMP_TITLE') AS title,
       max(field_value) FILTER (WHERE field_id = 'COMP_STREET') AS street,
       max(field_value) FILTER (WHERE field_id = 'COMP_CITY') AS city,
       max(field_value) FILTER (WHERE field_id = 'COMP_PROV') AS prov,
       max(field_value) FILTER (WHERE field_id = 'COMP_POS') AS postcode,
       max(field_value) FILTER (WHERE field_id = 'COMP_PHONE_AREA') AS phone_area,
       max(field_value) FILTER (WHERE field_id = 'COMP_PHONE_NUM') AS phone_num,
       max(field_value) FILTER (WHERE field_id = 'GST NUMBER') AS tax_number,
       coalesce(max(field_value) FILTER (WHERE field_id = 'STANDARD_TC1'),
                max(field_value) FILTER (WHERE field_id = 'COMP_HOMEPAGE')) AS homepage FROM system_parm GROUP BY store)
SELECT d.store, d.dt, d.ws, h.title, h.street, h.city, h.prov, h.postcode, h.phone_area,
       h.phone_num, h.tax_number, h.homepage
FROM drawers d LEFT JOIN h ON h.store = d.store
