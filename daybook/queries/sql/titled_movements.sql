-- uses: stage_stock_movements
-- Every staged movement once per catalogue row of its item.
SELECT m.* REPLACE (rpad(CAST(m.ean AS VARCHAR), 24, ' ') AS ean), i.item_desc AS title
FROM stage_stock_movements m LEFT JOIN item_master i ON trim(i.itemno, ' ') = CAST(m.ean AS VARCHAR)
