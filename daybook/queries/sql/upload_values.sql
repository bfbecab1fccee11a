-- uses: stage_order_lines
-- Every staged line with the text that the upload sheets show for it.
SELECT *, CAST(order_id AS VARCHAR) AS orduniq, ordnum AS ordnumber,
       strftime(posted_on, '%-m/%-d/%Y') AS orddate, rep_inv AS desc_text, traninfo AS comment_text,
       post AS postinv, CAST(line_num AS VARCHAR) AS linenum, isbn AS item,
       CAST(qty AS VARCHAR) AS qty_text,
       regexp_replace(CAST(price AS VARCHAR), '0{1,3}$', '') AS priuntprc,
       regexp_replace(CAST(discount AS VARCHAR), '0{1,3}$', '') AS discper
FROM stage_order_lines
