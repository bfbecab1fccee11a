-- uses: line_copies
SELECT row_pos, business_date, ordnum, isbn, qty, ext, copy_no, first_row_pos, days_apart
FROM line_copies WHERE copy_no > 1
