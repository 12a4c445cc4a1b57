-- Rows of the file dated 2025-04-29.
SELECT * FROM card_transactions WHERE file_date = DATE '2025-04-29'
