-- Rows of the files dated 2025-04-01 to 2025-04-21, as delivered.
SELECT * FROM card_transactions
WHERE file_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-21'
