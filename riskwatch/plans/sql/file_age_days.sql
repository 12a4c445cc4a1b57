-- Age of each daily file relative to 2025-04-29, with its row count.
SELECT file_date, CAST(DATE '2025-04-29' - file_date AS INTEGER) AS age_days, count(*) AS rows
FROM card_transactions GROUP BY file_date
