SELECT * FROM card_holders ORDER BY ALL NULLS LAST LIMIT 3
