SELECT * FROM price_history
WHERE cryptocurrency_id IS NOT NULL AND cryptocurrency_id NOT IN (SELECT id FROM assets)
