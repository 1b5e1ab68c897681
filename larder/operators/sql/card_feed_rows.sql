-- The card feed exactly as stored.
SELECT * FROM card_feed
