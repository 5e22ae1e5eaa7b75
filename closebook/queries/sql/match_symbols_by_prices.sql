WITH {{price_matches}}
SELECT * FROM price_matches
