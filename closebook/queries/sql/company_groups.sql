WITH RECURSIVE keyed AS (
    SELECT symbol_id, upper(trim(symbol, ' ')) AS ticker, upper(trim(name, ' ')) AS name FROM symbols
),
usable_names AS (SELECT name FROM keyed WHERE name != '' GROUP BY name HAVING count(*) <= 20),
links AS (
    SELECT a.symbol_id AS a, b.symbol_id AS b FROM keyed a JOIN keyed b USING (ticker) WHERE ticker != ''
    UNION
    SELECT a.symbol_id, b.symbol_id FROM keyed a JOIN keyed b USING (name) JOIN usable_names USING (name)
),
reached AS (
    SELECT symbol_id, symbol_id AS other FROM keyed
    UNION
    SELECT symbol_id, b FROM reached JOIN links ON a = other
)
SELECT symbol_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY symbol_id
