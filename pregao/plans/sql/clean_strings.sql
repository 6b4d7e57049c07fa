-- base: _silver
SELECT * FROM cleaned
