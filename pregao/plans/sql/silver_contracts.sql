-- base: _silver
SELECT * FROM silver
