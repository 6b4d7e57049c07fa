-- base: _silver
SELECT * FROM flat
