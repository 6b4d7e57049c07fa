-- base: _silver
SELECT * FROM typed
