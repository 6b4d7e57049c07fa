-- base: _silver, _star
SELECT * FROM fact
