-- base: _silver
SELECT * FROM firsts
