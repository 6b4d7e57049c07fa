-- base: _silver, _star
SELECT * FROM dim_orgaos
