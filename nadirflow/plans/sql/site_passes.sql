SELECT * FROM {{passes}}
