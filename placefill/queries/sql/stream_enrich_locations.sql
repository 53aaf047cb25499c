SELECT * FROM {{enrich_two_sources}}
