-- Flat bronze rows, each with the rules it breaks.
WITH observations AS (${flat_bronze}) FROM (${rule_checks})
